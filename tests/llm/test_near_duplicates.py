"""Tests for near-duplicate detection, checked against all-pairs weighted Jaccard similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ratewell.llm import near_duplicates, queries
from ratewell.llm.shingle_weights import shingle_vectors
from ratewell.llm.weighted_minhash import weighted_samples
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_rows_preserved,
    documents,
    create_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_rows


def reference_vectors(texts, with_idf=True):
    counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        for words in map(words_of, texts)
    ]
    doc_freqs = Counter(shingle for term_freqs in counts for shingle in term_freqs)
    idf = {
        shingle: 1 + with_idf * math.log((1 + len(texts)) / (1 + doc_freq))
        for shingle, doc_freq in doc_freqs.items()
    }
    return [
        {
            shingle: (1 + math.log(tf)) * idf[shingle]
            for shingle, tf in term_freqs.items()
        }
        for term_freqs in counts
    ]


def reference_similar_pairs(vectors):
    inverted_index = defaultdict(list)
    totals = [sum(vector.values()) for vector in vectors]
    intersections = Counter()
    for doc_id, vector in enumerate(vectors):
        for shingle in vector:
            inverted_index[shingle].append(doc_id)
    for shingle, doc_ids in inverted_index.items():
        for a, b in combinations(doc_ids, 2):
            intersections[a, b] += min(vectors[a][shingle], vectors[b][shingle])
    return {
        (a, b)
        for (a, b), overlap in intersections.items()
        if overlap / (totals[a] + totals[b] - overlap) >= 0.8
    }


def reference_clusters(texts):
    cluster_ids = list(range(len(texts)))
    for a, b in reference_similar_pairs(
        reference_vectors(texts)
    ) | reference_similar_pairs(reference_vectors(texts, with_idf=False)):
        min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
    return cluster_ids


def collect_cluster_ids(result_df):
    return [cluster_id for _, cluster_id, _ in sorted(collect_rows(result_df))]


def generate_near_duplicates():
    """Generate texts by repeatedly copying and lightly editing, so that many pairs are near the similarity threshold."""
    rng = random.Random(4)
    texts = [generate_words(150, seed) for seed in range(4)]
    while len(texts) < 200:
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            variant[rng.randrange(len(variant))] = rng.choice(["this", "that"])
        texts.append(variant + variant[: rng.choice([0, 0, 12])])
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize("size", [3, 40, 2000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    keys, (weights_a, weights_b) = np.arange(
        size, dtype=np.uint64
    ), np.random.default_rng(size).lognormal(1, 0.4, (2, size))
    collision_rate = np.mean(
        weighted_samples(keys, weights_a, 4000)
        == weighted_samples(keys[:0:-1], weights_b[:0:-1], 4000)
    )
    weights_b[0] = 0
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )


def test_document_frequencies_are_counted_across_all_blocks(spark):
    texts = generate_near_duplicates()
    vectors_df = shingle_vectors(
        documents(spark, texts), 5, min_shared=0, block_bytes=2000
    )
    totals = [
        total
        for _, total in sorted(
            collect_rows(vectors_df.selectExpr("doc_id", "shared + private"))
        )
    ]
    assert totals == pytest.approx(
        [sum(vector.values()) for vector in reference_vectors(texts)], rel=1e-6
    )


@pytest.mark.parametrize("tile_shingles", [200_000, 1000])
def test_clusters_match_all_pairs_reference(spark, tile_shingles):
    texts = generate_near_duplicates()
    cluster_ids = collect_cluster_ids(
        near_duplicates.near_duplicate_classes(
            documents(spark, texts), tile_shingles=tile_shingles
        )
    )
    assert cluster_ids == reference_clusters(texts) and 4 < len(set(cluster_ids)) < len(
        set(texts)
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *sorted(
            collect_rows(
                queries.read_corpus_table(spark, sample_dir, "documents")[
                    "doc_id", "text"
                ]
            )
        )
    )
    assert collect_cluster_ids(queries.near_duplicate_documents(spark, sample_dir)) == [
        ids[n] for n in reference_clusters(texts)
    ]


def test_large_cluster_is_connected_without_enumerating_all_pairs(spark, monkeypatch):
    texts = [f"{generate_text(150, 'template')} {n % 1000}" for n in range(2000)] + [
        generate_text(20, n) for n in range(2000)
    ]
    edge_counts = []
    original_connected_components = near_duplicates.connected_components

    def spy_connected_components(edges_df):
        edge_counts.append(edges_df.count())
        return original_connected_components(edges_df)

    monkeypatch.setattr(
        near_duplicates, "connected_components", spy_connected_components
    )
    cluster_ids = collect_cluster_ids(
        near_duplicates.near_duplicate_classes(documents(spark, texts))
    )
    assert cluster_ids == [0] * 2000 + [*range(2000, 4000)] and sum(edge_counts) < 5000


def test_detects_near_duplicates_despite_high_document_frequency(spark):
    original = generate_words(150, "original")
    variants = [
        [f"changed{n}" if i in (40, 100) else word for i, word in enumerate(original)]
        for n in range(300)
    ]
    texts = [" ".join(words) for words in [original, *variants]] + [
        generate_text(150, n) for n in range(300)
    ]
    cluster_ids = collect_cluster_ids(
        near_duplicates.near_duplicate_classes(documents(spark, texts))
    )
    assert cluster_ids == [0] * 301 + [*range(301, 601)]


def test_edge_case_rows(spark):
    long_text = generate_text(100_000, 1)
    expected_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "--"),
        (6, "two words"),
        (7, "two"),
        (-(2**63), long_text),
    ]
    expected_rows += [
        (8, f"{long_text[:9000]} {generate_text(100_000, 2)}"),
        (None, "two"),
        (None, "two"),
    ]
    duplicate_rows = [
        (13, ""),
        (14, "?!"),
        (16, "Two, WORDS."),
        (7, "two"),
        (7, "one"),
        (2**63 - 1, f"new start {long_text}"),
    ]
    result_df = near_duplicates.drop_near_duplicates(
        with_conflicting_columns(
            create_df(spark, DOCUMENTS_SCHEMA, duplicate_rows + expected_rows)
        )
    )
    assert_rows_preserved(
        result_df,
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, expected_rows)),
    )


@pytest.mark.parametrize("texts", [[], [None], ["alone"]], ids=str)
def test_empty_or_single_row_input(spark, texts):
    assert collect_rows(
        near_duplicates.near_duplicate_classes(documents(spark, texts))
    ) == [(0, 0, False)] * len(texts)
