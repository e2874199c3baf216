"""Repeated passage tests: chaining against a quadratic search, alignment against edit distance, and coverage."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from ratewell.llm import chaining, frames, passages, queries, stretches
from ratewell.llm.seeds import full_length_seeds, with_first_occurrence
from ratewell.session import session_options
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


def edit_distance(left, right):
    right, offsets = np.array(right), np.arange(len(right) + 1)
    row = offsets
    for word in left:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != word)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
    return words


def assert_sound_and_complete(result, texts):
    """Assert that every reported passage is valid and every 50-word window seen in an earlier document is covered."""
    words = {n: words_of(text) for n, text in texts.items()}
    covered = set()
    first_doc_ids = {}
    for row in result.collect():
        target = words[row.doc_id][row.start_word : row.end_word]
        source = words[row.source_doc_id][row.source_start_word : row.source_end_word]
        assert target == words_of(texts[row.doc_id][row.start_char : row.end_char])
        assert source == words_of(
            texts[row.source_doc_id][row.source_start_char : row.source_end_char]
        )
        assert row.source_doc_id < row.doc_id and len(target) >= 50
        assert (
            target == source or edit_distance(target, source) <= row.edits
        ) and row.identity >= 0.8
        covered.update((row.doc_id, pos) for pos in range(row.start_word, row.end_word))
    for doc_id, target in sorted(words.items()):
        for pos in range(len(target) - 49):
            if (
                first_doc_ids.setdefault(hash(tuple(target[pos : pos + 50])), doc_id)
                != doc_id
            ):
                assert all(
                    (doc_id, word_pos) in covered for word_pos in range(pos, pos + 50)
                ), (doc_id, pos)
    assert covered


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_has_optimal_score(seed):
    rng = random.Random(seed)
    matches = sorted(
        {
            chaining.Match(rng.randrange(400), rng.randrange(400), rng.randint(1, 30))
            for _ in range(60)
        }
    )

    def gap_cost(prev, curr):
        gaps = (
            curr.at - prev.at - prev.length,
            curr.source_at - prev.source_at - prev.length,
        )
        return chaining.GAP_COST * sum(gaps) if min(gaps) >= 0 else np.inf

    best = {}
    for match in matches:
        best[match] = match.length + max(
            [0, *(score - gap_cost(prev, match) for prev, score in best.items())]
        )
    chains = chaining.collinear_chains(matches)
    assert sum(m.length for m in chains[0]) - sum(
        map(gap_cost, chains[0], chains[0][1:])
    ) == max(best.values())
    assert sorted(m for chain in chains for m in chain) == matches


@pytest.mark.parametrize("seed", range(40))
def test_alignments_bound_edit_distance_and_cover_chain(seed):
    rng = random.Random(seed)
    source = rng.choices(range(rng.choice([3, 1000])), k=150)
    text = apply_random_edits(source, rng.randrange(40), rng)
    seeds = [
        (a, b, 6)
        for a in range(len(text) - 5)
        for b in range(145)
        if text[a : a + 6] == source[b : b + 6]
    ]
    for chain in chaining.collinear_chains(chaining.merge_matches(*np.array(seeds).T)):
        covered = set()
        for start, end, source_start, source_end, edits in chaining.align(
            text, source, chain, penalty=4
        ):
            assert (
                edit_distance(text[start:end], source[source_start:source_end])
                <= edits
                <= (end - start) / 5
            )
            covered.update(range(start, end))
        assert all(
            covered.issuperset(range(pos, pos + length)) for pos, _, length in chain
        )


@pytest.mark.parametrize("vocabulary", [2, 1000])
def test_myers_edit_distance_matches_reference(vocabulary):
    rng = random.Random(vocabulary)
    for length in range(40, 140):
        source = rng.choices(range(vocabulary), k=length)
        text = apply_random_edits(source, rng.randrange(40), rng)
        assert chaining._myers_edit_distance(text, source) == edit_distance(
            text, source
        )


def test_skips_extension_search_in_unrelated_context(monkeypatch):
    text, source = (
        [*range(base, base + 99), *range(60), *range(-base - 99, -base)]
        for base in (1000, 2000)
    )
    monkeypatch.delattr(chaining, "_wavefronts")
    assert list(
        chaining.align(text, source, [chaining.Match(110, 110, 8)], penalty=4)
    ) == [(99, 159, 99, 159, 0)]


@pytest.mark.parametrize("penalty", [0.5, 1, 2, 4, 19])
def test_extension_pruning_does_not_change_alignments(monkeypatch, penalty):
    rng = random.Random(7)
    anchor = list(range(-8, 0))
    cases = []
    for _ in range(200):
        source = rng.choices(range(rng.choice([8, 1000])), k=70)
        text = (
            rng.choices(source, k=rng.randrange(20))
            + apply_random_edits(source, rng.randrange(60), rng)[rng.randrange(20) :]
        )
        cases.append(
            (
                text[::-1] + anchor + text,
                source[::-1] + anchor + source,
                [chaining.Match(len(text), 70, 8)],
            )
        )
    alignments = [list(chaining.align(*case, penalty)) for case in cases]
    monkeypatch.setattr(chaining, "_may_pay", lambda *_: True)
    assert alignments == [list(chaining.align(*case, penalty)) for case in cases]


def test_consecutive_seeds_match_first_occurrence_as_one_run(spark):
    docs = documents(
        spark,
        [
            f"{generate_text(10 + n, n)} {generate_text(500, 'common')}"
            for n in range(40)
        ],
    ).repartition(5)
    seeds = full_length_seeds(
        docs.selectExpr("*", "sequence(0, 502 + doc_id) AS shared"), 8, 16, 50
    )
    result = with_first_occurrence(seeds)
    assert result.count() == 40
    assert sorted(collect_rows(result["doc_id", "source_id", "seeds"])) == [
        (n, 0, [10 + n, 10, 500]) for n in range(40)
    ]


def test_temporary_materialization_deletes_only_its_own_directory(spark):
    persistent_df = frames.materialize(spark.range(3))
    with frames.materialized_briefly(spark.range(5)) as temp_df:
        temp_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parents[1]
        assert temp_df.count() == 5 and temp_dir.exists()
    assert persistent_df.count() == 3 and not temp_dir.exists()


def test_query_is_sound_and_complete_on_sample_data(spark, sample_dir):
    texts = dict(
        collect_rows(
            queries.read_corpus_table(spark, sample_dir, "documents")["doc_id", "text"]
        )
    )
    assert_sound_and_complete(
        queries.repeated_document_passages(spark, sample_dir), texts
    )


def test_covers_passages_of_common_lines_and_repeated_words(spark):
    rng = random.Random(5)
    lines = [generate_text(length, length) for length in range(9, 50, 4)]
    texts = lines + [".\n".join(rng.choices(lines, k=4)) for _ in range(150)]
    texts += ["la " * 70, "la " * 3000, "a b " * 99] * 2
    assert_sound_and_complete(
        passages.find_repeated_passages(documents(spark, texts)), dict(enumerate(texts))
    )


def test_reports_edited_passage_as_one_span_and_enforces_min_length(spark):
    original = generate_words(160, "passage")
    edited = [*original[:30], "changed", *original[31:70], *original[72:110]]
    edited += ["added", *original[110:150], "x", *original[151:]]
    parts = [original, edited, original[20:69], original[20:70]]
    texts = [
        f"{generate_text(300, n)} {' '.join(part).upper()}! {generate_text(300, -n - 1)}"
        for n, part in enumerate(parts)
    ]
    result = passages.find_repeated_passages(documents(spark, texts))
    spans = result[
        "doc_id",
        "start_word",
        "end_word",
        "source_doc_id",
        "source_start_word",
        "source_end_word",
        "edits",
    ]
    assert sorted(collect_rows(spans)) == [
        (1, 300, 459, 0, 300, 460, 5),
        (3, 300, 350, 0, 320, 370, 0),
    ]


def replace_words(words, positions):
    return [
        f"changed{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def pad_with_random_text(parts):
    return [
        f"{generate_text(100, f'before{n}')} {' '.join(part)} {generate_text(100, f'after{n}')}"
        for n, part in enumerate(parts)
    ]


def test_detects_passages_with_edits_throughout(spark):
    edits = [(60, range(step, 59, step)) for step in (6, 7, 8, 10, 15)]
    edits += [(50, [2, 25, 47]), (60, range(24, 36)), (600, range(5, 595, 6))]
    parts = []
    for n, (length, positions) in enumerate(edits * 5):
        parts += [
            original := generate_words(length, n),
            replace_words(original, positions),
        ]
    texts = pad_with_random_text(parts)
    result = passages.find_repeated_passages(documents(spark, texts))
    assert_sound_and_complete(result, dict(enumerate(texts)))
    spans = sorted(
        collect_rows(
            result.selectExpr("doc_id", "source_doc_id", "end_word - start_word")
        )
    )
    assert [span[:2] for span in spans] == [(n + 1, n) for n in range(0, len(parts), 2)]
    assert all(length >= len(parts[doc_id]) - 5 for doc_id, _, length in spans)


def test_insertions_allow_source_shorter_than_min_length(spark):
    original = generate_words(48, "source")
    texts = pad_with_random_text(
        [original, [*original[:24], *generate_words(4, "inserted"), *original[24:]]]
    )
    result = passages.find_repeated_passages(documents(spark, texts), window=1)
    spans = result[
        "doc_id",
        "start_word",
        "end_word",
        "source_doc_id",
        "source_start_word",
        "source_end_word",
        "edits",
    ]
    assert collect_rows(spans) == [(1, 100, 152, 0, 100, 148, 4)]


def test_finds_source_despite_earlier_excerpts(spark):
    parts = []
    for n in range(10):
        original = generate_words(80, n)
        parts += [original[:45], original[35:], original, replace_words(original, [40])]
    result = passages.find_repeated_passages(
        documents(spark, pad_with_random_text(parts))
    )
    spans = result["doc_id", "source_doc_id", "start_word", "end_word", "edits"]
    assert sorted(collect_rows(spans)) == [
        (n + 3, n + 2, 100, 180, 1) for n in range(0, 40, 4)
    ]


def test_finds_all_sources_of_a_document_despite_many_excerpts(spark):
    originals = [generate_words(80, n) for n in range(20)]
    excerpts = [
        part for original in originals for part in (original[:45], original[35:])
    ] * 5
    combined_text = " ".join(
        pad_with_random_text(
            [
                *excerpts,
                *originals,
                *(replace_words(words, [40]) for words in originals),
            ]
        )[220:]
    )
    result = passages.find_repeated_passages(
        documents(spark, [*pad_with_random_text(excerpts + originals), combined_text])
    )
    spans = result["doc_id", "source_doc_id", "start_word", "end_word"]
    assert sorted(collect_rows(spans)) == [
        (220, 200 + n, 280 * n + 100, 280 * n + 180) for n in range(20)
    ]


def test_common_passage_yields_one_row_per_repeating_document(spark):
    texts = [
        f"{generate_text(10, n)} {generate_text(60, 'common')} {generate_text(10, -n - 1)}"
        for n in range(1500)
    ]
    result = passages.find_repeated_passages(documents(spark, texts))[
        "doc_id", "source_doc_id", "start_word", "end_word"
    ]
    assert sorted(collect_rows(result)) == [(n, 0, 10, 70) for n in range(1, 1500)]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original = generate_words(100, "original")
    rng = random.Random(3)
    parts = [original]
    for n in range(150):
        positions = range(rng.randrange(5, 12), 94, 7)
        parts.append(
            [
                f"changed{n}x{pos}" if pos in positions else word
                for pos, word in enumerate(original)
            ]
        )
    pair_counts = []
    original_similar_stretches = passages.similar_stretches

    def similar_stretches_spy(*args, **kwargs):
        pairs = original_similar_stretches(*args, **kwargs)
        pair_counts.append(pairs.select("doc_id", "source_id").distinct().count())
        return pairs

    monkeypatch.setattr(passages, "similar_stretches", similar_stretches_spy)
    result = passages.find_repeated_passages(
        documents(spark, pad_with_random_text(parts))
    )
    spans = result["doc_id", "start_word", "end_word"]
    assert (
        sorted(collect_rows(spans)) == [(n, 100, 200) for n in range(1, 151)]
        and sum(pair_counts) < 3000
    )


@pytest.fixture
def dealt_rows(spark, monkeypatch):
    """Record the row count of each DataFrame repartitioned by bucket."""
    row_counts = []
    original_repartition = type(spark.range(0)).repartition

    def repartition_spy(df, *keys):
        if keys == ("bucket",):
            row_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(spark.range(0)), "repartition", repartition_spy)
    return row_counts


def create_uncovered_documents(spark, texts):
    return documents(spark, texts).selectExpr(
        "doc_id", "text", "CAST(NULL AS array<array<int>>) AS covered"
    )


def test_seed_shuffle_rows_grow_at_most_linearly_with_input_size(spark, dealt_rows):
    text, totals = generate_text(2000, "long"), []
    for size in (2**22, 2**24):
        docs = create_uncovered_documents(spark, [text] * (size // len(text))).coalesce(
            1
        )
        stretches.find_shared_seeds(docs, size, reach=100)
        totals.append(sum(dealt_rows))
        dealt_rows.clear()
    assert 0 < totals[1] <= 4 * totals[0]


def test_stretch_shuffle_rows_grow_at_most_linearly_with_partitions(spark, dealt_rows):
    texts = [generate_text(90, n // 2) for n in range(200)]
    docs = create_uncovered_documents(spark, texts)
    size = sum(map(len, texts))
    totals = []
    seeds = stretches.find_shared_seeds(docs, size, reach=100)
    for num_partitions in ("4", "16"):
        options = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with session_options(
            spark, options | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            stretches.similar_stretches(
                docs, seeds, size, min_words=50, min_identity=0.8, trial=False
            )
        totals.append(dealt_rows[-1])
    assert 0 < totals[1] <= 4 * totals[0]


def test_shared_seeds_use_one_row_per_document_and_exclude_covered_repeats(spark):
    def collect_marks(df):
        return {
            row.doc_id: np.frombuffer(row.marks, np.int64).tolist()
            for row in df.collect()
        }

    shared_seeds = stretches.find_shared_seeds(
        create_uncovered_documents(spark, [generate_text(30, "line")] * 20),
        5000,
        reach=100,
    )
    assert shared_seeds.count() == 20
    assert collect_marks(shared_seeds) == {
        n: [8 * pos + 6 + (n > 0) for pos in range(26)] for n in range(20)
    }
    result = stretches.exclude_covered_repeats(
        shared_seeds.selectExpr("*", "array(array(10, 20), array(0, 12)) AS covered")
    )
    is_uncovered = [pos in (8, 9) or pos > 15 for pos in range(26)]
    assert collect_marks(result) == {
        n: [8 * pos + 4 + is_uncovered[pos] * (2 + (n > 0)) for pos in range(26)]
        for n in range(20)
    }


def test_passage_removal_handles_edge_case_rows(spark):
    passage = generate_text(80, "passage")
    long_text = generate_text(150_000, 1)
    unchanged = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (-(2**63), f"{long_text} {passage}"),
        (None, passage),
    ]
    rows = [
        *unchanged,
        (5, f"😀 Before: {passage}. After"),
        (2**63 - 1, passage),
        (2**63 - 1, passage),
    ]
    result = passages.remove_repeated_passages(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    )
    expected = [*unchanged, (5, "😀 Before: . After"), (2**63 - 1, "")]
    assert_rows_preserved(
        result, with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, expected))
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=str)
def test_empty_input_has_no_passages(spark, texts):
    assert collect_rows(passages.find_repeated_passages(documents(spark, texts))) == []
