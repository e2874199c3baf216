"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from ratewell.llm import decontamination, queries
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_matches_corpus_sql,
    assert_rows_preserved,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_overlap(text, items, window_words):
    def tokenize(raw_text):
        lowered = (raw_text or "").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        size = min(window_words, len(item_words := tokenize(item_text)))
        ngrams = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for i in range(len(words)):
            if words[i : i + size] in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_corpus_sql(
        result_df, queries.BENCHMARK_CONTAMINATION_SQL, sample_dir
    )
    assert not result_df.filter("contaminated").isEmpty()


@pytest.mark.parametrize(
    "automaton_characters", [10**6, 300], ids=["one automaton", "several"]
)
def test_overlap_matches_brute_force_search(spark, automaton_characters):
    rng = random.Random(1)

    def generate_random_text(count):
        words = rng.choices(["a", "A", "ab", "é", "É", "7", "b c", "😀"], k=count)
        return "".join(word + rng.choice([" ", "_", ",\n", "\0"]) for word in words)

    items = [
        (
            rng.choice([None, 2, 10, 33, 100]),
            generate_random_text(rng.choice([0, 2, 3, 9])),
        )
        for _ in range(30)
    ] + [(5, None)]
    texts = [generate_random_text(rng.randrange(60)) for _ in range(120)] + [None, ""]
    overlap_df = decontamination.find_benchmark_overlap(
        documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, items),
        window_words=4,
        automaton_characters=automaton_characters,
    )
    rows = sorted(
        collect_rows(
            overlap_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        )
    )
    assert [row[1:] for row in rows] == [
        reference_overlap(text, items, 4) for text in texts
    ]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    item = "q1", "What is six times 7?", "Forty two"
    benchmark_df = create_df(
        spark, "item_id string, question string, answer string", [item]
    )
    texts = [
        "\ufeff😀 so:  WHAT is six -- times 7 ?! Surely forty-two.",
        "forty twofold",
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    options = {"fields": ["question", "answer"]}
    overlap_rows = (
        decontamination.find_benchmark_overlap(docs_df, benchmark_df, **options)
        .orderBy("doc_id")
        .collect()
    )
    matched_passages = [
        [row.text[span.start_char : span.end_char] for span in row.spans]
        for row in overlap_rows
    ]
    assert matched_passages == [["WHAT is six -- times 7", "forty-two"], [], []]
    cleaned_df = decontamination.remove_benchmark_passages(
        docs_df, benchmark_df, **options
    )
    assert sorted(collect_rows(cleaned_df["doc_id", "text"])) == list(
        enumerate(["\ufeff😀 so:   ?! Surely .", *texts[1:]])
    )
    assert_rows_preserved(cleaned_df, docs_df, "text")


def test_drops_only_documents_with_at_least_five_percent_overlap(spark):
    benchmark_df = with_conflicting_columns(
        create_df(
            spark, BENCHMARK_SCHEMA, [(1, leaked_text := generate_text(13, "leak"))]
        )
    )
    clean_rows = [
        (1, f"{generate_text(248, 1)} {leaked_text}"),
        (2, None),
        (None, ""),
        (3, "twice"),
        (3, "twice"),
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            [
                *clean_rows,
                (4, f"{generate_text(247, 1)} {leaked_text}"),
                (None, leaked_text),
            ],
        )
    )
    assert_rows_preserved(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, clean_rows)),
    )


def test_finds_match_at_end_of_long_document(spark):
    docs_df = documents(spark, [f"{generate_text(300_000, 1)} the end"])
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "The End")])
    assert collect_rows(
        decontamination.find_benchmark_overlap(docs_df, benchmark_df)[
            "n_words", "n_hit"
        ]
    ) == [(300_002, 2)]


def test_removes_many_matches_from_one_document(spark):
    docs_df = documents(spark, ["é the " * 200_000])
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "the")])
    assert (
        decontamination.remove_benchmark_passages(docs_df, benchmark_df).first().text
        == "é  " * 200_000
    )


def test_empty_tables(spark):
    assert (
        collect_rows(
            decontamination.find_benchmark_overlap(
                documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
            )
        )
        == []
    )
    unmatched_df = decontamination.find_benchmark_overlap(
        documents(spark, ["a b"]), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_rows(
        unmatched_df["n_words", "n_hit", "item_ids", "contaminated"]
    ) == [(2, 0, [], False)]
