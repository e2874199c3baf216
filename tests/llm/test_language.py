"""Tests for language identification, using two synthetic languages of random strings over different alphabets."""

import re
import unicodedata

import numpy as np
import pytest

from ratewell.llm import language, queries
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_rows_preserved,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

ALPHABETS = {"aa": "abcdé", "bb": "cdöxyz"}


@pytest.fixture(scope="module")
def prototypes(spark):
    rows = [
        (n, generate_text(200, n, letters=alphabet), lang, None)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [(1, "qqq", None, None), (2, None, "cc", None), (3, "123", "dd", None)]
    return language.learn_prototypes(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    )


def reference_trigram_profile(text, dimensions):
    normalized_text = "\0" + "".join(
        f"{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    vectors = [
        1
        - 2 * np.unpackbits(language.letter_bits(ord(char), dimensions, 3)).astype(int)
        for char in normalized_text
    ]
    trigrams = (
        np.roll(a, 16) * np.roll(b, 8) * c
        for a, b, c in zip(vectors, vectors[1:], vectors[2:])
    )
    return sum(trigrams, np.zeros(dimensions))


def test_profiles_match_reference_trigram_encoding():
    texts = [
        "Hello,  WORLD!",
        "",
        "a",
        "12 -",
        "Straße 日本語 x_y",
        generate_text(400, 1),
    ]
    expected = np.array([reference_trigram_profile(text, 128) for text in texts])
    assert (language.bundled_profiles(texts, np.arange(6), 128, 3) == expected).all()
    assert (
        language.bundled_profiles(texts, np.arange(6) % 2, 128, 3)
        == [expected[::2].sum(0), expected[1::2].sum(0)]
    ).all()


def test_nfc_and_nfd_text_have_same_profile():
    texts = [
        unicodedata.normalize(form, "déjà vu, señor Müller") for form in ("NFC", "NFD")
    ]
    composed, decomposed = language.bundled_profiles(texts, np.arange(2), 128, 3)
    assert (composed == decomposed).all()


def test_vowel_signs_distinguish_languages_and_standalone_marks_are_ignored(spark):
    learned_prototypes = language.learn_prototypes(
        create_df(
            spark, DOCUMENTS_SCHEMA, [(1, "काला माला", "aa"), (2, "किलि मिलि", "bb")]
        )
    )
    result_df = language.identify_languages(
        documents(spark, ["माला", "मिलि", "❤\ufe0f \u0301"]), learned_prototypes
    )
    assert sorted(collect_rows(result_df["doc_id", "lang_pred"])) == [
        (0, "aa"),
        (1, "bb"),
        (2, "und"),
    ]


def test_held_out_accuracy(spark, sample_dir):
    ground_truth_df = queries.read_corpus_table(spark, sample_dir, "documents")
    rows = collect_rows(
        queries.predicted_languages(spark, sample_dir).join(
            ground_truth_df.select("doc_id", "lang"), "doc_id"
        )
    )
    assert len(rows) == ground_truth_df.count() and all(
        0 <= row[3] <= 1 for row in rows
    )
    assert (
        np.mean(
            [predicted == lang for _, held_out, predicted, _, lang in rows if held_out]
        )
        > 0.98
    )


def test_edge_case_rows(spark, prototypes):
    assert prototypes.languages == ("aa", "bb")
    mixed_language_text = f"{generate_text(20_000, 1, letters=ALPHABETS['aa'])} {generate_text(200_000, 2, letters=ALPHABETS['bb'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "4 + 5 = 9"),
        (4, mixed_language_text),
        (None, "ABÉ abab"),
        (5, "xyz"),
        (5, "xyz"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    result_df = language.identify_languages(docs_df, prototypes)
    assert_rows_preserved(result_df, docs_df, "lang_pred", "score")
    predictions = {
        doc_id: (lang, score > 0)
        for doc_id, lang, score in collect_rows(
            result_df["doc_id", "lang_pred", "score"]
        )
    }
    undetermined = dict.fromkeys([1, 2, 3], ("und", False))
    assert predictions == undetermined | {
        4: ("bb", True),
        None: ("aa", True),
        5: ("bb", True),
    }


def test_filters_out_unknown_languages_and_empty_texts(spark, prototypes):
    texts = [
        generate_text(30, 1, letters=ALPHABETS["aa"]),
        generate_text(300, 1, letters="абвгд"),
        None,
        "?!",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    assert_rows_preserved(
        language.filter_identified_languages(docs_df, prototypes),
        docs_df.filter("doc_id = 0"),
    )


def test_ties_are_broken_alphabetically(spark):
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "same words", "zz", None), (2, "same words", "yy", None)],
    )
    result_df = language.identify_languages(docs_df, language.learn_prototypes(docs_df))
    assert collect_rows(result_df.select("lang_pred", "score")) == [("yy", 1.0)] * 2


def test_empty_tables(spark, prototypes):
    assert (
        collect_rows(language.identify_languages(documents(spark, []), prototypes))
        == []
    )
    untrained_result_df = language.identify_languages(
        documents(spark, ["text"]), language.learn_prototypes(documents(spark, []))
    )
    assert collect_rows(untrained_result_df.select("lang_pred", "score")) == [
        ("und", 0.0)
    ]
