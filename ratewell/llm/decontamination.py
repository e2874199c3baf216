"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Texts and benchmark items are normalised the same way: A to Z are lowercased, and a word is a run of ASCII letters,
digits and non-ASCII characters. The automaton holds every window (word n-gram) of the benchmark items. It scans each
normalised text once, and the matches are mapped back to character offsets in the original.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.llm.frames import materialize, pack_rows, unpack_rows
from ratewell.llm.spans import SPAN_FIELDS, SPANS_TYPE, merge_spans, remove_spans
from ratewell.llm.words import Words, apply_text_udf

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPAN_TYPE = pa.struct([(name, pa.int32()) for name in SPAN_FIELDS])


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 13,
    min_percent: int = 5,
    automaton_characters: int = 3_000_000,
) -> DataFrame:
    """Annotate each row with the overlap between its full ``text`` and the ``fields`` of ``benchmark``.

    A window is ``window_words`` consecutive words of a field (e.g. question or answer), or the whole field if it is
    shorter. These columns are added, replacing input columns of the same name:

    - ``n_words``: the number of words in the text.
    - ``n_hit``: the number of words covered by a matching window.
    - ``spans``: the matched ranges, as zero-based, end-exclusive word and character offsets in the original text.
    - ``item_ids``: the sorted ids, as strings, of the items with a matching window.
    - ``contaminated``: whether at least one word, and at least ``min_percent`` percent of the words, matched.

    Each row is returned once, without a shuffle. Null and empty texts have no words and are never contaminated, and
    an empty benchmark matches nothing. Item ids are deduplicated; an item with a null id still matches but is left
    out of ``item_ids``.

    Each broadcast automaton holds up to roughly ``automaton_characters`` characters, at about 60 bytes each. A
    larger benchmark is split into shards of that size, which are scanned sequentially and give the same result.
    """
    windows = materialize(_benchmark_windows(benchmark, fields, window_words))
    total_chars = (
        windows.agg(F.sum(F.length(F.concat_ws("", "window", "item")))).first()[0] or 1
    )
    num_shards = math.ceil(total_chars / automaton_characters)
    packed_df = pack_rows(
        docs, spans=F.array().cast(SPANS_TYPE), items=F.array().cast("array<string>")
    )
    for shard in range(num_shards):
        overlap = _scan_for_overlap(
            F.col("row.text"),
            windows.filter(
                F.pmod(F.xxhash64("window", "item"), F.lit(num_shards)) == shard
            ),
        )
        packed_df = (materialize(packed_df) if shard else packed_df).withColumn(
            "found", overlap
        )
        packed_df = packed_df.select(
            "row",
            "found.n_words",
            merge_spans(F.concat("spans", "found.spans")).alias("spans"),
            F.array_union("items", "found.items").alias("items"),
        )
    packed_df = packed_df.withColumn(
        "n_hit",
        F.expr(
            "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.start_word)"
        ),
    )
    return unpack_rows(
        packed_df,
        n_words=F.col("n_words"),
        n_hit=F.col("n_hit"),
        spans=F.col("spans"),
        item_ids=F.sort_array("items"),
        contaminated=(F.col("n_hit") > 0)
        & (100 * F.col("n_hit") >= min_percent * F.col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_overlap` flags under ``options`` and return the rest unchanged."""
    overlap_df = find_benchmark_overlap(
        pack_rows(docs, text=F.col("text")), benchmark, **options
    )
    return unpack_rows(overlap_df.filter("NOT contaminated"))


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Remove the spans found by :func:`find_benchmark_overlap` from ``text``, keeping every row."""
    overlap_df = find_benchmark_overlap(
        pack_rows(docs, text=F.col("text")), benchmark, **options
    )
    cleaned_text = remove_spans(F.col("text"), F.col("spans"))
    return unpack_rows(
        overlap_df.withColumn("row", F.col("row").withField("text", cleaned_text))
    )


def _benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return the distinct (``item``, ``window``) pairs. Each word in a window has a space on both sides."""
    texts = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        F.explode(F.array(*fields)).alias("text"),
    )
    words = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(_WORD_PATTERN), 0
    )
    return (
        texts.select("item", words.alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1))) AS start",
        )
        .selectExpr(
            "item",
            f"concat(' ', array_join(slice(words, start, {window_words}), ' '), ' ') AS window",
        )
        .distinct()
    )


def _scan_for_overlap(text: Column, windows: DataFrame) -> Column:
    items_by_window = defaultdict(set)
    for item, window in windows.collect():
        items_by_window[window].add(item)
    automaton = ahocorasick.Automaton()
    for window, item_ids in items_by_window.items():
        automaton.add_word(window, (window.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    broadcast_automaton = windows.sparkSession.sparkContext.broadcast(automaton)
    schema = f"n_words long, spans {SPANS_TYPE}, items array<string>"
    return apply_text_udf(
        lambda texts: _find_matches(texts, broadcast_automaton.value), schema, text
    )


def _find_matches(texts: list[str], automaton: ahocorasick.Automaton) -> pa.Array:
    words = Words(texts, _normalize_char)
    positions = words.single_spaced()
    # Adjacent texts are separated by two spaces, so a window cannot match across a text boundary.
    normalised = (
        np.maximum(words.folded[positions], ord(" ")).tobytes().decode("utf-32-le")
    )
    matches = list(automaton.iter(normalised)) if len(automaton) else []
    last_words = np.searchsorted(words.ends, positions[[end for end, _ in matches]])
    ranges = [[] for _ in texts]
    items = [set() for _ in texts]
    for last, text_idx, (_, (length, item_ids)) in zip(
        last_words.tolist(), words.owners[last_words].tolist(), matches
    ):
        first = last + 1 - length
        while ranges[text_idx] and ranges[text_idx][-1][1] >= first:
            first = min(first, ranges[text_idx].pop()[0])
        ranges[text_idx].append((first, last))
        items[text_idx].update(item_ids)
    spans = [
        [
            (
                first - word_offset,
                last + 1 - word_offset,
                words.starts[first] - char_offset,
                words.ends[last] - char_offset,
            )
            for first, last in text_ranges
        ]
        for text_ranges, word_offset, char_offset in zip(
            ranges, words.firsts, words.origins
        )
    ]
    columns = [
        words.counts,
        pa.array(spans, pa.list_(_SPAN_TYPE)),
        pa.array(map(list, items), pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])


def _normalize_char(character: str) -> str:
    if not character.isascii():
        return character
    return character.lower() if character.isalnum() else ""
