"""Column expressions for text spans: structs of ``start_word``, ``end_word``, ``start_char`` and ``end_char``.

Offsets are zero-based and ends are exclusive. Merging and removal both take time linear in the text length,
regardless of the number of spans.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_FIELDS = ("start_word", "end_word", "start_char", "end_char")
SPANS_TYPE = f"array<struct<{', '.join(f'{name}: int' for name in SPAN_FIELDS)}>>"


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent.

    With starts and ends sorted independently, a gap occurs exactly where a start is greater than the previous end.
    """

    def merge(bounds: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = (
                F.get(bounds["starts"], index)["start_word"]
                > F.get(bounds["ends"], index - 1)["end_word"]
            )
            return F.coalesce(has_gap, F.lit(True))

        starts = F.filter(bounds["starts"], lambda _, index: has_gap_before(index))
        ends = F.filter(bounds["ends"], lambda _, index: has_gap_before(index + 1))
        return F.arrays_zip(
            starts["start_word"],
            ends["end_word"],
            starts["start_char"],
            ends["end_char"],
        ).cast(SPANS_TYPE)

    ends = F.transform(spans, lambda span: span.dropFields("start_word", "start_char"))
    return _evaluate_once(
        F.struct(F.sort_array(spans).alias("starts"), F.sort_array(ends).alias("ends")),
        merge,
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``. The spans must be sorted and disjoint."""
    starts = F.concat(F.array(F.lit(0)), spans["end_char"])
    ends = F.concat(spans["start_char"], F.array(F.length(text)))

    def concat_remaining(encoded: Column) -> Column:
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(encoded, 4 * start + 1, 4 * (end - start)),
        )
        bom = F.lit(codecs.BOM_UTF32_BE)
        return F.array_join(
            F.transform(
                segments, lambda segment: F.decode(F.concat(bom, segment), "UTF-32")
            ),
            "",
        )

    # UTF-32 uses four bytes per character, so an offset can be located without scanning from the start.
    return F.when(
        F.size(spans) > 0, _evaluate_once(F.encode(text, "UTF-32"), concat_remaining)
    ).otherwise(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
