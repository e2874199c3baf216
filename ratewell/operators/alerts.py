"""Alerts for rates that have moved by a relative threshold since the last alert.

Each alert sets the anchor (reference rate) for the next, so the replay appears sequential. It can be parallelized
because, for any incoming anchor, the first alert in a slice of the history is a new high or low of that slice
(a *record*), and later alerts no longer depend on the incoming anchor:

1. For each record that could be a slice's first alert, compute the slice's final anchor and alert count.
2. For each final anchor, find the next slice and record that trigger an alert. This defines a *transition*.
3. Use pointer doubling to find the transitions reachable from the first quote in a logarithmic number of joins.
4. Replay the slices on that path from their actual incoming anchors.

A slow, monotonic drift makes every quote a record, so no step collects all of a currency's records in one task.
All comparisons use integer units.
"""

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewell.functions.numbers import from_units, to_units
from ratewell.operators.history import quote_sequence
from ratewell.operators.slicing import SLICE
from ratewell.session import get_shuffle_partitions
from ratewell.sources.scratch import checkpoint

Batches = Iterable[pa.RecordBatch]
_SLICE_KEYS = ("currency_code", SLICE)
# A transition links the final anchor of one slice to the final anchor of a later slice.
_FROM = ("currency_code", "from_slice", "from_anchor")
_TO = (*_SLICE_KEYS, "anchor")
_FROM_FIELDS = "currency_code string, from_slice bigint, from_anchor bigint"


def rate_move_alerts(
    requests: DataFrame, responses: DataFrame, threshold: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return the quotes whose relative change from the current anchor is at least ``threshold``.

    A currency's first quote is its initial anchor, and each alert becomes the next anchor.
    """
    share = Fraction(threshold)
    if not 0 < share < 1 or share.denominator > 10**9:
        raise ValueError(
            "The threshold must lie between 0 and 1 and have at most 9 decimal places."
        )
    history = quote_sequence(requests, responses)
    quotes = checkpoint(
        history.rows.withColumn("units", to_units(F.col("rate"))).drop("rate")
    )
    initial_states = _reachable_transitions(
        _build_transitions(quotes, share)
    ).selectExpr(*_SLICE_KEYS, "from_anchor AS anchor", "alerts")
    alerts = _partition_and_sort(
        quotes.join(initial_states, list(_SLICE_KEYS))
    ).mapInArrow(
        partial(_replay_alerts, share),
        "currency_code string, id bigint, timestamp timestamp_ntz, units bigint, anchor bigint, alert_no bigint",
    )
    return alerts.filter(F.col("alert_no") > 0).select(
        F.col("id").alias("response_id"),
        "currency_code",
        "alert_no",
        "timestamp",
        from_units(F.col("units")).alias("rate"),
        from_units(F.col("anchor")).alias("anchor_rate"),
    )


def _partition_and_sort(df: DataFrame) -> DataFrame:
    return df.repartition(*_SLICE_KEYS).sortWithinPartitions(
        *_SLICE_KEYS, "timestamp", "id"
    )


def _build_transitions(quotes: DataFrame, share: Fraction) -> DataFrame:
    """Return every candidate transition with the number of ``alerts`` it raises.

    Each currency starts in slice -1 with a sentinel anchor of zero, so its first quote always triggers an alert.
    """
    record_schema = f"currency_code string, {SLICE} bigint, place bigint, units bigint, anchor bigint, alerts bigint"
    records = checkpoint(
        _partition_and_sort(quotes).mapInArrow(
            partial(_compute_record_outcomes, share), record_schema
        )
    )
    ranges = checkpoint(
        quotes.groupBy(*_SLICE_KEYS).agg(
            F.min("units").alias("low"), F.max("units").alias("high")
        )
    )
    anchors = (
        records.select(*_TO)
        .union(ranges.selectExpr("currency_code", "-1L", "0L"))
        .distinct()
        .toDF(*_FROM)
    )
    next_slices = _lookup_anchors(
        anchors,
        ranges,
        ["currency_code"],
        partial(_find_next_alert_slice, share),
        f"{SLICE} bigint",
    )
    outcome_schema = f"{SLICE} bigint, anchor bigint, alerts bigint"
    return _lookup_anchors(
        next_slices,
        records,
        list(_SLICE_KEYS),
        partial(_find_first_alert_record, share),
        outcome_schema,
    )


def _lookup_anchors(
    anchors: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    lookup_fn: Callable,
    result_schema: str,
) -> DataFrame:
    """Cogroup ``anchors`` with ``lookup_df`` on ``keys`` and apply ``lookup_fn`` to each group.

    Keys with more anchors than lookup rows are salted across several tasks, with the lookup rows replicated to each.
    """
    tagged_keys = anchors.selectExpr(*keys, "true AS asks").union(
        lookup_df.selectExpr(*keys, "false")
    )
    salt_factor = "ceil(count_if(asks) / count_if(NOT asks))"
    task_counts = tagged_keys.groupBy(keys).agg(
        F.expr(
            f"least({salt_factor}, {get_shuffle_partitions(lookup_df.sparkSession)}) AS tasks"
        )
    )
    salted = anchors.join(task_counts, keys).selectExpr(
        "*", "pmod(xxhash64(from_slice, from_anchor), tasks) AS task"
    )
    replicated = lookup_df.join(task_counts.filter("tasks > 0"), keys).selectExpr(
        "*", "explode(sequence(0, tasks - 1)) AS task"
    )
    cogrouped = salted.groupBy(*keys, "task").cogroup(
        replicated.toDF(*replicated.columns).groupBy(*keys, "task")
    )
    return checkpoint(
        cogrouped.applyInArrow(lookup_fn, f"{_FROM_FIELDS}, {result_schema}")
    )


def _find_next_alert_slice(
    share: Fraction, anchors: pa.Table, ranges: pa.Table
) -> pa.Table:
    slice_ids, lows, highs = (
        ranges.sort_by(SLICE)[name].to_numpy().astype(np.int64)
        for name in (SLICE, "low", "high")
    )
    start_pos = np.searchsorted(
        slice_ids, anchors["from_slice"].to_numpy(), side="right"
    )
    alert_pos = _MinMaxSparseTable(lows, highs, share).first_move(
        anchors["from_anchor"].to_numpy(), start_pos
    )
    has_alert = alert_pos < len(slice_ids)
    return (
        anchors.select(_FROM)
        .filter(has_alert)
        .append_column(SLICE, pa.array(slice_ids[alert_pos[has_alert]]))
    )


def _find_first_alert_record(
    share: Fraction, anchors: pa.Table, records: pa.Table
) -> pa.Table:
    records = records.sort_by("place")
    anchor = anchors["from_anchor"].to_numpy()
    rise_pos = np.searchsorted(
        np.maximum.accumulate(records["units"].to_numpy()),
        anchor + _min_alert_delta(anchor, share),
    )
    fall_pos = np.searchsorted(
        np.maximum.accumulate(-records["units"].to_numpy()),
        _min_alert_delta(anchor, share) - anchor,
    )
    first_alerts = records.take(np.minimum(rise_pos, fall_pos)).select(
        [SLICE, "anchor", "alerts"]
    )
    return pa.table(
        [*anchors.select(_FROM).columns, *first_alerts.columns],
        [*_FROM, *first_alerts.column_names],
    )


def _reachable_transitions(transitions: DataFrame) -> DataFrame:
    """Return the transitions reachable from each currency's start, with the last alert number before each.

    After n iterations, ``jumps`` span 2^n transitions and ``reached`` holds the first 2^n anchors.
    The first quote is alert 0.
    """
    reached = transitions.filter("from_slice = -1").selectExpr(
        *_FROM,
        f"from_slice AS {SLICE}",
        "from_anchor AS anchor",
        "-1L AS alerts",
        "true AS is_taken",
    )
    jumps = transitions.withColumn("is_taken", F.lit(False))
    while not jumps.isEmpty():
        next_jumps = jumps.drop("is_taken").toDF(
            *_TO, "next_slice", "next_anchor", "more"
        )
        extended_paths = reached.union(jumps).join(next_jumps, list(_TO))
        extended_paths = extended_paths.selectExpr(
            *_FROM, "next_slice", "next_anchor", "alerts + more", "is_taken"
        )
        paths = checkpoint(reached.union(extended_paths))
        reached = paths.filter("is_taken")
        jumps = paths.filter("NOT is_taken")
    return transitions.drop("alerts").join(
        reached.select(*_TO, "alerts").toDF(*_FROM, "alerts"), list(_FROM)
    )


def _compute_record_outcomes(
    share: Fraction, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for (code, slice_id), slice_batches in _group_by_slice(batches):
        records = anchors = alert_counts = np.empty(0, np.int64)
        low, high = np.iinfo(np.int64).max, 0
        for batch in slice_batches:
            segment = _QuoteSegment(batch, share)
            rates = segment.rates
            lows = np.minimum.accumulate(np.r_[low, rates])
            highs = np.maximum.accumulate(np.r_[high, rates])
            # Once the slice's range reaches twice the threshold, any incoming anchor has triggered its first alert.
            can_be_first_alert = highs[:-1] - lows[:-1] < 2 * _min_alert_delta(
                highs[:-1], share
            )
            record_pos = np.flatnonzero(
                ((rates < lows[:-1]) | (rates > highs[:-1])) & can_be_first_alert
            )
            first_alert_pos = np.r_[segment.first_move(anchors), record_pos]
            last_rates, counts = segment.outcomes()
            anchors = np.where(
                counts[first_alert_pos] > 0,
                last_rates[first_alert_pos],
                np.r_[anchors, rates[record_pos]],
            )
            alert_counts = (
                np.r_[alert_counts, np.zeros_like(record_pos)] + counts[first_alert_pos]
            )
            records = np.r_[records, rates[record_pos]]
            low = lows[-1]
            high = highs[-1]
        size = len(records)
        columns = [
            pa.repeat(code, size),
            pa.repeat(slice_id, size),
            np.arange(size),
            records,
            anchors,
            alert_counts,
        ]
        yield pa.record_batch(
            columns, names=[*_SLICE_KEYS, "place", "units", "anchor", "alerts"]
        )


def _replay_alerts(share: Fraction, batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, slice_batches in _group_by_slice(batches):
        anchor = last_alert_no = None
        for batch in slice_batches:
            if anchor is None:
                anchor = batch["anchor"][0].as_py()
                last_alert_no = batch["alerts"][0].as_py()
            segment = _QuoteSegment(batch, share)
            alert_positions = segment.alerts_from(anchor)
            anchors = np.r_[anchor, segment.rates[alert_positions]]
            yield (
                batch.select(["currency_code", "id", "timestamp", "units"])
                .take(alert_positions)
                .append_column("anchor", pa.array(anchors[:-1]))
                .append_column(
                    "alert_no",
                    pa.array(last_alert_no + 1 + np.arange(len(alert_positions))),
                )
            )
            anchor = anchors[-1]
            last_alert_no = last_alert_no + len(alert_positions)


class _MinMaxSparseTable:
    """Sparse table over consecutive rate ranges, storing the min and max of every window of size 1, 2, 4, ..."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, share: Fraction):
        self._share = share
        self._levels = [(1, lows, highs)]
        while self._levels[-1][0] < len(self._levels[-1][1]):
            width, lows, highs = self._levels[-1]
            next_level = np.minimum(lows[:-width], lows[width:]), np.maximum(
                highs[:-width], highs[width:]
            )
            self._levels.append((2 * width, *next_level))

    def first_move(
        self, anchors: np.ndarray, start: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each anchor's first alert position at or after ``start``, or the input length if there is none."""
        min_delta = _min_alert_delta(anchors, self._share)
        lower_bound = anchors - min_delta
        upper_bound = anchors + min_delta
        pos = np.zeros_like(anchors) + start
        for width, lows, highs in reversed(self._levels):
            within_bounds = (lows.take(pos, mode="clip") > lower_bound) & (
                highs.take(pos, mode="clip") < upper_bound
            )
            pos += width * (within_bounds & (pos < len(lows)))
        return pos


class _QuoteSegment(_MinMaxSparseTable):
    """A batch of consecutive quotes within one slice."""

    def __init__(self, batch: pa.RecordBatch, share: Fraction):
        self.rates = batch["units"].to_numpy()
        super().__init__(self.rates, self.rates, share)
        self._following = self.first_move(self.rates, np.arange(1, len(self.rates) + 1))

    def outcomes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the last alert's rate and the alert count for each possible position of the first alert.

        An extra trailing entry covers the case where the segment raises no alert.
        """
        size = len(self.rates)
        has_next = self._following < size
        last_pos = np.where(has_next, self._following, np.arange(size))
        counts = has_next.astype(np.int64)
        while (next_counts := counts[last_pos]).any():
            last_pos = last_pos[last_pos]
            counts = counts + next_counts
        return np.r_[self.rates[last_pos], 0], np.r_[counts + 1, 0]

    def alerts_from(self, anchor: int) -> np.ndarray:
        pos = self.first_move(np.array([anchor]))[0]
        alert_positions = []
        while pos < len(self.rates):
            alert_positions.append(pos)
            pos = self._following[pos]
        return np.array(alert_positions, np.int64)


def _min_alert_delta(anchors: np.ndarray | int, share: Fraction) -> np.ndarray | int:
    """Return ``ceil(anchors * share)``, the smallest change that triggers an alert, without integer overflow."""
    quotient, remainder = divmod(anchors, share.denominator)
    return quotient * share.numerator - (
        -remainder * share.numerator // share.denominator
    )


def _group_by_slice(
    batches: Batches,
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Split sorted batches at slice boundaries and group them as ``((currency_code, slice), batches)``."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = batch["currency_code"].dictionary_encode().indices
            slice_ids = batch[SLICE]
            boundaries = (
                np.flatnonzero(
                    np.diff(codes.to_numpy()) | np.diff(slice_ids.to_numpy())
                )
                + 1
            )
            yield from (
                batch[start:end]
                for start, end in zip([0, *boundaries], [*boundaries, len(batch)])
            )

    return groupby(
        split_batches(),
        key=lambda batch: tuple(batch[key][0].as_py() for key in _SLICE_KEYS),
    )
