"""Distributed window operations on sequences that are too large for a single task.

A window partitioned by currency sorts a currency's whole history in one task, and fixed time buckets
are vulnerable to skew. A :class:`SlicedSequence` instead range-partitions the rows at sampled quantiles
into *slices* of roughly equal size. Windows run within each slice. Cross-slice state (the previous row,
a running total) is computed from one summary row per slice and joined back.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratewell.operators.slicing import (
    SLICE,
    isolate_ties,
    sample_boundaries,
    with_slice_number,
)
from ratewell.session import get_shuffle_partitions
from ratewell.sources.scratch import checkpoint


class RunningAggregate(NamedTuple):
    """Specification of a running aggregate over ``value``."""

    value: Column
    backward: bool
    # Window aggregate applied to rows sorted in the scan direction.
    aggregate: Callable[[Column], Column]
    # Order-independent equivalent, used for the per-slice summaries.
    summarise: Callable[[Column], Column]
    # Merges two partial results, the one farther from the current row first. Either may be null.
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column, backward: bool = False) -> RunningAggregate:
    return RunningAggregate(
        value, backward, F.sum, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def running_min(value: Column, backward: bool = False) -> RunningAggregate:
    return RunningAggregate(value, backward, F.min, F.min, F.least)


def running_max(value: Column, backward: bool = False) -> RunningAggregate:
    return RunningAggregate(value, backward, F.max, F.max, F.greatest)


def nearest(value: Column, backward: bool = False) -> RunningAggregate:
    """Forward-fill or backward-fill the nearest non-null ``value``. Values must sort in the same order as their rows."""
    summarise = F.min if backward else F.max
    return RunningAggregate(
        value,
        backward,
        lambda c: F.last(c, True),
        summarise,
        lambda acc, x: F.coalesce(x, acc),
    )


@dataclass(frozen=True)
class SlicedSequence:
    """Rows ordered by ``order`` within each group of ``keys``, partitioned by key and slice."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    tie_break: str | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: Iterable[str],
        keys: Iterable[str] = (),
        like: DataFrame | None = None,
        tie_break: str | None = None,
    ) -> "SlicedSequence":
        """Split ``rows`` into slices. ``order`` must be unique per key, and order and key columns must be non-null.

        ``like`` is sampled instead of ``rows`` when those are expensive to compute. It must contain the leading
        order columns, and should be at least as dense as ``rows`` across the whole range.

        With ``tie_break``, the order is a single bigint column that may have ties. Tied rows get equal running
        aggregates, and ``tie_break``, a second bigint column, lets a heavily skewed value span many slices.
        """
        keys, order = tuple(keys), tuple(order)
        like = rows if like is None else like
        sort_keys = like.select(
            *[column for column in (*order, tie_break) if column in like.columns]
        )
        boundaries = sample_boundaries(sort_keys)
        sliced = with_slice_number(
            rows,
            isolate_ties(boundaries) if tie_break else boundaries,
            sort_keys.dtypes,
        )
        # Joining the summaries back makes Spark infer this filter on their branch of the plan only. Applying it
        # to both keeps the branches identical, so they reuse one shuffle.
        for key in keys:
            sliced = sliced.filter(f"`{key}` IS NOT NULL")
        # Windows cost more per byte than AQE assumes when coalescing partitions, so pin the count for large inputs.
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        fixed_count = [num_partitions] if len(boundaries) >= num_partitions else []
        return cls(
            sliced.repartition(*fixed_count, *keys, SLICE), keys, order, tie_break
        )

    def within_slice(self, backward: bool = False) -> WindowSpec:
        """Return a window over the rows of each slice."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(
            *_sort_order(self.order, backward)
        )

    def across_slices(self, backward: bool = False) -> WindowSpec:
        """Return a window over each key's :meth:`summaries`. Its size is bounded by the maximum slice count."""
        return Window.partitionBy(*self.keys).orderBy(*_sort_order([SLICE], backward))

    def summaries(self, **aggregates: Column) -> DataFrame:
        """Return one row per key and slice with ``aggregates`` and ``lowest``, the minimum of each order column."""
        columns = [column for column in (*self.order, self.tie_break) if column]
        lowest = F.expr(
            f"struct({', '.join(f'min(`{column}`) AS `{column}`' for column in columns)})"
        )
        summaries = self.rows.groupBy(*self.keys, SLICE).agg(
            lowest.alias("lowest"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        # This always-true filter stops Spark from pruning the order columns from this branch, preserving shuffle reuse.
        return summaries.filter(
            " AND ".join(f"lowest.`{column}` IS NOT NULL" for column in columns)
        )

    def joined(self, per_slice: DataFrame, how: str = "left") -> DataFrame:
        """Join the rows to ``per_slice`` on key and slice."""
        return self.rows.join(per_slice.drop("lowest"), [*self.keys, SLICE], how)

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the previous row's order columns and ``columns`` (null for a key's first row)."""
        return self._with_neighbour("previous", columns, F.lag, F.max)

    def with_next(self, *columns: str) -> DataFrame:
        """Add ``next``, a struct of the next row's order columns and ``columns`` (null for a key's last row)."""
        return self._with_neighbour("next", columns, F.lead, F.min)

    def with_running(self, **specs: RunningAggregate) -> DataFrame:
        """Add running aggregates over the current row and all preceding rows, or all following rows if backward."""
        summaries = self.summaries(
            **{f"_{name}": spec.summarise(spec.value) for name, spec in specs.items()}
        )
        windows = {
            backward: self._running_windows(backward)
            for backward in {spec.backward for spec in specs.values()}
        }
        carryover_aggs = {}
        local_aggs = {}
        merged_aggs = {}
        for name, spec in specs.items():
            local_window, *summary_windows = windows[spec.backward]
            summary = F.col(f"_{name}")
            carryover_aggs[f"_{name}"] = reduce(
                spec.merge, [spec.aggregate(summary).over(w) for w in summary_windows]
            )
            local_aggs[name] = spec.aggregate(spec.value).over(local_window)
            merged_aggs[name] = spec.merge(summary, F.col(name))
        return (
            self.joined(summaries.withColumns(carryover_aggs))
            .withColumns(local_aggs)
            .withColumns(merged_aggs)
            .drop(SLICE, *carryover_aggs)
        )

    def runs(self, value: str, *columns: str) -> DataFrame:
        """Return one row per maximal run of consecutive rows with the same non-null ``value`` (gaps and islands).

        The result has the keys, the value, ``length`` and three structs of the order columns and ``columns``: the
        run's ``first`` and ``last`` rows and the ``next`` row after it, which is null for a key's last run.
        """
        partial_runs = checkpoint(self._runs_within_slices(value, columns))
        at_boundary = F.col("opens_slice") | F.col("next").isNull()

        # Only the first and last partial runs of a slice can extend into adjacent slices.
        window = Window.partitionBy(*self.keys).orderBy("first")
        continues_run = F.col("opens_slice") & F.col(value).eqNullSafe(
            F.lag(value).over(window)
        )
        merged_runs = (
            partial_runs.filter(at_boundary)
            .withColumns(
                {
                    "next": F.coalesce("next", F.lead("first").over(window)),
                    "opens": ~continues_run,
                }
            )
            .withColumn(
                "run",
                F.count_if("opens").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*self.keys, "run", value)
            .agg(
                F.sum("length").alias("length"),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.max_by("next", "last").alias("next"),
            )
        )
        return (
            partial_runs.filter(~at_boundary)
            .drop("opens_slice")
            .unionByName(merged_runs.drop("run"))
        )

    def _runs_within_slices(self, value: str, columns: tuple[str, ...]) -> DataFrame:
        window = self.within_slice()
        row = F.struct(*self.order, *columns)
        flagged = self.rows.withColumns(
            {
                "position": F.row_number().over(window).cast("bigint"),
                "next": F.lead(row).over(window),
                "opens": ~F.col(value).eqNullSafe(F.lag(value).over(window)),
                "closes": ~F.col(value).eqNullSafe(F.lead(value).over(window)),
            }
        )
        run_start = F.last(
            F.when(F.col("opens"), F.struct(row.alias("row"), "position")),
            ignorenulls=True,
        )
        return (
            flagged.withColumn(
                "opening",
                run_start.over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .filter("closes")
            .select(
                *self.keys,
                value,
                (F.col("position") - F.col("opening.position") + 1).alias("length"),
                F.col("opening.row").alias("first"),
                row.alias("last"),
                "next",
                (F.col("opening.position") == 1).alias("opens_slice"),
            )
        )

    def _with_neighbour(
        self,
        name: str,
        columns: tuple[str, ...],
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        row = F.struct(*self.order, *columns)
        boundary_rows = self.summaries(_edge=boundary_agg(row))
        rows = self.joined(
            boundary_rows.withColumn(
                "_edge", offset_fn("_edge").over(self.across_slices())
            )
        )
        neighbour = F.coalesce(offset_fn(row).over(self.within_slice()), "_edge")
        return rows.withColumn(name, neighbour).drop(SLICE, "_edge")

    def _running_windows(self, backward: bool) -> list[WindowSpec]:
        """Return a running aggregate's windows: first over its own slice's rows, then over other slices' summaries."""
        preceding_slices = self.across_slices(backward).rowsBetween(
            Window.unboundedPreceding, -1
        )
        if not self.tie_break:
            return [
                self.within_slice(backward).rowsBetween(Window.unboundedPreceding, 0),
                preceding_slices,
            ]
        tied_slices = Window.partitionBy(*self.keys, F.col("lowest")[self.order[0]])
        following_ties = tied_slices.orderBy(
            *_sort_order([SLICE], not backward)
        ).rowsBetween(Window.unboundedPreceding, -1)
        return [
            self.within_slice(backward).rangeBetween(Window.unboundedPreceding, 0),
            preceding_slices,
            following_ties,
        ]


def with_row_number(
    rows: DataFrame, *order: str, like: DataFrame | None = None
) -> DataFrame:
    """Add ``serial``, a 1-based global row number in the given order. See :meth:`SlicedSequence.of` for ``like``."""
    return SlicedSequence.of(rows, order, like=like).with_running(
        serial=running_sum(F.lit(1))
    )


def _sort_order(columns: Iterable[str], backward: bool) -> list[Column | str]:
    return [F.desc(column) if backward else column for column in columns]
