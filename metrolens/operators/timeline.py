"""Window functions that handle skewed keys.

``Window.partitionBy(key)`` sends all rows of a key to one task. A ``Timeline`` checks its input for skew first. A hot
key, one with at least half a task's share of the rows, is range-partitioned into slices of about equal size. Each slice
is windowed independently, then combined with a small table of partial aggregates from the other slices. All other keys
use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.operators.relational import union_all
from metrolens.sources.scratch import StagedTable, stage

MIN_SLICE_ROWS_SETTING = "spark.metrolens.minSliceRows"
MAX_SLICES_SETTING = "spark.metrolens.maxSlices"
_DEFAULT_MIN_SLICE_ROWS = 65_536
_SAMPLES_PER_SLICE = 64
_SLICE_KEYS = ["_hot_key", "_slice"]


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose per-slice results can be merged. Without ``aggregate``, it selects a value by position."""

    value: Column
    aggregate: Callable[[Column], Column] | None = None
    combine: Callable[[Column, Column], Column] = F.coalesce
    default: int | None = None
    next_row_only: bool = False


def total(value: Column) -> MergeableAggregate:
    """Sum the values, returning 0 for an empty frame."""
    return MergeableAggregate(
        value, F.sum, lambda acc, x: acc + F.coalesce(x, F.lit(0)), default=0
    )


def count_of(condition: Column) -> MergeableAggregate:
    return total(condition.cast("long"))


def greatest(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def least(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


def nearest(value: Column) -> MergeableAggregate:
    """Select the non-null value closest to the current row."""
    return MergeableAggregate(value)


def adjacent_row(*columns: Column | str) -> MergeableAggregate:
    """Select the adjacent row's columns as a struct (lag or lead), or null if the key has no such row."""
    return MergeableAggregate(F.struct(*columns), next_row_only=True)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``. The order columns must not be null.

    Tied rows stay in one slice, so ``order`` should end with a unique tiebreaker column.
    """

    keys: Sequence[str]
    order: Sequence[str]
    # ``_whole`` holds the keys that each fit in one task; ``_sliced`` holds any hot-key rows, with their slice IDs.
    _whole: Sequence[DataFrame]
    _sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        source: DataFrame | StagedTable,
        keys: Sequence[str],
        order: Sequence[str],
        min_slice_rows: int = _DEFAULT_MIN_SLICE_ROWS,
    ) -> Timeline:
        """Stage the input if needed and split its hot keys into slices. Without keys, all rows form one series.

        Use a lower ``min_slice_rows`` for wide rows. The session config, if set, overrides this argument.
        """
        staged = source if isinstance(source, StagedTable) else stage(source)
        slice_size = _get_slice_size(
            staged.rows.sparkSession, staged.count, min_slice_rows
        )
        if staged.count >= 2 * slice_size:
            boundaries = stage(
                _sample_slice_boundaries(staged.rows, keys, order, slice_size),
                most=F.max(F.size("_cuts")),
            )
            if boundaries.count:
                # Safe to broadcast: there are fewer boundaries than slices, which config caps regardless of input size.
                keyed = staged.rows.withColumn("_key", _key(keys))
                hot_keys = F.broadcast(boundaries.rows)
                unsliced = (
                    [keyed.join(hot_keys, "_key", "left_anti").drop("_key")]
                    if keys
                    else []
                )
                return cls(
                    keys,
                    order,
                    unsliced,
                    _with_slice_id(
                        keyed.join(hot_keys, "_key"), order, boundaries.measures["most"]
                    ),
                )
        return cls(keys, order, [staged.rows])

    @property
    def has_hot_keys(self) -> bool:
        return self._sliced is not None

    @property
    def rows(self) -> DataFrame:
        return union_all(
            [*self._whole, self._sliced.drop(*_SLICE_KEYS)]
            if self.has_hot_keys
            else self._whole
        )

    def before(self, **aggs: MergeableAggregate) -> Timeline:
        """Add columns that aggregate the key's preceding rows, excluding the current row."""
        return self.folded(before=aggs)

    def after(self, **aggs: MergeableAggregate) -> Timeline:
        """Add columns that aggregate the key's following rows, excluding the current row."""
        return self.folded(after=aggs)

    def overall(self, **aggs: MergeableAggregate) -> Timeline:
        """Add columns that aggregate all of the key's rows."""
        return self.folded(overall=aggs)

    def folded(self, **frames: Mapping[str, MergeableAggregate]) -> Timeline:
        """Add ``before``, ``after`` and ``overall`` columns together, so that hot keys are summarised only once."""
        aggs = {
            name: (agg, frame)
            for frame, frame_aggs in frames.items()
            for name, agg in frame_aggs.items()
        }
        columns = {
            name: _build_window_expr(agg, frame, self.keys, self.order)
            for name, (agg, frame) in aggs.items()
        }
        sliced = (
            _aggregate_slices(self._sliced, aggs, self.order)
            if self.has_hot_keys
            else None
        )
        return replace(
            self, _whole=[df.withColumns(columns) for df in self._whole], _sliced=sliced
        )

    def with_columns(self, **columns: Column) -> Timeline:
        return self._map(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Partitioning is preserved, so the next window aggregation needs no shuffle."""
        return self._map(lambda df: df.where(condition))

    def numbered(self, name: str, of: str | None = None) -> Timeline:
        """Add a 1-based row number per key. ``of`` optionally names a column for the key's row count."""
        counted = self.folded(
            before={name: total(F.lit(1))}, overall={of: total(F.lit(1))} if of else {}
        )
        return counted.with_columns(**{name: F.col(name) + 1})

    def runs(self, name: str, starts_run: Column) -> Timeline:
        """Number each key's runs, starting a new run at every row where ``starts_run`` is true."""
        return self.before(**{name: count_of(starts_run)}).with_columns(
            **{name: F.col(name) + starts_run.cast("long")}
        )

    def runs_of_equal(self, name: str, *columns: str) -> Timeline:
        """Number each key's runs of consecutive rows with equal values in ``columns``, using null-safe equality."""
        has_changed = ~F.struct(*columns).eqNullSafe(F.col("_previous"))
        return (
            self.before(_previous=adjacent_row(*columns))
            .runs(name, has_changed)
            ._map(lambda df: df.drop("_previous"))
        )

    def with_middle(
        self, lower_col: str, upper_col: str, of: str = "_size"
    ) -> Timeline:
        """Add each key's lower and upper median of the first order column. They are equal for an odd row count."""
        value = F.col(self.order[0])
        row_num = F.col("_position")
        size = F.col(of)
        medians = {
            lower_col: least(F.when(2 * row_num >= size, value)),
            upper_col: least(F.when(2 * row_num > size, value)),
        }
        return (
            self.numbered("_position", of)
            .overall(**medians)
            ._map(lambda df: df.drop("_position", "_size"))
        )

    def regrouped(self, extra_keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Add partition keys or change the sort order. Only hot-key rows are shuffled again."""
        keys = [*self.keys, *extra_keys]
        if not self.has_hot_keys:
            return Timeline(keys, order, self._whole)
        resliced = Timeline.of(self._sliced.drop(*_SLICE_KEYS), keys, order)
        return replace(resliced, _whole=[*self._whole, *resliced._whole])

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        sliced = transform(self._sliced) if self.has_hot_keys else None
        return replace(
            self, _whole=[transform(df) for df in self._whole], _sliced=sliced
        )


def _aggregate_slices(
    df: DataFrame,
    aggs: Mapping[str, tuple[MergeableAggregate, str]],
    order: Sequence[str],
) -> DataFrame:
    """Aggregate within each slice, then merge with the same aggregate over the key's per-slice summaries."""
    summaries = []
    cross_slice = {}
    within_slice = {}
    combined = {}
    for name, (agg, frame) in aggs.items():
        cross_col = f"_across_{name}"
        summaries.append(_build_summary_expr(agg, frame, order).alias(name))
        cross_slice[cross_col] = _build_window_expr(
            replace(agg, value=F.col(name)), frame, ["_hot_key"], ["_slice"]
        ).alias(cross_col)
        if frame != "overall":
            within_slice[name] = _build_window_expr(agg, frame, _SLICE_KEYS, order)
        combined[name] = (
            agg.combine(F.col(name), F.col(cross_col))
            if name in within_slice
            else F.col(cross_col)
        )
    per_slice = F.broadcast(
        df.groupBy(*_SLICE_KEYS)
        .agg(*summaries)
        .select(*_SLICE_KEYS, *cross_slice.values())
    )
    return (
        df.withColumns(within_slice)
        .join(per_slice, _SLICE_KEYS, "left")
        .withColumns(combined)
        .drop(*cross_slice)
    )


def _build_window_expr(
    agg: MergeableAggregate, frame: str, keys: Sequence[str], order: Sequence[str]
) -> Column:
    window = Window.partitionBy(*keys)
    if agg.next_row_only:
        return (F.lag if frame == "before" else F.lead)(agg.value).over(
            window.orderBy(*order)
        )
    if frame != "overall":
        # Spark recomputes an unbounded following frame for every row, so reverse the sort and use a preceding frame.
        direction = F.asc if frame == "before" else F.desc
        window = window.orderBy(*map(direction, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )
    result = (
        agg.aggregate(agg.value)
        if agg.aggregate
        else F.last(agg.value, ignorenulls=True)
    ).over(window)
    return result if agg.default is None else F.coalesce(result, F.lit(agg.default))


def _build_summary_expr(
    agg: MergeableAggregate, frame: str, order: Sequence[str]
) -> Column:
    if agg.aggregate:
        return agg.aggregate(agg.value)
    select_by = F.max_by if frame == "before" else F.min_by
    return select_by(agg.value, F.when(agg.value.isNotNull(), F.struct(*order)))


def _get_slice_size(spark: SparkSession, row_count: int, min_slice_rows: int) -> int:
    min_size = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(min_slice_rows)))
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return max(
        min_size,
        row_count // int(spark.conf.get(MAX_SLICES_SETTING, str(4 * num_tasks))),
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_size: int
) -> DataFrame:
    """Sample the input to find hot keys and their slice boundaries.

    The sample has a fixed number of rows per slice regardless of input size. It affects only the boundaries, never
    the results.
    """
    step = min(_SAMPLES_PER_SLICE, slice_size)
    sampled = df.select(*keys, F.struct(*order).alias("_position")).sample(
        step / slice_size, seed=0
    )
    return (
        sampled.groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_sample"))
        .where(F.size("_sample") >= 2 * step)
        .select(
            _key(keys).alias("_key"),
            F.monotonically_increasing_id().alias("_hot_key"),
            F.filter(
                "_sample", lambda _, index: (index > 0) & (index % step == 0)
            ).alias("_cuts"),
        )
    )


def _with_slice_id(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Assign slice IDs by binary search over each key's boundaries, unrolled so that it stays in generated code."""
    df = df.withColumn("_slice", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        boundary_reached = F.try_element_at("_cuts", candidate_slice) <= F.struct(
            *order
        )
        df = df.withColumn(
            "_slice",
            F.when(boundary_reached, candidate_slice).otherwise(F.col("_slice")),
        )
    return df.drop("_key", "_cuts")


def _key(keys: Sequence[str]) -> Column:
    return F.struct(*keys) if keys else F.lit(0)
