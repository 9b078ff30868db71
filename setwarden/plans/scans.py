"""Skew-tolerant running aggregates per key that never send a whole hot key to one task.

A window partitioned by key sorts each key in a single task. `WindowOrdering` instead samples the
rows and range-partitions each hot key into slices of consecutive rows. Windows run per slice.
The same window then runs over one summary row per slice, and the result is broadcast back to give
each slice the aggregate of the slices before or after it. Results are exact for any choice of
boundaries, and without hot keys the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from setwarden.plans.checkpoints import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

SLICE_ROWS_SETTING = "spark.setwarden.minSliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Slice size grows with the input to cap the slice count, which in turn bounds the size of the
# sample, the boundaries and the broadcast summaries.
SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 25

_KEY = "_key_hash"
_SLICE = "_slice"
_CUTS = "_cuts"
_IS_HOT = "_is_hot"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over the preceding or following rows with the same key."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    descending: bool = False


# Running aggregates that are computed together, keyed by output column name.
ScanStage = Mapping[str, RunningAggregate]


def total(value: Column, *, later: bool = False) -> RunningAggregate:
    """Sum `value` over the preceding rows (following rows if `later`), or 0 if there are none."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summarise=lambda column, sort_key: F.sum(column),
        merge=lambda slice_sum, carry: slice_sum + F.coalesce(carry, F.lit(0)),
        descending=later,
    )


def running_max(value: Column, *, later: bool = False) -> RunningAggregate:
    """Take the maximum non-null `value` over the preceding rows (following rows if `later`)."""
    return _running_extremum(value, F.max, F.greatest, later)


def least(value: Column, *, later: bool = False) -> RunningAggregate:
    """Take the minimum non-null `value` over the preceding rows (following rows if `later`)."""
    return _running_extremum(value, F.min, F.least, later)


def previous(value: Column) -> RunningAggregate:
    """Take the previous row's `value`, or null on a key's first row. `value` must not be null."""
    return RunningAggregate(
        value, lambda column, window: F.lag(column).over(window), F.max_by, F.coalesce
    )


def lead_value(value: Column) -> RunningAggregate:
    """Take the next row's `value`, or null on a key's last row. `value` must not be null."""
    return RunningAggregate(
        value, lambda column, window: F.lead(column).over(window), F.min_by, F.coalesce
    )


def _running_extremum(
    value: Column, agg_func: Callable, merge_func: Callable, later: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        over=lambda column, window: agg_func(column).over(
            _preceding_rows_frame(window)
        ),
        summarise=lambda column, sort_key: agg_func(column),
        merge=merge_func,
        descending=later,
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowOrdering:
    """A window's partition keys and sort order, plus the slice boundaries of its hot keys.

    Key columns must not be null; without keys, all rows form one group. Nulls in the order columns
    sort first. Tied rows stay in the same slice, in no particular order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
    ) -> WindowOrdering:
        """Sample `df` to find hot keys and slice boundaries. `row_count` may be an upper bound."""
        rows_per_slice = _get_rows_per_slice(df.sparkSession, row_count)
        if row_count <= rows_per_slice:
            return cls(keys, order)
        samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample = df.sample(samples_per_slice / rows_per_slice, seed=0).select(
            _key_hash(keys).alias(_KEY), F.struct(*order).alias("position")
        )
        key_window = Window.partitionBy(_KEY).orderBy("position")
        boundaries, metrics = checkpoint_with_metrics(
            sample.withColumn("nth", F.row_number().over(key_window))
            .filter(f"nth % {samples_per_slice} = 0")
            .groupBy(_KEY)
            .agg(F.sort_array(F.collect_list("position")).alias(_CUTS)),
            most_cuts=F.max(F.size(_CUTS)),
        )
        return cls(keys, order, boundaries, metrics["most_cuts"])

    @property
    def has_hot_keys(self) -> bool:
        return self.most_cuts > 0

    def pin(self, df: DataFrame) -> DataFrame:
        """Checkpoint an expensive `df` if `scan` would otherwise compute it more than once."""
        return checkpoint(df) if self.has_hot_keys else df

    def scan(self, df: DataFrame, *stages: ScanStage) -> DataFrame:
        """Add each stage's running aggregate columns. A stage may use columns from earlier stages.

        All stages share one shuffle.
        """
        df = df.withColumn(_KEY, _key_hash(self.keys))
        if not self.has_hot_keys:
            for stage in stages:
                df = df.withColumns(
                    _build_window_columns(stage, [_KEY, *self.keys], self.order)
                )
            return df.drop(_KEY)
        df = self._assign_slices(df)
        for stage in stages:
            df = self._scan_slices(df, stage)
        return df.drop(_KEY, _SLICE, _IS_HOT)

    def _assign_slices(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice by binary search of its key's boundaries, unrolled for codegen."""
        sort_key = F.struct(*self.order)
        slice_index = F.col(_SLICE)
        df = df.join(F.broadcast(self.cuts), _KEY, "left")
        df = df.withColumns({_IS_HOT: F.isnotnull(_CUTS), _SLICE: F.lit(0)})
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_index = slice_index + (1 << bit)
            is_past_boundary = F.try_element_at(_CUTS, candidate_index) <= sort_key
            df = df.withColumn(
                _SLICE, F.when(is_past_boundary, candidate_index).otherwise(slice_index)
            )
        # The optimiser traces a join key back to its source by inlining, which would triple this
        # expression's size with every search step. The explode acts as an optimisation barrier.
        return df.drop(_CUTS).withColumn(_SLICE, F.explode(F.array(slice_index)))

    def _scan_slices(self, df: DataFrame, stage: ScanStage) -> DataFrame:
        partition_keys = [_KEY, *self.keys]
        sort_key = F.struct(*self.order)
        carry_aggs = {f"_outside_{name}": agg for name, agg in stage.items()}
        summary_columns = [
            agg.summarise(agg.value, sort_key).alias(name)
            for name, agg in carry_aggs.items()
        ]
        summaries = (
            df.filter(_IS_HOT).groupBy(*partition_keys, _SLICE).agg(*summary_columns)
        )
        summary_stage = {
            name: replace(agg, value=F.col(name)) for name, agg in carry_aggs.items()
        }
        carry_df = summaries.withColumns(
            _build_window_columns(summary_stage, partition_keys, [_SLICE])
        )
        merged_columns = {
            name: agg.merge(F.col(name), F.col(f"_outside_{name}"))
            for name, agg in stage.items()
        }
        return (
            df.withColumns(
                _build_window_columns(
                    stage, [*partition_keys, _IS_HOT, _SLICE], self.order
                )
            )
            .join(F.broadcast(carry_df), [*partition_keys, _SLICE], "left")
            .withColumns(merged_columns)
            .drop(*carry_aggs)
        )


def scan(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *stages: ScanStage
) -> DataFrame:
    """Checkpoint `df`, plan a `WindowOrdering` for it and add the running aggregates in `stages`."""
    checkpointed, row_count = checkpoint_with_count(df)
    return WindowOrdering.plan(checkpointed, keys, order, row_count).scan(
        checkpointed, *stages
    )


def has_hot_key(
    df: DataFrame, keys: Sequence[str], weight: Column, total_weight: int
) -> bool:
    """Return whether the summed `weight` of any key exceeds the per-task limit."""
    limit = _get_rows_per_slice(df.sparkSession, total_weight)
    if total_weight <= limit:
        return False
    return (
        not df.groupBy(*keys)
        .agg(F.sum(weight).alias("sum"))
        .filter(f"sum > {limit}")
        .isEmpty()
    )


def _get_rows_per_slice(spark: SparkSession, row_count: int) -> int:
    min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min_rows, row_count // min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash `keys` into a leading window key that sorts fast and prevents reusing a coarser partitioning."""
    return F.xxhash64(F.lit(0), *keys)


def _build_window_columns(
    stage: ScanStage, partition_keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    base_window = Window.partitionBy(*partition_keys)
    windows = {
        descending: base_window.orderBy(*map(F.desc if descending else F.asc, order))
        for descending in {agg.descending for agg in stage.values()}
    }
    return {
        name: agg.over(agg.value, windows[agg.descending])
        for name, agg in stage.items()
    }
