"""Exactly-once micro-batch commits and incremental updates to time-partitioned tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from setwarden.functions.times import DAY_SECONDS, period_index
from setwarden.plans.checkpoints import checkpoint
from setwarden.plans.joins import prefilter_by_keys
from setwarden.plans.sizing import with_sized_shuffles
from setwarden.sources.store import (
    TableChanges,
    Store,
    StoreVersion,
    TableWrite,
    append,
    replace_periods,
)

# Maximum number of time ranges in a pushdown filter. Above this, partitions are scanned in full.
_MAX_RANGES = 100

BatchHandler = Callable[[DataFrame, StoreVersion], TableChanges]


def start_batch_commit_query(
    stream_df: DataFrame,
    store: Store,
    handler: BatchHandler,
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `handler` on each micro-batch and commits a new store version.

    The batch ID is committed atomically with the output. If the query stops before the commit, the
    batch is retried against the same version; if it stops after, the replayed batch is skipped.
    `every` sets the trigger interval. By default, the query processes all available data and stops.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        version = store.latest()
        last_batch_id = version.note.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{store.root} is past batch {batch_id}; was its progress reset?"
            )
        if batch_id == last_batch_id:
            # Stateful operators only commit their state once the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        # The batch is bound to a cloned session where AQE may be disabled. A union uses the session
        # of its left side, so this rebinds the batch to the store's session.
        df = store.spark.createDataFrame([], batch.schema).limit(0).unionByName(batch)
        version.commit(handler(df, version), batch_id=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(mode)
        .option("checkpointLocation", f"{store.root}/progress")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class TimePartitionedTable:
    """A table partitioned by the UTC day (or another period) of `time_column` and sorted by it.

    A batch only touches the partitions it affects. These tables also hold streaming state. Unlike
    watermarked state, they accept arbitrarily late rows, and unlike unbounded state, they cost
    nothing for untouched partitions. Partition values are integers rather than calendar dates, so
    extreme timestamps need no special handling.
    """

    name: str
    time_column: str
    period_seconds: int = DAY_SECONDS

    @property
    def period(self) -> Column:
        """The partition expression. Rows with a null timestamp go to partition 0."""
        return F.coalesce(period_index(self.time_column, self.period_seconds), F.lit(0))

    def read(self, store: Store) -> DataFrame:
        """Read the full table from the latest published version."""
        return store.latest().read(self.name)

    def pin(self, df: DataFrame) -> tuple[DataFrame, set[int]]:
        """Checkpoint `df` and return it with the partitions of this table that its rows map to."""
        observation = Observation()
        checkpointed_df = checkpoint(
            df.observe(observation, F.collect_set(self.period).alias("periods"))
        )
        return checkpointed_df, set(observation.get["periods"])

    def stored(
        self, version: StoreVersion, periods: Collection[int], template_df: DataFrame
    ) -> DataFrame:
        """Read the given partitions, or return an empty `template_df` if the table doesn't exist."""
        return (
            version.read(self.name, periods)
            if self.name in version.tables
            else template_df.limit(0)
        )

    def around(
        self, version: StoreVersion, df: DataFrame, margin_seconds: int = 0
    ) -> DataFrame:
        """Read a superset of the stored rows within `margin_seconds` of any row in `df`.

        Partition pruning and time range filters let the scan skip other rows.
        """
        if not version.folders(self.name):
            return df.limit(0)
        time_col = F.col(self.time_column)
        period_seconds = self.period_seconds
        epoch_seconds = F.coalesce(F.unix_seconds(time_col), F.lit(0))
        partition_bounds = (
            df.groupBy(self.period)
            .agg(F.min(epoch_seconds), F.max(epoch_seconds))
            .collect()
        )
        time_ranges = [
            (start - margin_seconds, end + margin_seconds)
            for _, start, end in partition_bounds
        ]
        periods = {
            n
            for start, end in time_ranges
            for n in range(start // period_seconds, end // period_seconds + 1)
        }
        stored_df = version.read(self.name, periods)
        if len(time_ranges) > _MAX_RANGES:
            return stored_df
        predicates = (
            time_col.between(
                _seconds_to_timestamp(start), _seconds_to_timestamp(end + 1)
            )
            for start, end in time_ranges
        )
        return stored_df.filter(
            reduce(
                lambda acc, predicate: acc | predicate, predicates, time_col.isNull()
            )
        )

    def append(self, df: DataFrame) -> dict[str, TableWrite]:
        return {self.name: append(df, period=self.period, sort_by=[self.time_column])}

    def replace_periods(
        self, df: DataFrame, periods: Collection[int]
    ) -> dict[str, TableWrite]:
        return {self.name: replace_periods(df, periods, period=self.period)}

    def upserted(
        self,
        version: StoreVersion,
        df: DataFrame,
        keys: Sequence[str],
        periods: Collection[int],
    ) -> DataFrame:
        """Return the contents of the given partitions after upserting `df` on `keys`."""
        unchanged_df = self.stored(version, periods, df).join(
            df, list(keys), "left_anti"
        )
        return df.unionByName(unchanged_df)

    def increased(
        self,
        version: StoreVersion,
        df: DataFrame,
        keys: Sequence[str],
        periods: Collection[int],
    ) -> DataFrame:
        """Return the given partitions with the non-key columns of `df` added in, summed by `keys`."""
        sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        combined_df = df.unionByName(self.stored(version, periods, df))
        return with_sized_shuffles(
            combined_df.groupBy(*keys).agg(*sum_exprs), combined_df
        )

    def first_deliveries(
        self, version: StoreVersion, df: DataFrame, id_column: str
    ) -> tuple[DataFrame, set[int]]:
        """Deduplicate `df` on `id_column`, both within the batch and against this table.

        Return the new rows and the partitions they may fall in. A redelivered row keeps its
        original timestamp, so only the time ranges of `df` are scanned.
        """
        deduped_df, periods = self.pin(
            with_sized_shuffles(df.dropDuplicates([id_column]), df)
        )
        if periods.isdisjoint(version.periods(self.name)):
            return deduped_df, periods
        candidate_ids_df = self.around(version, deduped_df).select(id_column)
        existing_ids_df = prefilter_by_keys(
            candidate_ids_df, deduped_df, [id_column], deduped_df.count()
        )
        new_df = deduped_df.join(existing_ids_df, id_column, "left_anti").select(
            *df.columns
        )
        return (
            checkpoint(with_sized_shuffles(new_df, deduped_df, candidate_ids_df)),
            periods,
        )


def _seconds_to_timestamp(epoch_seconds: int) -> Column:
    return F.timestamp_micros(
        F.lit(max(min(epoch_seconds * 1_000_000, 2**63 - 1), 1 - 2**63))
    )
