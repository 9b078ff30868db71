"""Jobs that run against a live store, whose membership is continually updated by other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setwarden.jobs import bulk, daily, streams
from setwarden.jobs._inputs import SourceTables
from setwarden.model import MEMBER_KEY
from setwarden.operators import lookups
from setwarden.plans.joins import prefilter_by_keys, build_pushdown_filter
from setwarden.sources.membership import compact_if_needed, read_members
from setwarden.sources.store import Store


def read_bucket(spark: SparkSession, store: str, env: str, bucket_id: int) -> DataFrame:
    """Read one bucket from the store's latest version without scanning the other buckets."""
    bucket_filter = (F.col("env") == env) & (F.col("bucket_id") == bucket_id)
    return read_members(Store(spark, store).latest(), bucket_filter)


def count_bucket(
    spark: SparkSession, store: str, env: str, bucket_id: int
) -> DataFrame:
    """Return the `value_count` of one bucket in a store, or 0 if the bucket does not exist."""
    return read_bucket(spark, store, env, bucket_id).agg(
        F.count("*").alias("value_count")
    )


def lookup_in_store(
    spark: SparkSession, source: str, store: str, table: str = "lookup_answers"
) -> DataFrame:
    """Resolve the source's lookups against a store and write the results to `table` in it."""
    version = compact_if_needed(Store(spark, store).latest())
    lookups_df = SourceTables(spark, source).table("lookups")
    bucket_filter = build_pushdown_filter(lookups_df, "bucket_id")
    lookup_count = lookups_df.count()
    candidates_df = read_members(
        version,
        bucket_filter,
        lambda df: prefilter_by_keys(df, lookups_df, MEMBER_KEY, lookup_count),
    )
    results_df = lookups.resolve_lookups(
        lookups_df, read_members(version, bucket_filter), candidates_df
    )
    return version.commit({table: results_df}).read(table)


def chain_jobs_on_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the streaming, daily, bulk merge and promotion jobs sequentially on one store.

    The daily runs apply the spooled `request_lines` and write corrupt and duplicate lines to
    `line_quarantine`. Lookup results are written to `lookup_answers_after_stream` after the
    streaming job and to `lookup_answers` at the end. Returns the final membership.
    """
    store = Store(spark, output)
    streams.stream_requests(spark, source, store.root)
    lookup_in_store(spark, source, store.root, "lookup_answers_after_stream")
    daily.apply_spooled_runs(spark, source, store.root)
    bulk.merge_staged_uploads(spark, source, store.root)
    members_df = bulk.promote_dev_buckets(spark, source, store.root)
    lookup_in_store(spark, source, store.root)
    return members_df
