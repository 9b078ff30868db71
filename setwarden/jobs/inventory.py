"""Jobs that profile and audit the stored membership and reconcile it with its copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setwarden.jobs._inputs import SourceTables
from setwarden.operators import collation, comparison, profiling
from setwarden.sources.store import Store


def bucket_size_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report buckets, rows and bytes by size class, for storage and cache capacity planning."""
    return profiling.profile_bucket_sizes(SourceTables(spark, source).members())


def value_reach(spark: SparkSession, source: str) -> DataFrame:
    """Rank values by the number of buckets that contain them."""
    return profiling.rank_values_by_bucket_count(SourceTables(spark, source).members())


def stored_value_audit(spark: SparkSession, source: str) -> DataFrame:
    """List stored values that are not properly normalized and are unlikely to ever match."""
    return profiling.find_value_quality_issues(SourceTables(spark, source).members())


def collation_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find values that would collide under a collation that ignores case and trailing spaces."""
    return collation.collisions(SourceTables(spark, source).members())


def env_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare each bucket's dev and prod contents before a release."""
    return comparison.compute_env_drift(SourceTables(spark, source).members())


def copy_diff(spark: SparkSession, source: str) -> DataFrame:
    """Find the rows that differ between the membership and its copy."""
    inputs = SourceTables(spark, source)
    return comparison.find_copy_mismatches(
        inputs.members(), inputs.table("member_copy")
    )


def copy_sync_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Generate the adds and deletes that resync a drifted copy. Writes `sync_requests`."""
    inputs = SourceTables(spark, source)
    requests_df = comparison.sync_requests(
        inputs.members(), inputs.table("member_copy")
    )
    return Store(spark, output).save("sync_requests", requests_df)
