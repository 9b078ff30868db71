"""Compare memberships row by row, and generate the requests that reconcile them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.functions.payloads import encode_line
from setwarden.model import ADD, BUCKET_KEY, DELETE, DEV, ENVS, MEMBER_KEY, PROD
from setwarden.operators.uploads import get_valid_members
from setwarden.plans import scans
from setwarden.plans.joins import union_by_name


def find_copy_mismatches(members: DataFrame, replica: DataFrame) -> DataFrame:
    """Find the rows that are missing, extra or duplicated in `replica` compared with `members`."""
    problem_expr = "IF(is_member, IF(copy_count = 0, 'missing', 'repeated'), 'extra')"
    return (
        union_by_name(
            members, get_valid_members(replica).withColumn("copied", F.lit(True))
        )
        .groupBy(*MEMBER_KEY)
        .agg(
            F.expr("any(copied IS NULL) AS is_member"),
            F.count("copied").alias("copy_count"),
        )
        .filter("NOT is_member OR copy_count != 1")
        .selectExpr(*MEMBER_KEY, f"{problem_expr} AS problem", "copy_count")
    )


def sync_requests(
    members: DataFrame, replica: DataFrame, values_per_request: int = 1000
) -> DataFrame:
    """Generate the add and delete requests that bring `replica` in sync with `members`.

    Each bucket's values are sorted and chunked into requests of at most `values_per_request`
    values. Payloads are encoded so that cleaning preserves their values.
    """
    repairs = (
        find_copy_mismatches(members, replica)
        .filter("problem != 'repeated'")
        .selectExpr(
            *MEMBER_KEY, f"IF(problem = 'missing', '{ADD}', '{DELETE}') AS action"
        )
    )
    position_spec = {"position": scans.total(F.lit(1))}
    return (
        scans.scan(repairs, [*BUCKET_KEY, "action"], ["bucket_value"], position_spec)
        .withColumn("chunk_no", F.expr(f"int(position DIV {values_per_request}) + 1"))
        .groupBy(*BUCKET_KEY, "action", "chunk_no")
        .agg(F.sort_array(F.collect_list("bucket_value")).alias("values"))
        .select(
            *BUCKET_KEY,
            "action",
            "chunk_no",
            F.expr("bigint(size(values)) AS value_count"),
            F.element_at("values", 1).alias("first_value"),
            F.element_at("values", -1).alias("last_value"),
            F.array_join(F.transform("values", encode_line), "\n").alias("payload"),
        )
    )


def compute_env_drift(members: DataFrame) -> DataFrame:
    """Count the shared, prod-only and dev-only values per bucket id, and classify its `state`."""
    state_expr = (
        "CASE WHEN shared_count + dev_only_count = 0 THEN 'prod_only'"
        " WHEN shared_count + prod_only_count = 0 THEN 'dev_only'"
        " WHEN prod_only_count + dev_only_count = 0 THEN 'equal' ELSE 'different' END"
    )
    return (
        members.filter(F.col("env").isin(*ENVS))
        .groupBy("bucket_id", "bucket_value")
        .agg(
            F.expr(f"any(env = '{PROD}') AS in_prod"),
            F.expr(f"any(env = '{DEV}') AS in_dev"),
        )
        .groupBy("bucket_id")
        .agg(
            F.expr("count_if(in_prod AND in_dev) AS shared_count"),
            F.expr("count_if(NOT in_dev) AS prod_only_count"),
            F.expr("count_if(NOT in_prod) AS dev_only_count"),
        )
        .withColumn("state", F.expr(state_expr))
    )
