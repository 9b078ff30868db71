"""Mergeable sketches for approximate distinct counts, heavy hitters and membership tests."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setwarden.functions.times import utc_day
from setwarden.model import MEMBER_KEY
from setwarden.operators.lookups import HAS_MEMBER_KEY
from setwarden.plans.joins import join_skewed

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
HLL_PRECISION = 14

# Frequent-items sketches are merged in two levels, so that no task merges one per partition.
MERGE_GROUPS = 64

BLOOM_WORDS_PER_BLOCK = 8
_BLOOM_BLOCK_BITS = 64 * BLOOM_WORDS_PER_BLOCK


def build_daily_value_sketches(listings: DataFrame) -> DataFrame:
    """Return the listing count and a HyperLogLog `sketch` of the listed values per env and day."""
    # Hash the values first: Spark's sketch skips empty strings, which are valid values here.
    return listings.groupBy("env", utc_day("ts").alias("day")).agg(
        F.count("*").alias("listed_count"),
        F.hll_sketch_agg(F.xxhash64("bucket_value"), HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct value counts per env."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("env").orderBy("day")
    )
    return sketches.select(
        "env",
        "day",
        "listed_count",
        F.hll_sketch_estimate("sketch").alias("day_distinct"),
        F.hll_sketch_estimate(cumulative_sketch).alias("running_distinct"),
    )


def estimate_distinct_overall(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct value count per env across all days in `sketches`."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("env").agg(estimate.alias("distinct_values"))


def find_heavy_hitters(lookups: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return every value in at least a `min_support` fraction of lookups, and none below half that.

    Each task keeps a fixed-size frequent-items sketch instead of a count per value. The estimation
    error is less than `min_support / 4` times the number of lookups.
    """
    max_items_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    sketch_sql = f"approx_top_k_accumulate(bucket_value, {max_items_tracked})"
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(summary, {max_items_tracked}), {top_k})"
    return (
        lookups.select("lookup_id", "bucket_value")
        .filter("bucket_value IS NOT NULL")
        .distinct()
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.expr(f"{sketch_sql} AS summary"), F.count("*").alias("n"))
        # Without a grouping key Spark would combine zero sketches in an empty task, which fails.
        .groupBy(F.lit("all"))
        .agg(F.expr(f"{top_k_sql} AS top"), F.sum("n").alias("total_lookups"))
        .selectExpr("inline(top) AS (bucket_value, estimated_count)", "total_lookups")
        .filter(F.col("estimated_count") >= F.col("total_lookups") * min_support * 0.75)
    )


def build_bloom_filter(members: DataFrame, bits_per_member: int = 16) -> DataFrame:
    """Build a split-block Bloom filter of the members, with one row per 512-bit block.

    A member sets one bit in each word of its block. At 16 bits per member, the false positive rate
    is about 0.1%. The filter is a DataFrame, so it never has to fit into one machine's memory.
    """
    block_count = max(
        1, math.ceil(members.count() * bits_per_member / _BLOOM_BLOCK_BITS)
    )
    return (
        members.groupBy(_block(block_count))
        .agg(
            *(
                F.expr(f"bit_or({_bit_mask_sql(word)}) AS word_{word}")
                for word in range(BLOOM_WORDS_PER_BLOCK)
            )
        )
        .withColumn("block_count", F.lit(block_count).cast("long"))
    )


def probe_bloom_filter(lookups: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Test lookups against a Bloom filter. `maybe_member` has no false negatives."""
    first_row = bloom_filter.select("block_count").first()
    block_count = first_row["block_count"] if first_row else 1
    probes = lookups.select("lookup_id", *MEMBER_KEY).filter(HAS_MEMBER_KEY).distinct()
    all_bits_set = " AND ".join(
        f"word_{word} & {_bit_mask_sql(word)} != 0"
        for word in range(BLOOM_WORDS_PER_BLOCK)
    )
    return join_skewed(
        probes.select("*", _block(block_count)), bloom_filter, ["block"]
    ).selectExpr("lookup_id", *MEMBER_KEY, f"({all_bits_set}) IS TRUE AS maybe_member")


def _block(block_count: int) -> Column:
    return F.expr(
        f"pmod(xxhash64(1, env, bucket_id, bucket_value), {block_count}) AS block"
    )


def _bit_mask_sql(word_index: int) -> str:
    position = (
        f"shiftright(xxhash64(2, env, bucket_id, bucket_value), {6 * word_index}) & 63"
    )
    return f"shiftleft(1L, int({position}))"
