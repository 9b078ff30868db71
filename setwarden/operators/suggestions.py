"""Recommend values missing from a prod bucket, based on co-occurrence in other buckets.

Buckets are clustered several times (the `circle` column), each time by a MinHash of all their
values, so the probability that two buckets share a cluster approximates their similarity. The model
is the fraction of a cluster's buckets that contain each value. Each of a bucket's clusters
contributes its top values missing from the bucket as candidates, and a value's score is the sum of
its candidate weights plus a small popularity prior. Every member is used and the cost is linear in
the number of members, whereas counting all value pairs would be quadratic in bucket size. Values
are shuffled between buckets and clusters as bounded-length arrays, which are much more compact than
one row per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setwarden.model import ADD, PROD
from setwarden.plans import scans
from setwarden.plans.checkpoints import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from setwarden.plans.joins import join_skewed, union_by_name
from setwarden.plans.sizing import estimate_task_count

POPULARITY_PRIOR = 1e-6
# A cluster whose buckets fill more blocks than this is aggregated and sorted across many tasks.
_BLOCKS_PER_CLUSTER = 64
_BYTES_PER_BUCKET_VALUE = 40


class BucketValueMatrix:
    """The prod buckets, with each value encoded as its popularity `rank` (1 is the most frequent).

    `ranks` has one row per bucket and value. `blocks` has the same data in arrays of at most
    `block_values` elements.
    """

    def __init__(self, members: DataFrame, block_values: int = 2_048):
        prod_members = members.filter(f"env = '{PROD}' AND bucket_value != ''")
        value_counts = prod_members.groupBy("bucket_value").agg(
            F.expr("-count(*) AS rarity")
        )
        rank_stage = {"ahead": scans.total(F.lit(1))}
        ranked = scans.scan(value_counts, [], ["rarity", "bucket_value"], rank_stage)
        self.popularity, metrics = checkpoint_with_metrics(
            ranked.selectExpr(
                "ahead + 1 AS rank", "bucket_value", "-rarity AS holders"
            ),
            values=F.count("*"),
            shared=F.expr("count_if(holders > 1)"),
        )
        self.value_count = metrics["values"]
        self.shared_count = metrics["shared"]
        with_ranks = join_skewed(
            prod_members, self.popularity, ["bucket_value"], "inner"
        )
        self.ranks, self.held_count = checkpoint_with_count(
            scans.scan(
                with_ranks.select("bucket_id", "rank").distinct(),
                ["bucket_id"],
                ["rank"],
                {
                    "held_ahead": scans.total(F.lit(1)),
                    "next_rank": scans.lead_value(F.col("rank")),
                },
            )
        )
        self.block_values = block_values
        block = F.expr(f"held_ahead div {block_values} AS block")
        self.blocks = checkpoint(
            self.ranks.groupBy("bucket_id", block).agg(
                F.collect_list("rank").alias("ranks")
            )
        )


def assign_minhash_clusters(
    matrix: BucketValueMatrix, num_hashes: int = 8
) -> DataFrame:
    """Return each bucket's `size` and its cluster (`circle`) for each hash function.

    A value unique to one bucket cannot cluster it with others, so its hash is offset to sort last.
    """
    unique_value_offset = f"IF(rank > {matrix.shared_count}, shiftleft(1L, 62), 0)"
    hashes = (
        f"shiftrightunsigned(xxhash64(rank, {seed}), 2)" for seed in range(num_hashes)
    )
    minhashes = (f"min({unique_value_offset} + {hash_sql})" for hash_sql in hashes)
    return (
        matrix.ranks.groupBy("bucket_id")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array({', '.join(minhashes)}) AS circles"),
        )
        .selectExpr("bucket_id", "size", "explode(circles) AS circle")
    )


def fit_cooccurrence_model(
    matrix: BucketValueMatrix, clusters: DataFrame, smoothing: int = 10
) -> DataFrame:
    """Return each value's `rank`, `weight` and `position` by descending weight, per cluster.

    `smoothing` is a pseudocount of empty buckets that shrinks the weights of small clusters.
    """
    cluster_totals, metrics = checkpoint_with_metrics(
        clusters.groupBy("circle").agg(
            F.count("*").alias("count"), F.sum("size").alias("held")
        ),
        held=F.sum("held"),
    )
    num_partitions = estimate_task_count(
        clusters.sparkSession, metrics["held"] * _BYTES_PER_BUCKET_VALUE
    )
    large_cluster_threshold = _BLOCKS_PER_CLUSTER * matrix.block_values

    def count_cluster_values(condition: str, *partition_columns: str) -> DataFrame:
        selected_clusters = join_skewed(
            clusters, cluster_totals.filter(condition), ["circle"], "inner"
        )
        return (
            join_skewed(matrix.blocks, selected_clusters, ["bucket_id"], "inner")
            .repartition(num_partitions, *partition_columns)
            .selectExpr("circle", "count", "explode(ranks) AS rank")
            .groupBy("circle", "count", "rank")
            .agg(F.expr("-count(*) AS rarity"))
        )

    order_by = ["rarity", "rank"]
    position_stage = {"position": scans.total(F.lit(1))}
    small_clusters = count_cluster_values(
        f"held <= {large_cluster_threshold}", "circle"
    ).withColumn(
        "position",
        F.row_number().over(Window.partitionBy("circle").orderBy(*order_by)) - 1,
    )
    large_clusters = count_cluster_values(
        f"held > {large_cluster_threshold}", "bucket_id", "block"
    )
    return union_by_name(
        small_clusters, scans.scan(large_clusters, ["circle"], order_by, position_stage)
    ).selectExpr(
        "circle", "rank", f"-rarity / (count + {smoothing}) AS weight", "position"
    )


def recommend_popular_values(matrix: BucketValueMatrix, top_n: int) -> DataFrame:
    """Return the `rank` of the `top_n` most popular values missing from each bucket.

    These are the first gaps in the bucket's ranks, which avoids a cross join with all values.
    """
    leading_gap = (
        "IF(held_ahead = 0, struct(0L AS after, rank AS until, 0L AS lacking), NULL)"
    )
    next_gap = (
        f"struct(rank AS after, coalesce(next_rank, {matrix.value_count + 1}) AS until,"
        " rank - held_ahead - 1 AS lacking)"
    )
    return (
        matrix.ranks.selectExpr(
            "bucket_id", f"inline(array({leading_gap}, {next_gap}))"
        )
        .withColumn("last", F.expr(f"least(until - 1, after + {top_n} - lacking)"))
        .filter("last > after")
        .selectExpr("bucket_id", "explode(sequence(after + 1, last)) AS rank")
    )


def recommend_values(
    matrix: BucketValueMatrix, clusters: DataFrame, model: DataFrame, top_n: int
) -> DataFrame:
    """Return the `rank`, `score` and `place` of the `top_n` best values missing from each bucket.

    A cluster's best `top_n` missing values are always among its first `size + top_n`, which avoids
    joining a bucket with all values of a cluster.
    """
    candidate_blocks = _build_candidate_blocks(
        clusters, model, top_n, matrix.block_values
    )
    fits_one_block = F.col("size") + top_n <= matrix.block_values
    top_missing_sql = f"slice(array_except(offered, ranks), 1, {top_n})"
    rank_weight_sql = (
        "struct(each AS rank, weights[array_position(offered, each) - 1] AS weight)"
    )
    small_bucket_candidates = (
        candidate_blocks.filter(fits_one_block & (F.size("offered") > F.col("size")))
        .join(matrix.blocks.filter("block = 0"), "bucket_id")
        .selectExpr(
            "bucket_id",
            f"inline(transform({top_missing_sql}, each -> {rank_weight_sql}))",
        )
    )
    missing_values = (
        candidate_blocks.filter(~fits_one_block)
        .selectExpr(
            "bucket_id",
            "circle",
            "inline(arrays_zip(offered, weights)) AS (rank, weight)",
        )
        .join(matrix.ranks, ["bucket_id", "rank"], "left_anti")
    )
    large_bucket_candidates = _top_n_per_key(
        missing_values, ["bucket_id", "circle"], F.col("weight"), top_n
    )
    scored = (
        union_by_name(
            small_bucket_candidates,
            large_bucket_candidates,
            recommend_popular_values(matrix, top_n),
        )
        .groupBy("bucket_id", "rank")
        .agg(
            F.expr(
                f"round(coalesce(sum(weight), 0), 9) + {POPULARITY_PRIOR} / rank AS score"
            )
        )
    )
    return _top_n_per_key(scored, ["bucket_id"], F.col("score"), top_n)


def evaluate_against_adds(
    recommendations: DataFrame, matrix: BucketValueMatrix, listings: DataFrame
) -> DataFrame:
    """Add each recommendation's `bucket_value` and whether a request added it (`later_added`)."""
    join_keys = ["bucket_id", "bucket_value"]
    added = (
        listings.filter(f"action = '{ADD}' AND env = '{PROD}'")
        .select(*join_keys)
        .distinct()
    )
    return (
        join_skewed(recommendations, matrix.popularity, ["rank"], "inner")
        .join(added.withColumn("later_added", F.lit(True)), join_keys, "left")
        .fillna(False, subset="later_added")
    )


def _build_candidate_blocks(
    clusters: DataFrame, model: DataFrame, top_n: int, block_size: int
) -> DataFrame:
    """Return the first `size + top_n` candidate values per bucket and cluster, in blocks.

    Each block has up to `block_size` ranks in `offered`, by descending weight, and their `weights`.
    """
    join_keys = ["circle", "block"]
    requested_blocks = clusters.selectExpr(
        "*", f"explode(sequence(0L, (size + {top_n - 1}) div {block_size})) AS block"
    ).withColumn(
        "reach",
        F.expr(f"int(least({block_size}, size + {top_n} - block * {block_size}))"),
    )
    # A single-bucket cluster has no new values to recommend.
    required_blocks = (
        requested_blocks.groupBy(*join_keys)
        .agg(F.max("reach").alias("reach"), F.count("*").alias("askers"))
        .filter("askers > 1 OR block > 0")
    )
    # Two numeric arrays compress far better than one array of structs.
    blocks = (
        model.groupBy("circle", F.expr(f"position div {block_size} AS block"))
        .agg(
            F.expr("collect_list(-weight) AS lightness"),
            F.expr("collect_list(rank) AS ranks"),
        )
        .join(required_blocks, join_keys)
        .selectExpr(
            *join_keys,
            "slice(sort_array(arrays_zip(lightness, ranks)), 1, reach) AS best",
        )
        .selectExpr(
            *join_keys,
            "best.ranks AS offered",
            "transform(best.lightness, w -> -w) AS weights",
        )
    )
    return join_skewed(requested_blocks, blocks, join_keys, "inner").selectExpr(
        "bucket_id",
        "circle",
        "size",
        *(f"slice({name}, 1, reach) AS {name}" for name in ("offered", "weights")),
    )


def _top_n_per_key(
    df: DataFrame, keys: list[str], score: Column, top_n: int
) -> DataFrame:
    """Return the top rows per key. Spark also limits before the shuffle, so hot keys are cheap."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(score.desc(), "rank")
    )
    return df.withColumn("place", row_number).filter(f"place <= {top_n}")
