"""Cluster buckets into families: the connected components of the similarity graph."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.model import BUCKET_KEY
from setwarden.operators.contents import SET
from setwarden.operators.similarity import (
    HOT_KEY_THRESHOLD,
    DEFAULT_SIMILARITY_THRESHOLD,
    PrefixSearch,
    SharedValueIndex,
    join_pair_sides,
)
from setwarden.plans.checkpoints import checkpoint, checkpoint_with_count
from setwarden.plans.components import connected_components
from setwarden.plans.joins import join_skewed, union_by_name

_FAMILY_KEY = ("env", "component")
_CANDIDATE_JOIN_KEY = ("env", "key")


def cluster_similar_buckets(
    members: DataFrame,
    threshold: Fraction = DEFAULT_SIMILARITY_THRESHOLD,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each bucket with its family's smallest id, bucket count and distinct value count.

    Clustering needs only enough edges to connect each family. On a hot key, shared by more than
    `crowd` sets, each set is first compared with a single hub set, and sets connected that way are
    never compared with each other. The cost for a large group of near-duplicates is thus linear.
    """
    index = SharedValueIndex(members)
    edges = _find_connecting_edges(PrefixSearch(index, threshold, crowd))
    bucket_components = checkpoint(
        _with_component(index.buckets, edges).select(*BUCKET_KEY, "component")
    )
    family_values = join_skewed(
        index.members, bucket_components, BUCKET_KEY, "inner"
    ).select(*_FAMILY_KEY, "bucket_value")
    families = (
        union_by_name(bucket_components, family_values.distinct())
        .groupBy(*_FAMILY_KEY)
        .agg(
            F.min("bucket_id").alias("family_id"),
            F.count("bucket_id").alias("family_size"),
            F.count("bucket_value").alias("family_value_count"),
        )
    )
    return join_skewed(bucket_components, families, _FAMILY_KEY, "inner").drop(
        "component"
    )


def _find_connecting_edges(search: PrefixSearch) -> DataFrame:
    """Return enough similar set pairs to give the same connected components as all of them."""
    small, large = search.sides(search.keys)
    hot_keys = (
        small.groupBy(*_CANDIDATE_JOIN_KEY)
        .count()
        .filter(F.col("count") > search.crowd)
    )
    hub_fields = "small_size, small_id, small_copies, small_reach, small_bitmap"
    hubs, hub_count = checkpoint_with_count(
        join_skewed(small, hot_keys, _CANDIDATE_JOIN_KEY, "left_semi")
        .groupBy(*_CANDIDATE_JOIN_KEY)
        .agg(F.expr(f"min(struct({hub_fields})) AS hub"))
        .select(*_CANDIDATE_JOIN_KEY, "hub.*")
    )
    if not hub_count:
        return search.similar_pairs(join_pair_sides(small, large))
    hub_edges = checkpoint(
        search.similar_pairs(join_skewed(large, hubs, _CANDIDATE_JOIN_KEY, "inner"))
    )
    labeled_keys = checkpoint(_with_component(search.keys, hub_edges))
    largest_components = (
        labeled_keys.groupBy(*_CANDIDATE_JOIN_KEY, "component")
        .count()
        .groupBy(*_CANDIDATE_JOIN_KEY)
    )
    largest_components = largest_components.agg(
        F.max(F.struct("count", "component"))["component"].alias("leading")
    )
    labeled_keys = join_skewed(
        labeled_keys, largest_components, _CANDIDATE_JOIN_KEY
    ).withColumn("inner", F.expr("component = leading"))
    small, large = search.sides(checkpoint(labeled_keys), "component", "inner")
    # Salt the join key so that each key's largest component joins only with the other components.
    salt = F.expr("explode(IF(large_inner, array(false), array(false, true)))")
    candidates = join_pair_sides(
        small.withColumn("key", F.xxhash64("key", "small_inner")),
        large.withColumn("visited", salt).withColumn(
            "key", F.xxhash64("key", "visited")
        ),
    )
    return union_by_name(
        hub_edges,
        search.similar_pairs(candidates.filter("small_component != large_component")),
    )


def _with_component(df: DataFrame, set_pairs: DataFrame) -> DataFrame:
    """Add the connected `component` of each row's set. An unpaired set is its own component."""
    edges = set_pairs.selectExpr("env", "small_id AS a", "large_id AS b")
    components = connected_components(edges, "env").withColumnRenamed("node", "set_id")
    return join_skewed(df, components, SET).withColumn(
        "component", F.coalesce("component", "set_id")
    )
