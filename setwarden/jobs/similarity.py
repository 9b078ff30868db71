"""Jobs that detect duplicate and similar buckets, and recommend values by co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setwarden.jobs._inputs import SourceTables
from setwarden.operators import (
    contents,
    families,
    intake,
    near_duplicates,
    similarity,
    suggestions,
)
from setwarden.plans.checkpoints import checkpoint
from setwarden.plans.joins import union_by_name
from setwarden.sources.store import Store


def identical_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Find buckets with exactly the same content, so that duplicates can be merged."""
    return contents.find_identical_buckets(SourceTables(spark, source).members())


def similar_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Find all pairs of buckets with a Jaccard similarity of at least 0.5."""
    return similarity.find_similar_buckets(SourceTables(spark, source).members())


def approx_similar_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Find near-duplicate buckets with a cheaper approximate search (about 99% recall or better)."""
    return near_duplicates.find_near_duplicate_buckets(
        SourceTables(spark, source).members()
    )


def contained_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Find buckets that are a proper subset of another bucket, each with its closest superset."""
    return similarity.find_contained_buckets(SourceTables(spark, source).members())


def bucket_families(spark: SparkSession, source: str) -> DataFrame:
    """Cluster buckets into the connected components of their similarity graph."""
    return families.cluster_similar_buckets(SourceTables(spark, source).members())


def suggest_bucket_values(
    spark: SparkSession, source: str, output: str | None = None, count: int = 10
) -> DataFrame:
    """Recommend `count` values for each prod bucket, and flag those that a request later added.

    The model is trained on the members only. Writes the model as `circles`, `companions` and
    `popularity`, and its hit count alongside that of a popularity baseline as `evaluation`.
    """
    inputs = SourceTables(spark, source)
    matrix = suggestions.BucketValueMatrix(inputs.members())
    clusters = checkpoint(suggestions.assign_minhash_clusters(matrix))
    cooccurrences = checkpoint(suggestions.fit_cooccurrence_model(matrix, clusters))
    model_recommendations = suggestions.recommend_values(
        matrix, clusters, cooccurrences, count
    )
    recommendations = union_by_name(
        model_recommendations.withColumn("method", F.lit("companions")),
        suggestions.recommend_popular_values(matrix, count).withColumn(
            "method", F.lit("most_held")
        ),
    )
    request_values = intake.listings(inputs.accepted_requests())
    evaluated = checkpoint(
        suggestions.evaluate_against_adds(recommendations, matrix, request_values)
    )
    evaluation = evaluated.groupBy("method").agg(
        F.count("*").alias("suggestion_count"),
        F.count_if("later_added").alias("hit_count"),
    )
    model_tables = {
        "circles": clusters,
        "companions": cooccurrences,
        "popularity": matrix.popularity,
    }
    Store(spark, output).commit({**model_tables, "evaluation": evaluation})
    return evaluated.filter("method = 'companions'").select(
        "bucket_id", "place", "bucket_value", "score", "later_added"
    )
