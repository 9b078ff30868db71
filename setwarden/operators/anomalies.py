"""Detect and rank requests that deviate from their bucket's usual edit pattern.

Each accepted request is scored on three signals:

- `mass_removal`: the number of values it removed, weighted by their share of the bucket;
- `oversized_list`: the number of values it listed;
- `foreign_values`: how far its distribution of value types (sites, addresses, ids and so on)
  diverges from that of all other values stored in or sent to the bucket.

A signal's baseline is its mean and standard deviation over the bucket's other requests with the
same action, shrunk toward that action's global baseline so that a short history doesn't mislead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.model import ADD, BUCKET_KEY, DELETE
from setwarden.operators.replay import RequestLog, compute_request_effects
from setwarden.plans import scans
from setwarden.plans.checkpoints import checkpoint
from setwarden.plans.joins import join_skewed, union_by_name

SIGNALS = ("mass_removal", "oversized_list", "foreign_values")

# Weight of the global baseline, expressed as a number of the bucket's own requests.
PRIOR_REQUESTS = 10
MIN_SPREAD = 0.25

# Order matters: the first pattern that fully matches a value determines its type.
VALUE_TYPE_PATTERNS = {
    "url": r"[a-z]+://.*",
    "number": r"[0-9]+",
    "device_id": r"[0-9a-f]{8}-[0-9a-f-]{27}",
    "address": r"[0-9.]+|[0-9a-f]*:[0-9a-f:]+",
    "site_or_app": r"[\w-]+\.[\w.-]+",
    "other": r".*",
}


def unusual_changes(
    members: DataFrame, log: RequestLog, min_score: float = 3.0
) -> DataFrame:
    """Return the requests with a z-score of at least `min_score`.

    `place` ranks them by descending score, and `reason` names the highest-scoring signal.
    """
    scored = _with_anomaly_scores(checkpoint(_measure(members, log)))
    flagged = scored.filter(F.col("score") >= min_score).withColumn(
        "calm", -F.col("score")
    )
    return scans.scan(
        flagged, [], ["calm", "seq"], {"ahead": scans.total(F.lit(1))}
    ).selectExpr("ahead + 1 AS place", *scored.columns)


def _measure(members: DataFrame, log: RequestLog) -> DataFrame:
    removed_count_expr = (
        f"CASE action WHEN '{ADD}' THEN 0 WHEN '{DELETE}' THEN held_count"
        " ELSE size_before - held_count END"
    )
    size_signals = compute_request_effects(members, log).selectExpr(
        "seq",
        "ts",
        *BUCKET_KEY,
        "action",
        "size_before",
        "listed_count",
        f"{removed_count_expr} AS removed_count",
        "log1p(removed_count) * removed_count / greatest(size_before, 1) AS mass_removal",
        "ln(listed_count) AS oversized_list",
    )
    return size_signals.join(_compute_value_type_divergence(members, log), "seq")


def _compute_value_type_divergence(members: DataFrame, log: RequestLog) -> DataFrame:
    """Compare each request's value types with the rest of its bucket, as sqrt(G-statistic)."""
    count_exprs = [
        F.expr(f"count_if(kind = '{value_type}') AS {value_type}")
        for value_type in VALUE_TYPE_PATTERNS
    ]
    type_counts = checkpoint(
        union_by_name(log.listings, log.maybe_edited(members))
        .withColumn("kind", _classify_value(F.col("bucket_value")))
        .groupBy(*BUCKET_KEY, "seq")
        .agg(F.count("*").alias("n"), *count_exprs)
    )
    sum_exprs = [
        F.sum(name).alias(f"all_{name}") for name in ("n", *VALUE_TYPE_PATTERNS)
    ]
    bucket_totals = type_counts.groupBy(*BUCKET_KEY).agg(*sum_exprs)
    terms = []
    for value_type in VALUE_TYPE_PATTERNS:
        # Smooth with one pseudo-count of the request's own distribution, so that small buckets
        # don't inflate the statistic.
        expected = f"n * (all_{value_type} - {value_type} + {value_type} / n) / (all_n - n + 1)"
        terms.append(
            f"IF({value_type} = 0, 0, {value_type} * ln({value_type} / ({expected})))"
        )
    return join_skewed(
        type_counts.filter("seq IS NOT NULL"), bucket_totals, BUCKET_KEY, "inner"
    ).selectExpr(
        "seq", f"sqrt(greatest(0, 2 * ({' + '.join(terms)}))) AS foreign_values"
    )


def _classify_value(value: Column) -> Column:
    matches = {
        value_type: value.rlike(rf"(?is)\A(?:{pattern})\z")
        for value_type, pattern in VALUE_TYPE_PATTERNS.items()
    }
    return F.coalesce(
        *(F.when(is_match, value_type) for value_type, is_match in matches.items())
    )


def _with_anomaly_scores(signals_df: DataFrame) -> DataFrame:
    """Replace the signal columns with the highest z-score (`score`) and its signal (`reason`)."""

    def build_moment_exprs(agg_name: str) -> list[Column]:
        return [
            F.expr(f"{agg_name}(pow({signal}, {power})) AS {agg_name}_{signal}_{power}")
            for signal in SIGNALS
            for power in (1, 2)
        ]

    bucket_stats = signals_df.groupBy(*BUCKET_KEY, "action").agg(
        F.count("*").alias("n"), *build_moment_exprs("sum")
    )
    # Safe to broadcast: one row per action, and there are only three actions.
    global_stats = F.broadcast(
        signals_df.groupBy("action").agg(*build_moment_exprs("avg"))
    )
    passthrough_cols = [name for name in signals_df.columns if name not in SIGNALS]
    return (
        join_skewed(signals_df, bucket_stats, [*BUCKET_KEY, "action"], "inner")
        .join(global_stats, "action")
        .withColumn("worst", F.greatest(*map(_deviation_score, SIGNALS)))
        .select(*passthrough_cols, "worst.*")
    )


def _deviation_score(signal: str) -> Column:
    """Return the z-score of a request's signal against its leave-one-out baseline."""

    def smoothed_moment(power: int) -> Column:
        leave_one_out_sum = F.col(f"sum_{signal}_{power}") - F.pow(signal, power)
        prior = PRIOR_REQUESTS * F.col(f"avg_{signal}_{power}")
        return (leave_one_out_sum + prior) / (F.col("n") - 1 + PRIOR_REQUESTS)

    mean = smoothed_moment(1)
    stddev = F.sqrt(F.greatest(smoothed_moment(2) - mean**2, F.lit(MIN_SPREAD**2)))
    z_score = F.round((F.col(signal) - mean) / stddev, 3)
    return F.struct(z_score.alias("score"), F.lit(signal).alias("reason"))
