"""Minimum covariance determinant (MCD) estimates for many groups at once, in Spark SQL.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's vectors whose
covariance has the smallest determinant, so outliers outside that subset can't distort it. It is
found by concentration steps (Rousseeuw and Van Driessen, 1999): keep the vectors nearest to the
current estimate and refit on them. Initialization is deterministic (Hubert et al., 2012).

A step does not sort the vectors. They are pre-aggregated into narrow distance bins before the
shuffle, and the bins are taken nearest first, so a group of any size reduces to a few hundred rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setwarden.plans.checkpoints import write_scratch_table
from setwarden.plans.joins import join_skewed

# Each estimate is well under 1 KB.
MAX_BROADCAST_GROUPS = 30_000
_BINS_PER_LOG_UNIT = 64
_REWEIGHTING_QUANTILE = 0.975
_QUARTILE_Z = 0.6745


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(500)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(share: float, dof: int) -> float:
    """Return the squared Mahalanobis distance that covers `share` of a normal distribution."""
    low, high = 0.0, 300.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < share else (low, mid)
    return high


class RobustCovariance:
    """Reweighted MCD estimator for materialized rows with a `cohort` and a `vector` of doubles.

    `noise` holds one standard deviation per dimension, whose square is added to the variance. This
    keeps the covariance non-singular when most vectors are identical, and sets the smallest
    deviation that matters. `support_fraction` is the fraction of a cohort used for the fit.
    Iteration stops when no cohort's log-determinant decreases by more than `tolerance`, or after
    `max_steps`.

    `estimates` has one row per `cohort` with its `center`, `factor` (the lower-triangular Cholesky
    factor of its covariance, in row-major order) and `log_det`.
    """

    def __init__(
        self,
        vectors: DataFrame,
        noise: Sequence[float],
        support_fraction: float = 0.6,
        tolerance: float = 0.01,
        max_steps: int = 20,
    ) -> None:
        self._noise = noise
        self._axes = range(len(noise))
        self._cells = [(row, column) for row in self._axes for column in range(row + 1)]
        estimates = write_scratch_table(self._starts(vectors))
        self._small = estimates.count() <= MAX_BROADCAST_GROUPS
        for _ in range(max_steps):
            estimates = write_scratch_table(
                self._concentrate(vectors, estimates, support_fraction)
            )
            if estimates.filter(f"NOT previous - log_det <= {tolerance}").isEmpty():
                break
        best = estimates.groupBy("cohort").agg(
            F.min(F.struct("log_det", "start", "center", "factor")).alias("best")
        )
        self.estimates = write_scratch_table(
            self._reweight(vectors, best.select("cohort", "best.*"))
        )

    def distances(self, vectors: DataFrame) -> DataFrame:
        """Add the `squared_distance` (Mahalanobis) of each vector from its cohort's estimate."""
        return self._measure(vectors, self.estimates).select(
            *vectors.columns, "squared_distance"
        )

    def _starts(self, vectors: DataFrame) -> DataFrame:
        """Build two initial estimates per cohort: mean and covariance, and median and quartiles."""
        moments = vectors.groupBy("cohort", F.lit("mean").alias("start")).agg(
            *self._moments()
        )
        classical = self._estimate(moments, share=1)
        quartiles = [
            f"percentile_approx(vector[{i}], array(.25, .5, .75))" for i in self._axes
        ]
        # Use the quartile nearer the median, which stays robust to over 25% one-sided outliers.
        gaps = [
            f"least(q[{i}][1] - q[{i}][0], q[{i}][2] - q[{i}][1])" for i in self._axes
        ]
        scales = [
            f"hypot({gap} / {_QUARTILE_Z}, {sd}D)" for gap, sd in zip(gaps, self._noise)
        ]
        diagonal = [
            scales[row] if row == column else "0D" for row, column in self._cells
        ]
        robust = (
            vectors.groupBy("cohort")
            .agg(F.expr(f"array({', '.join(quartiles)}) AS q"))
            .selectExpr(
                "cohort",
                "'median' AS start",
                "transform(q, each -> each[1]) AS center",
                f"array({', '.join(diagonal)}) AS factor",
            )
        )
        initial_estimates = robust.unionByName(classical.drop("log_det"))
        return initial_estimates.withColumn("log_det", F.lit(math.inf))

    def _concentrate(
        self, vectors: DataFrame, estimates: DataFrame, support_fraction: float
    ) -> DataFrame:
        keys = ["cohort", "start", "previous"]
        bins = (
            self._measure(vectors, estimates.withColumn("previous", F.col("log_det")))
            .groupBy(
                *keys,
                F.floor(F.log1p("squared_distance") * _BINS_PER_LOG_UNIT).alias("ring"),
            )
            .agg(*self._moments())
        )
        window = Window.partitionBy(*keys)
        n_preceding = F.sum("n").over(window.orderBy("ring")) - F.col("n")
        n_needed = F.ceil(F.sum("n").over(window) * support_fraction) - n_preceding
        # The bin that straddles the support cutoff gets a fractional weight.
        weight = F.least(F.greatest(n_needed / F.col("n"), F.lit(0.0)), F.lit(1.0))
        moment_columns = bins.columns[len(keys) + 1 :]
        sums = [
            F.sum(F.col(name) * F.col("weight")).alias(name) for name in moment_columns
        ]
        return self._estimate(
            bins.withColumn("weight", weight).groupBy(*keys).agg(*sums),
            support_fraction,
        )

    def _reweight(self, vectors: DataFrame, estimates: DataFrame) -> DataFrame:
        threshold = chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        inliers = self._measure(vectors, estimates).filter(
            F.col("squared_distance") <= threshold
        )
        return self._estimate(
            inliers.groupBy("cohort").agg(*self._moments()), _REWEIGHTING_QUANTILE
        )

    def _moments(self) -> list[Column]:
        first_order = [f"sum(vector[{i}]) AS s{i}" for i in self._axes]
        second_order = [
            f"sum(vector[{i}] * vector[{j}]) AS s{i}_{j}" for i, j in self._cells
        ]
        return [
            F.expr(moment) for moment in ("count(*) AS n", *first_order, *second_order)
        ]

    def _estimate(self, moments: DataFrame, share: float) -> DataFrame:
        """Estimate a group's center and covariance from the moments of its innermost `share`."""
        keys = moments.columns[: moments.columns.index("n")]
        dof = len(self._axes)
        consistency_factor = share / chi_square_cdf(
            chi_square_quantile(share, dof), dof + 2
        )
        for i, j in self._cells:
            covariance = f"{consistency_factor}D * (s{i}_{j} - s{i} * s{j} / n) / n"
            residual = covariance + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            noise_var = f"{self._noise[i] ** 2}D"
            entry = (
                f"sqrt(greatest({residual}, 0D) + {noise_var})"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            moments = moments.selectExpr("*", f"{entry} AS l{i}_{j}")
        return moments.select(
            *keys,
            F.array(*(F.col(f"s{i}") / F.col("n") for i in self._axes)).alias("center"),
            F.array(*(f"l{i}_{j}" for i, j in self._cells)).alias("factor"),
            sum(2 * F.log(f"l{i}_{i}") for i in self._axes).alias("log_det"),
        )

    def _measure(self, vectors: DataFrame, estimates: DataFrame) -> DataFrame:
        if self._small:
            joined = vectors.join(F.broadcast(estimates), "cohort")
        else:
            joined = join_skewed(vectors, estimates, ["cohort"], "inner")
        factor = {cell: f"factor[{idx}]" for idx, cell in enumerate(self._cells)}
        for i in self._axes:
            solved_terms = "".join(f" - {factor[i, k]} * z{k}" for k in range(i))
            whitened = (
                f"(vector[{i}] - center[{i}]{solved_terms}) / {factor[i, i]} AS z{i}"
            )
            joined = joined.selectExpr("*", whitened)
        sum_of_squares = " + ".join(f"z{i} * z{i}" for i in self._axes)
        return joined.selectExpr("*", f"{sum_of_squares} AS squared_distance")
