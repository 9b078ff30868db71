"""Find near-duplicate buckets with MinHash locality-sensitive hashing (LSH).

A set's MinHash values are minima over all its values, so they are partially aggregated before the
shuffle. Unlike the exact search, this does not count or sort the members by value. The same method
and threshold apply to buckets of every size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.operators.contents import (
    SET_METADATA_COLUMNS,
    PAIR_SIDES,
    DistinctSets,
    select_pair_side,
    drop_blank_values,
)
from setwarden.operators.similarity import (
    join_pair_sides,
    prune_candidate_pairs,
    verify_candidate_pairs,
)
from setwarden.plans.checkpoints import checkpoint

# A pair exactly at the threshold shares at least one band with 99% probability.
SIMILARITY_THRESHOLD = Fraction(4, 5)
BANDS, HASHES_PER_BAND = 15, 6


def find_near_duplicate_buckets(members: DataFrame) -> DataFrame:
    """Return nearly all bucket pairs with Jaccard similarity >= 0.8, and all identical pairs.

    Candidate pairs that share a band are verified on all their values, so no pair below the
    threshold is reported, and `estimated_similarity` is exact barring a 64-bit hash collision.
    """
    hashed_members = drop_blank_values(members).withColumn(
        "bucket_value", F.xxhash64("bucket_value")
    )
    sets = DistinctSets(checkpoint(hashed_members.distinct()))
    bands = _compute_lsh_bands(sets.values)
    candidates = join_pair_sides(
        *(
            select_pair_side(bands, side, "key", f"bitmap AS {side}_bitmap")
            for side in PAIR_SIDES
        )
    )
    set_members = sets.members.withColumnRenamed("bucket_id", "set_id")
    similar_pairs = verify_candidate_pairs(
        prune_candidate_pairs(candidates, SIMILARITY_THRESHOLD),
        set_members,
        SIMILARITY_THRESHOLD,
    )
    return sets.bucket_pairs(similar_pairs).selectExpr(
        "env", "bucket_a", "bucket_b", "similarity AS estimated_similarity"
    )


def _compute_lsh_bands(set_values: DataFrame) -> DataFrame:
    """Return one row per set and band, where `key` is a hash of the band's MinHash values."""
    minhash_exprs = [
        f"min(xxhash64(bucket_value ^ {seed}))"
        for seed in range(BANDS * HASHES_PER_BAND)
    ]
    band_hashes = ", ".join(
        f"xxhash64({', '.join(minhash_exprs[band::BANDS])})" for band in range(BANDS)
    )
    # Skip sets so small that one extra value falls below the threshold: they only match exactly.
    meets_min_size = f"size * {SIMILARITY_THRESHOLD.denominator} >= (size + 1) * {SIMILARITY_THRESHOLD.numerator}"
    set_bands = (
        set_values.filter(meets_min_size)
        .groupBy(*SET_METADATA_COLUMNS)
        .agg(F.expr(f"array({band_hashes}) AS bands"))
    )
    return checkpoint(set_bands).selectExpr(
        *SET_METADATA_COLUMNS, "explode(bands) AS key"
    )
