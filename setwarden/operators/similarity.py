"""Set similarity and containment joins that find near-duplicate and subset buckets.

Each search generates candidate pairs by joining sets on a blocking `key`, a rare feature that a
matching pair must share. Bitmap filters then prune nearly all false positives, and the exact
overlap is counted only for the remaining candidates. No step introduces false negatives.
Similarity is the Jaccard index.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.model import BUCKET_KEY
from setwarden.operators.contents import (
    BITMAP_COLUMNS,
    PAIR_COLUMNS,
    SET,
    SET_METADATA_COLUMNS,
    PAIR_SIDES,
    PAIR_ORDER_CONDITION,
    VALUE_KEY,
    DistinctSets,
    select_pair_side,
    drop_blank_values,
)
from setwarden.plans import scans
from setwarden.plans.checkpoints import checkpoint, checkpoint_with_count
from setwarden.plans.joins import join_skewed, join_many_to_many, union_by_name
from setwarden.plans.scans import WindowOrdering

DEFAULT_SIMILARITY_THRESHOLD = Fraction(1, 2)

# These tune candidate generation and do not affect results. A key shared by more than
# `HOT_KEY_THRESHOLD` dissimilar sets is extended with another value, up to `MAX_KEY_VALUES`, but
# only for sets small enough that this generates few keys.
HOT_KEY_THRESHOLD = 200
MAX_KEY_VALUES = 3
SMALL_SET_SIZE = 32


class SharedValueIndex(DistinctSets):
    """Distinct sets plus the `shared_values` found in several sets, whose count is `holders`."""

    def __init__(self, members: DataFrame):
        super().__init__(checkpoint(drop_blank_values(members).distinct()))
        frequencies = self.values.groupBy(*VALUE_KEY).agg(F.count("*").alias("holders"))
        self.shared_values, self.shared_count = checkpoint_with_count(
            join_skewed(
                self.values, frequencies.filter("holders > 1"), VALUE_KEY, "inner"
            )
        )


class PrefixSearch:
    """The prefix and position filters of PPJoin (Xiao, Wang, Lin and Yu, WWW 2008).

    With each set's values sorted by ascending frequency, two sets that reach `threshold` must have
    their first, second and third common values within a short prefix of each. Sets are joined on
    the first one, or on the first two or three if that is a hot key (Wang, Li and Feng, 2012).
    `crowd` is the hot key threshold.

    `keys` has one row per set and `key`. `reach` is an upper bound on the overlap with any set
    matched on that key, and `leads` marks rows that are also used on the small side of the join.
    """

    def __init__(
        self,
        index: SharedValueIndex,
        threshold: Fraction,
        crowd: int = HOT_KEY_THRESHOLD,
    ):
        self.threshold, self.crowd = threshold, crowd
        self._values = index.shared_values
        self._small_share = 2 * threshold / (1 + threshold)
        by_frequency = WindowOrdering.plan(
            self._values, SET, ["holders", "bucket_value"], index.shared_count
        )
        # `rest` is the length of the set's suffix starting at this value.
        ranked = by_frequency.scan(
            self._values, {"commoner": scans.total(F.lit(1), later=True)}
        )
        ranked = ranked.selectExpr(
            *SET_METADATA_COLUMNS,
            "xxhash64(env, bucket_value) AS key",
            "int(commoner) + 1 AS rest",
        )
        levels = [self._level(ranked, 1)]
        while len(levels) < MAX_KEY_VALUES:
            # A pair that can match without another common value must join on the unextended key.
            needs_more_overlap = f"NOT {_ratio_at_least_sql(str(len(levels)), self._small_share, 'size')}"
            can_extend = f"leads AND size <= {SMALL_SET_SIZE} AND {needs_more_overlap}"
            hot_keys, hot_key_count = checkpoint_with_count(
                self._chance_crowds(levels[-1].filter(can_extend))
            )
            if not hot_key_count:
                break
            flagged = checkpoint(join_skewed(levels.pop(), hot_keys, ["key"]))
            stays_on_small_side = F.expr(
                f"leads AND NOT (crowded IS TRUE AND {can_extend})"
            )
            levels.append(
                flagged.withColumn("leads", stays_on_small_side).drop("crowded")
            )
            extended_keys = self._extended(flagged.filter("crowded"), ranked)
            levels.append(self._level(extended_keys, len(levels) + 1))
        self.keys = union_by_name(*levels)

    def sides(
        self, keys: DataFrame, *extra_columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the small and large sides of the join. The small side needs fewer keys."""

        def select_side(df: DataFrame, side: str) -> DataFrame:
            renamed = [
                f"{column} AS {side}_{column}"
                for column in ("reach", "bitmap", *extra_columns)
            ]
            return select_pair_side(df, side, "key", *renamed)

        return select_side(keys.filter("leads"), "small"), select_side(keys, "large")

    def candidates(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct joined pairs that pass the position, size and bitmap filters."""
        min_overlap_ratio = self.threshold / (1 + self.threshold)
        position_filter = _ratio_at_least_sql(
            "least(small_reach, large_reach)",
            min_overlap_ratio,
            "small_size + large_size",
        )
        return prune_candidate_pairs(pairs.filter(position_filter), self.threshold)

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return the joined pairs whose exact similarity reaches the threshold."""
        return verify_candidate_pairs(
            self.candidates(pairs), self._values, self.threshold
        )

    def _level(self, keys: DataFrame, key_length: int) -> DataFrame:
        return checkpoint(
            keys.selectExpr(
                *SET_METADATA_COLUMNS,
                "key",
                "rest",
                f"rest + {key_length - 1} AS reach",
            )
            .filter(_ratio_at_least_sql("reach", self.threshold, "size"))
            .withColumn(
                "leads", F.expr(_ratio_at_least_sql("reach", self._small_share, "size"))
            )
        )

    def _chance_crowds(self, keys: DataFrame) -> DataFrame:
        """Find hot keys where few sets resemble the first; no key can separate near-duplicates."""
        hot_keys = keys.groupBy("key").count().filter(F.col("count") > self.crowd)
        hot_rows = join_skewed(keys, hot_keys, ["key"], "left_semi")
        first_bitmaps = hot_rows.groupBy("key").agg(
            F.min_by("bitmap", "set_id").alias("first_bitmap")
        )
        hamming_distance = _hamming_distance_sql("bitmap", "first_bitmap")
        is_similar = _ratio_at_least_sql(
            f"2 * size - ({hamming_distance})", self._small_share, "2 * size"
        )
        return (
            join_skewed(hot_rows, first_bitmaps, ["key"], "inner")
            .groupBy("key")
            .agg(F.expr(f"avg(int({is_similar})) < 0.25 AS crowded"))
            .filter("crowded")
        )

    def _extended(self, keys: DataFrame, ranked: DataFrame) -> DataFrame:
        """Extend each key with each later value of its set, for sets that can match a small set."""
        sorted_values = (
            ranked.filter(
                _ratio_at_least_sql(str(SMALL_SET_SIZE), self.threshold, "size")
            )
            .groupBy(*SET)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(rest, key))).key AS commonest_first"
                )
            )
        )
        return (
            join_skewed(keys, sorted_values, SET, "inner")
            .selectExpr(
                "*", "posexplode(slice(commonest_first, 1, rest - 1)) AS (at, value)"
            )
            .selectExpr(
                *SET_METADATA_COLUMNS, "xxhash64(key, value) AS key", "at + 1 AS rest"
            )
        )


def find_similar_buckets(
    members: DataFrame,
    threshold: Fraction = DEFAULT_SIMILARITY_THRESHOLD,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return every pair of buckets whose exact Jaccard similarity is at least `threshold`."""
    index = SharedValueIndex(members)
    search = PrefixSearch(index, threshold, crowd)
    return index.bucket_pairs(
        search.similar_pairs(join_pair_sides(*search.sides(search.keys)))
    )


def find_contained_buckets(members: DataFrame) -> DataFrame:
    """Return buckets that are proper subsets, with their superset count and smallest superset."""
    index = SharedValueIndex(members)
    subsets = (
        _with_shared_count(find_superset_candidates(index), index.shared_values)
        .filter("shared_count = small_size")
        .groupBy("env", F.col("small_id").alias("set_id"))
        .agg(
            F.expr("sum(large_copies) AS superset_count"),
            F.expr("min(struct(large_size, large_id)) AS parent"),
        )
    )
    return join_skewed(index.buckets, subsets, SET, "inner").selectExpr(
        *BUCKET_KEY,
        "size AS value_count",
        "superset_count",
        "parent.large_id AS parent_bucket_id",
        "parent.large_size AS parent_value_count",
    )


def find_superset_candidates(index: SharedValueIndex) -> DataFrame:
    """Return pairs whose large set has the small set's rarest value and all of its bitmap bits."""
    # Select the value by its hash, because a numeric minimum avoids a sort-based aggregation.
    frequency_key = "shiftleft(least(holders, 32767), 48) + shiftrightunsigned(xxhash64(bucket_value), 16)"
    rarest_keys = (
        index.shared_values.groupBy(*SET_METADATA_COLUMNS)
        .agg(F.count("*").alias("shared"), F.expr(f"min({frequency_key}) AS key"))
        .filter("shared = size")
    )
    small = select_pair_side(rarest_keys, "small", "bitmap AS small_bitmap", "key")
    large = select_pair_side(
        index.shared_values,
        "large",
        "bitmap AS large_bitmap",
        f"{frequency_key} AS key",
    )
    is_bitmap_subset = " AND ".join(
        f"small_bitmap.{w} & ~large_bitmap.{w} = 0" for w in BITMAP_COLUMNS
    )
    candidates = join_pair_sides(small, large).filter(
        f"small_size < large_size AND {is_bitmap_subset}"
    )
    return candidates.select(*PAIR_COLUMNS).distinct()


def join_pair_sides(small: DataFrame, large: DataFrame) -> DataFrame:
    """Join the two sides on `env` and `key`, distributing hot keys across tasks."""
    return join_many_to_many(small, large, ["env", "key"])


def prune_candidate_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs that can still reach `threshold` given their sizes and bitmaps.

    Each bit in which two bitmaps differ implies a value that is in only one set (Sandes, Teodoro
    and Melo, 2020).
    """
    hamming_distance = _hamming_distance_sql("small_bitmap", "large_bitmap")
    total_size = "small_size + large_size"
    twice_max_overlap = (
        f"{total_size} - greatest({hamming_distance}, large_size - small_size)"
    )
    can_match = _ratio_at_least_sql(
        twice_max_overlap, 2 * threshold / (1 + threshold), total_size
    )
    return (
        pairs.filter(f"{PAIR_ORDER_CONDITION} AND {can_match}")
        .select(*PAIR_COLUMNS)
        .distinct()
    )


def verify_candidate_pairs(
    candidates: DataFrame, values: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidates that reach `threshold`, with their `shared_count` and `union_count`."""
    return (
        _with_shared_count(candidates, values)
        .withColumn("union_count", F.expr("small_size + large_size - shared_count"))
        .filter(_ratio_at_least_sql("shared_count", threshold, "union_count"))
    )


def _with_shared_count(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Count each pair's common values row by row, so that no set has to fit into one task."""
    small, large = (
        values.selectExpr(*VALUE_KEY, f"set_id AS {side}_id") for side in PAIR_SIDES
    )
    with_small_values = join_skewed(pairs, small, ["env", "small_id"], "inner")
    intersection = join_skewed(
        with_small_values, large, [*VALUE_KEY, "large_id"], "left_semi"
    )
    return intersection.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("shared_count"))


def _hamming_distance_sql(left: str, right: str) -> str:
    return " + ".join(
        f"bit_count({left}.{word} ^ {right}.{word})" for word in BITMAP_COLUMNS
    )


def _ratio_at_least_sql(part: str, min_ratio: Fraction, total: str) -> str:
    """Build SQL for `part >= min_ratio * total`, in integers so that borderline pairs are exact."""
    return f"(({part}) * {min_ratio.denominator} >= ({total}) * {min_ratio.numerator})"
