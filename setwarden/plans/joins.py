"""Skew-tolerant joins, and size-limited prefilters that avoid shuffling unneeded rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_KEYS_SETTING = "spark.setwarden.maxBroadcastKeys"
DEFAULT_BROADCAST_KEYS = 8_000_000
MAX_PUSHED_VALUES = 1_000

_JOIN_HASH_COLUMN = "_join_hash"


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `right` to `left` on `keys`, where `left` may be heavily skewed.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. A plain join easily breaks
    both conditions: `right` is often aggregated by the same keys, and the next step often groups by
    a finer key. Adding a hash of the keys to the join key gives the join its own partitioning, so
    it can always be split. The hash is also a cheap leading sort key.
    """
    key_hash = F.xxhash64(*keys)
    hashed_left = left.withColumn(_JOIN_HASH_COLUMN, key_hash)
    hashed_right = right.withColumn(_JOIN_HASH_COLUMN, key_hash)
    return hashed_left.join(hashed_right, [_JOIN_HASH_COLUMN, *keys], how).drop(
        _JOIN_HASH_COLUMN
    )


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a join side of `n_bytes` is within the session's auto-broadcast threshold."""
    return (
        n_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Drop most rows whose key isn't in `keys_df` at scan time, when it is cheap to do so.

    `key_count` is an estimate of, or upper bound on, the number of keys in `keys_df`. Up to the
    configured limit, a Bloom filter of that many bytes is broadcast, with a false positive rate of
    about 3%. Above it, all rows are kept. Callers must not rely on non-matching rows being removed.
    """
    return split_by_keys(df, keys_df, keys, key_count)[0]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches, which `prefilter_by_keys` keeps, and definite non-matches."""
    max_keys = int(
        df.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS))
    )
    if key_count > max_keys:
        return df, df.limit(0)
    key_hash = F.xxhash64(*keys)
    word_index = f"pmod({_JOIN_HASH_COLUMN}, {key_count // 8 + 1}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({_JOIN_HASH_COLUMN} >> {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_filter = (
        keys_df.select(key_hash.alias(_JOIN_HASH_COLUMN))
        .groupBy(F.expr(word_index))
        .agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    )
    probed = df.withColumn(_JOIN_HASH_COLUMN, key_hash).selectExpr("*", word_index)
    probed = probed.join(F.broadcast(bloom_filter), "_word", "left")
    return tuple(
        probed.filter(f"({bitmask}) & ~coalesce(_bits, 0) {op} 0").drop(
            _JOIN_HASH_COLUMN, "_word", "_bits"
        )
        for op in ("=", "!=")
    )


def build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build an IN predicate on the integers in a column of `keys_df`, for Parquet filter pushdown.

    With more than `MAX_PUSHED_VALUES` distinct values, the predicate keeps every row.
    """
    distinct_rows = (
        keys_df.select(column)
        .dropna()
        .distinct()
        .limit(MAX_PUSHED_VALUES + 1)
        .collect()
    )
    if len(distinct_rows) > MAX_PUSHED_VALUES or not distinct_rows:
        return F.lit(bool(distinct_rows))
    return F.expr(
        f"{column} IN ({', '.join(f'{value:d}L' for value, in sorted(distinct_rows))})"
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 2_048
) -> DataFrame:
    """Run a salted inner join on `keys`, for cases where the output is far larger than the input.

    AQE sizes tasks by their input, so one task would compute a key's entire cross product. Instead,
    both sides of each key are salted into blocks, and the block pairs are spread across tasks.
    """
    sides = {"_left": left, "_right": right}
    block_counts = (
        union_by_name(
            *(df.select(*keys, F.lit(1).alias(name)) for name, df in sides.items())
        )
        .groupBy(*keys)
        .agg(*(F.ceil(F.count(name) / block_rows).alias(name) for name in sides))
        .filter("_left > 0 AND _right > 0")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        return (
            join_skewed(sides[side], block_counts, keys, "inner")
            .withColumn(side, F.pmod(F.xxhash64(*sides[side].columns), F.col(side)))
            .withColumn(other_side, F.expr(f"explode(sequence(0L, {other_side} - 1))"))
            .repartition(num_partitions, *keys, *sides)
        )

    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by a group-by can replace an outer join, and partially aggregates a hot key's
    rows before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
