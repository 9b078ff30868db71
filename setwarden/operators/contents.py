"""Group buckets by their content.

Similarity searches operate on distinct contents, called *sets*, so that a large group of identical
buckets is compared only once. A *pair* of sets is ordered with `small` first and `large` second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.model import BUCKET_KEY
from setwarden.plans.checkpoints import checkpoint
from setwarden.plans.joins import join_skewed, union_by_name

SET = ("env", "set_id")
SET_METADATA_COLUMNS = (*SET, "size", "copies", "bitmap")
VALUE_KEY = ("env", "bucket_value")
PAIR_SIDES = ("small", "large")
PAIR_COLUMNS = (
    "env",
    *(f"{side}_{suffix}" for side in PAIR_SIDES for suffix in ("id", "size", "copies")),
)
PAIR_ORDER_CONDITION = (
    "(small_size < large_size OR small_size = large_size AND small_id < large_id)"
)

COPIES_PER_BLOCK = 256
BITMAP_COLUMNS = ("w0", "w1", "w2", "w3")


def group_by_content(members: DataFrame) -> DataFrame:
    """Return each bucket with its `size` and the group of identical buckets it belongs to.

    `set_id` is the smallest bucket id in the group and `copies` is the number of buckets in it.

    Contents are compared by size and three sums of 40-bit hashes, which are partially aggregated
    before the shuffle. The probability of any collision among ten billion buckets is below 1 in
    10^16. Each value sets one of the 256 bits in `bitmap`, so every bit set for a subset is also
    set for its superset.
    """
    content_key = ["env", "size", "fingerprint"]
    hash_sums = ", ".join(
        f"sum(shiftright(xxhash64({seed}, bucket_value), 24))" for seed in range(3)
    )
    bit_index = "int(xxhash64(0, bucket_value) & 255)"
    bitmap_words = ", ".join(
        f"bit_or(IF({bit_index} DIV 64 = {word_index}, shiftleft(1L, {bit_index} & 63), 0)) AS {word}"
        for word_index, word in enumerate(BITMAP_COLUMNS)
    )
    buckets = checkpoint(
        members.groupBy(*BUCKET_KEY).agg(
            F.expr("count(*) AS size"),
            F.expr(f"struct({hash_sums}) AS fingerprint"),
            F.expr(f"struct({bitmap_words}) AS bitmap"),
        )
    )
    content_groups = buckets.groupBy(*content_key).agg(
        F.min("bucket_id").alias("set_id"), F.count("*").alias("copies")
    )
    return join_skewed(buckets, content_groups, content_key, "inner").drop(
        "fingerprint"
    )


def find_identical_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that have exactly the same values as another bucket in the same env."""
    duplicates = group_by_content(members).filter("copies > 1")
    return duplicates.selectExpr(
        *BUCKET_KEY,
        "set_id AS first_bucket_id",
        "copies AS group_size",
        "size AS value_count",
    )


def drop_blank_values(members: DataFrame) -> DataFrame:
    """Drop empty strings, which blank lines add to many buckets and do not indicate similarity."""
    return members.filter("bucket_value != ''")


class DistinctSets:
    """Bucket contents deduplicated into sets.

    `buckets` maps each bucket to its set, `sets` has one row per set, and `values` has one row per
    set and value.
    """

    def __init__(self, members: DataFrame):
        self.members = members
        self.buckets = checkpoint(group_by_content(members))
        self.sets = self.buckets.filter("bucket_id = set_id").drop("bucket_id")
        set_members = members.withColumnRenamed("bucket_id", "set_id")
        self.values = join_skewed(set_members, self.sets, SET, "inner")

    def bucket_pairs(self, set_pairs: DataFrame) -> DataFrame:
        """Expand set pairs with overlap counts into bucket pairs, adding identical bucket pairs.

        The copies of a set are hashed into blocks to spread a large group's pairs over many tasks.
        """
        self_pairs = select_pair_side(
            self.sets.filter("copies > 1"),
            "small",
            "set_id AS large_id",
            "copies AS large_copies",
            "size AS shared_count",
            "size AS union_count",
        )
        pairs = union_by_name(set_pairs, self_pairs)
        for side in PAIR_SIDES:
            block_ids = F.expr(f"sequence(0, {side}_copies DIV {COPIES_PER_BLOCK})")
            pairs = pairs.withColumn(f"{side}_block", F.explode(block_ids))
        num_partitions = int(
            pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        pairs = pairs.repartition(
            num_partitions, "small_id", "small_block", "large_id", "large_block"
        )
        for side in PAIR_SIDES:
            side_buckets = self.buckets.selectExpr(
                "env",
                f"set_id AS {side}_id",
                f"pmod(xxhash64(bucket_id), copies DIV {COPIES_PER_BLOCK} + 1) AS {side}_block",
                f"bucket_id AS {side}_bucket",
            )
            pairs = join_skewed(
                pairs, side_buckets, ["env", f"{side}_id", f"{side}_block"], "inner"
            )
        return pairs.filter(
            "small_id != large_id OR small_bucket < large_bucket"
        ).selectExpr(
            "env",
            "least(small_bucket, large_bucket) AS bucket_a",
            "greatest(small_bucket, large_bucket) AS bucket_b",
            "shared_count",
            "union_count",
            "shared_count / union_count AS similarity",
        )


def select_pair_side(df: DataFrame, side: str, *extra_exprs: str) -> DataFrame:
    """Select the set's id, size and copies aliased for one side of a pair, plus `extra_exprs`."""
    side_exprs = (
        f"set_id AS {side}_id",
        f"size AS {side}_size",
        f"copies AS {side}_copies",
    )
    return df.selectExpr("env", *side_exprs, *extra_exprs)
