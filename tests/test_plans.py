"""Tests for the query-plan utilities that mitigate data skew by spreading hot keys across tasks."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from setwarden.jobs import bulk, intake
from setwarden.plans import scans
from setwarden.plans.checkpoints import (
    CHECKPOINT_DIR_SETTING,
    checkpoint_with_count,
    drop_scratch_table,
    write_scratch_table,
    get_shared_dir,
)
from setwarden.plans.components import connected_components
from setwarden.plans.joins import (
    BROADCAST_KEYS_SETTING,
    MAX_PUSHED_VALUES,
    join_skewed,
    prefilter_by_keys,
    join_many_to_many,
    build_pushdown_filter,
)
from setwarden.plans.scans import SLICE_ROWS_SETTING, WindowOrdering
from tests.brute_force.service import group_by_key
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_rows,
    settings,
)

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def make_skewed_df(spark, size):
    """Build a DataFrame with a third of its rows on key 0, in dense positions with a few outliers."""
    return spark.range(size, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000 + 1) AS key",
        "IF(id % 999 = 0, id * 1000000000000, id) AS position",
        "xxhash64(id) AS filler",
    )


@pytest.mark.parametrize("slice_rows", [3, 40, 10_000])
def test_window_scans_are_exact_for_any_slice_size(spark, slice_rows):
    rng = random.Random(slice_rows)
    rows = [
        (rng.choice("aaaabc"), i, rng.choice([None, None, rng.randrange(99)]))
        for i in range(400)
    ]
    rows += [("a", None, 5), ("alone", 0, None)]
    amount, position = F.col("amount"), F.struct("at")
    first_stage = {
        "sum_before": scans.total(amount),
        "sum_after": scans.total(amount, later=True),
        "most_before": scans.running_max(amount),
        "least_after": scans.least(amount, later=True),
        "last": scans.previous(position),
        "next": scans.lead_value(position),
    }
    second_stage = {"sum_of_sums": scans.total(F.col("sum_before"))}
    expected = []
    for group in group_by_key(rows, lambda row: row[0]).values():
        group.sort(key=lambda row: -1 if row[1] is None else row[1])
        positions = [None, *(row[1] for row in group), None]
        sum_of_sums = 0
        for index, row in enumerate(group):
            preceding = [other[2] for other in group[:index] if other[2] is not None]
            following = [
                other[2] for other in group[index + 1 :] if other[2] is not None
            ]
            extremes = max(preceding, default=None), min(following, default=None)
            lag_and_lead = positions[index], positions[index + 2]
            expected.append(
                (
                    *row,
                    sum(preceding),
                    sum(following),
                    *extremes,
                    *lag_and_lead,
                    sum_of_sums,
                )
            )
            sum_of_sums += sum(preceding)

    with settings(
        spark, {SLICE_ROWS_SETTING: slice_rows, "spark.sql.shuffle.partitions": 32}
    ):
        df = create_df(spark, "key STRING, at BIGINT, amount BIGINT", rows)
        result_df = scans.scan(df, ["key"], ["at"], first_stage, second_stage)
        assert_rows_equal(
            result_df.withColumns({"last": F.col("last.at"), "next": F.col("next.at")}),
            expected,
        )


def test_hot_key_is_distributed_across_tasks(spark):
    df, size = make_skewed_df(spark, 90_000), 90_000
    conf = {
        SLICE_ROWS_SETTING: 500,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        ordering = WindowOrdering.plan(df, ["key"], ["position"], size)
        result_df = ordering.scan(df, {"nth": scans.total(F.lit(1))})
        grouped_by_task = result_df.select(
            F.spark_partition_id().alias("task"), "nth"
        ).groupBy("task")
        task_stats = grouped_by_task.agg(
            F.count("*").alias("rows"), F.max("nth").alias("nth")
        ).collect()
    assert ordering.cuts.count() == 1
    assert max(task.nth for task in task_stats) == size // 3 - 1
    assert max(task.rows for task in task_stats) < size / 12


def test_split_point_count_is_bounded_for_large_inputs(spark):
    with settings(spark, {SLICE_ROWS_SETTING: 1, "spark.sql.shuffle.partitions": 4}):
        ordering = WindowOrdering.plan(
            make_skewed_df(spark, 200_000), [], ["position"], 200_000
        )
    assert 8 <= ordering.most_cuts <= 24


def test_window_scan_handles_maximum_split_point_count(spark):
    df = spark.range(scans.MAX_SLICES)
    with settings(
        spark, {SLICE_ROWS_SETTING: 1, "spark.sql.shuffle.partitions": 5_000}
    ):
        ordering = WindowOrdering.plan(df, [], ["id"], scans.MAX_SLICES)
    assert ordering.most_cuts == scans.MAX_SLICES
    stages = {"nth": scans.total(F.lit(1))}, {"last_nth": scans.previous(F.col("nth"))}
    result_df = ordering.scan(df, *stages)
    assert (
        result_df.filter("nth = id AND coalesce(last_nth, -1) = id - 1").count()
        == scans.MAX_SLICES
    )


def test_window_scan_without_hot_keys_uses_single_shuffle(spark):
    stages = {"a": scans.total(F.lit(1))}, {
        "b": scans.running_max(F.col("a"), later=True)
    }
    plan = get_executed_plan(
        scans.scan(make_skewed_df(spark, 100), ["key"], ["position"], *stages)
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_skewed_splits_hot_key_unlike_plain_join(spark, how):
    skewed_df = make_skewed_df(spark, 60_000)
    lookup_df = (
        skewed_df.groupBy("key")
        .agg(F.max("position").alias("last"))
        .filter("key % 2 = 0")
    )

    def uses_skew_join(joined_df):
        counts_df = joined_df.groupBy(*joined_df.columns).count()
        return "skew=true" in get_executed_plan(counts_df.agg(F.max("count")))

    with settings(spark, SKEW_JOIN_CONF):
        assert uses_skew_join(join_skewed(skewed_df, lookup_df, ["key"], how))
        assert not uses_skew_join(skewed_df.join(lookup_df, "key", how))


def test_prefilter_by_keys_broadcasts_only_within_key_limit(spark):
    df = spark.range(5_000)
    keys_df = spark.range(0, 5_000, 50)
    with settings(spark, {BROADCAST_KEYS_SETTING: 100}):
        retained_ids = {
            row.id for row in prefilter_by_keys(df, keys_df, ["id"], 100).collect()
        }
        assert retained_ids >= set(range(0, 5_000, 50))
        assert len(retained_ids) < 400
        assert prefilter_by_keys(df, keys_df, ["id"], 101) is df


def test_connected_components_on_chain_star_and_separate_scopes(spark):
    chain_edges = [("x", node, node + 1) for node in range(900)]
    star_edges = [("x", 1_000, leaf) for leaf in range(1_001, 9_000)]
    edges_df = create_df(
        spark,
        "env STRING, a BIGINT, b BIGINT",
        [*chain_edges, *star_edges, ("y", 5, 1_000), ("y", 7, 7)],
    )
    labelled_nodes = collect_rows(connected_components(edges_df, "env"))
    groups = group_by_key(labelled_nodes, lambda row: (row[0], row[2])).values()
    components = sorted(sorted(node for _, node, _ in group) for group in groups)
    assert components == [list(range(901)), [5, 1_000], list(range(1_000, 9_000))]


def test_checkpoints_are_written_to_shared_dir(spark):
    _, row_count = checkpoint_with_count(spark.range(7))
    assert row_count == 7
    assert (
        spark.conf.get(CHECKPOINT_DIR_SETTING) in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_dir_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_bucket_counts_prunes_value_column(spark, sample):
    assert "bucket_value" not in get_executed_plan(
        bulk.bucket_counts(spark, sample.folder)
    )


@pytest.mark.parametrize("job", [intake.validate_requests, intake.extract_values])
def test_validation_and_normalization_avoid_shuffles_and_python_udfs(
    spark, sample, job
):
    plan = get_executed_plan(job(spark, sample.folder))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_many_to_many_join_returns_all_pairs_and_distributes_hot_key(spark):
    left_df, right_df = (
        spark.range(600).selectExpr("id DIV 500 AS key", f"id AS {s}") for s in "ab"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        pairs_df = join_many_to_many(left_df, right_df, ["key"], block_rows=50)
        rows = collect_rows(pairs_df.select("a", "b", F.spark_partition_id()))
    assert len(rows) == len({row[:2] for row in rows}) == 500**2 + 100**2
    assert (
        max(map(len, group_by_key(rows, lambda row: row[2]).values())) < len(rows) / 8
    )


@pytest.mark.parametrize(
    ("wanted", "kept"), [(0, 0), (3, 3), (MAX_PUSHED_VALUES + 1, 5_000)]
)
def test_pushdown_filter_keeps_all_rows_when_value_limit_is_exceeded(
    spark, wanted, kept
):
    assert (
        spark.range(5_000)
        .filter(build_pushdown_filter(spark.range(wanted), "id"))
        .count()
        == kept
    )


def test_only_scratch_tables_can_be_dropped(spark):
    scratch_df = write_scratch_table(spark.range(3))
    scratch_dir = Path(scratch_df.inputFiles()[0].removeprefix("file:")).parent
    with pytest.raises(KeyError):
        drop_scratch_table(spark.read.parquet(str(scratch_dir)))
    assert scratch_dir.exists()
    drop_scratch_table(scratch_df)
    assert not scratch_dir.exists()
