"""Tests for jobs that share a store, including bounds on how much data they read and shuffle."""

import pytest
from pyspark.sql import functions as F

from setwarden.jobs import bulk, daily, live, lookups, streams
from setwarden.jobs._inputs import MEMBERS_STORE_SETTING
from setwarden.model import ADD, DELETE, REPLACE
from setwarden.operators import compaction, intake
from setwarden.operators.replay import RequestLog
from setwarden.plans.sizing import TASK_BYTES_SETTING
from setwarden.sources.membership import (
    PENDING_MARKS_TABLE,
    SNAPSHOT_TABLE,
    build_incremental_changes,
    read_members,
    seed_if_empty,
)
from setwarden.sources.store import Store
from setwarden.sources.tables import get_table_path
from tests.awkward import BASE_TIME
from tests.brute_force import chain, requests, traffic
from tests.helpers import (
    add_table_file,
    assert_rows_equal,
    get_executed_plan,
    create_df,
    make_member_rows,
    recorded_stages,
    make_request,
    settings,
    write_source,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="module")
def streamed(spark, sample, tmp_path_factory):
    """Return the root of a store with pending change marks written by the request stream."""
    root = str(tmp_path_factory.mktemp("streamed"))
    streams.stream_requests(spark, sample.folder, root)
    assert Store(spark, root).latest().folders(PENDING_MARKS_TABLE)
    return root


def test_chained_jobs_answer_lookups_and_preserve_all_job_outputs(spark, odd, store):
    live.chain_jobs_on_store(spark, odd.folder, store.root)
    version = store.latest()
    post_stream_tables = chain.get_tables_after_stream(odd.tables)
    final_tables = chain.get_tables_after_all_jobs(odd.tables)
    assert_rows_equal(
        version.read("lookup_answers_after_stream"),
        traffic.lookup_members(post_stream_tables),
    )
    assert_rows_equal(
        version.read("lookup_answers"), traffic.lookup_members(final_tables)
    )
    assert version.read("outcomes").count() == len(odd.tables["requests"])
    for table in ("quarantine", "line_quarantine", "upload_quarantine"):
        assert not version.read(table).isEmpty()
    assert version.note.keys() == {"batch_id", "spool_ledger"}


def test_interleaved_jobs_share_store_with_separate_inputs(spark, store, tmp_path):
    stream_source = write_source(
        tmp_path / "a", {"members": [], "requests": [make_request(900, ADD, "a\nb")]}
    )
    streams.stream_requests(spark, stream_source, store.root)
    daily_source = write_source(
        tmp_path / "b", {"requests": [make_request(500, DELETE, "a")]}
    )
    daily.apply_daily_runs(spark, daily_source, store.root)
    add_table_file(stream_source, "requests", [make_request(1, ADD, "a\nc")])
    assert_rows_equal(
        streams.stream_requests(spark, stream_source, store.root),
        [("prod", 1, v) for v in "abc"],
    )
    assert_rows_equal(
        store.latest().read("outcomes").select("seq", "total_count"), [(900, 2), (1, 3)]
    )
    add_table_file(daily_source, "requests", [make_request(501, ADD, "d")])
    assert_rows_equal(
        daily.apply_daily_runs(spark, daily_source, store.root).select("member_count"),
        [(4,)],
    )


def test_job_reads_members_from_configured_store(spark, sample, streamed):
    with settings(spark, {MEMBERS_STORE_SETTING: streamed}):
        result_df = lookups.lookup_members(spark, sample.folder)
    assert_rows_equal(
        result_df, traffic.lookup_members(chain.get_tables_after_stream(sample.tables))
    )


@pytest.mark.parametrize(
    "bucket", [("prod", 7001), ("dev", 7003), ("prod", -5), ("PROD", 7001)]
)
def test_read_bucket_prunes_other_buckets(spark, sample, streamed, bucket):
    expected = [
        row for row in requests.apply_requests(sample.tables) if row[:2] == bucket
    ]
    assert_rows_equal(live.count_bucket(spark, streamed, *bucket), [(len(expected),)])
    with recorded_stages(spark) as stages:
        assert_rows_equal(live.read_bucket(spark, streamed, *bucket), expected)
    if bucket != ("prod", 7001):
        assert (
            sum(stage.inputRecords() for stage in stages)
            < len(sample.tables["members"]) / 4
        )


def test_bucket_id_filter_is_pushed_down_to_scan(spark, tmp_path):
    selected_buckets = [{"env": "prod", "bucket_id": bucket_id} for bucket_id in (2, 5)]
    tables = {
        "members": make_member_rows({1: "a", 2: "b"}),
        "bucket_picks": selected_buckets,
    }
    result_df = bulk.scan_members(spark, write_source(tmp_path, tables))
    assert "In(bucket_id, [2,5])" in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "name", ["stream_requests", "stream_lookup_hits", "stream_stale_lookups"]
)
def test_single_row_batch_reads_small_fraction_of_state(spark, store, tmp_path, name):
    source_dir = str(tmp_path / "inbox")
    size = 200_000
    members_df = spark.range(size, numPartitions=2).selectExpr(
        "id AS lookup_id",
        f"timestamp_seconds({int(BASE_TIME.timestamp())} + id % 86400) AS ts",
        "'prod' AS env",
        "id % 1000 AS bucket_id",
        "string(id) AS bucket_value",
    )
    for table in ("members", "lookups"):
        members_df.write.parquet(get_table_path(source_dir, table))
    add_table_file(
        source_dir,
        "requests",
        [make_request(n, ADD, "a", str(n % 1000)) for n in range(5_000)],
    )
    getattr(streams, name)(spark, source_dir, store.root)

    add_table_file(source_dir, "requests", [make_request(size, ADD, "b", "7")])
    add_table_file(
        source_dir,
        "lookups",
        [{"lookup_id": size, "ts": BASE_TIME, **make_member_rows({7: "b"})[0]}],
    )
    with recorded_stages(spark) as stages:
        getattr(streams, name)(spark, source_dir, store.root)
    assert 0 < sum(stage.inputRecords() for stage in stages) < size / 10


def max_members_per_snapshot_file(spark, job, base_dir, size):
    """Run a job against a new store and return the row count of its largest snapshot file."""
    members = make_member_rows(
        {1: range(size // 2), **dict.fromkeys(range(2, size // 4 + 2), "ab")}
    )
    tables = {
        "members": members,
        "requests": [make_request(1, ADD, "a")],
        "lookups": [{"lookup_id": 1, "ts": BASE_TIME, **members[0]}],
    }
    with settings(spark, {TASK_BYTES_SETTING: "50000"}):
        job(spark, write_source(base_dir / "inbox", tables), str(base_dir / "store"))
    snapshot_df = Store(spark, str(base_dir / "store")).latest().read(SNAPSHOT_TABLE)
    file_counts = (
        snapshot_df.select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in file_counts) == size
    return max(row["count"] for row in file_counts)


@pytest.mark.parametrize("size", [4_000, 20_000])
def test_daily_runs_scale_snapshot_tasks_with_member_count(spark, tmp_path, size):
    assert (
        max_members_per_snapshot_file(spark, daily.apply_daily_runs, tmp_path, size)
        < 1_500
    )


@pytest.mark.parametrize("size", [4_000, 20_000])
def test_lookup_stream_scales_snapshot_tasks_with_member_count(spark, tmp_path, size):
    assert (
        max_members_per_snapshot_file(spark, streams.stream_lookup_hits, tmp_path, size)
        < 1_500
    )


def test_unaffected_members_are_not_shuffled(spark):
    members_df = spark.range(100_000).selectExpr(
        "'prod' AS env", "id % 1000 AS bucket_id", "string(id) AS bucket_value"
    )
    requests_df = create_df(
        spark,
        "requests",
        [make_request(1, REPLACE, "x", "1"), make_request(2, DELETE, "2", "2")],
    )
    accepted_df = intake.accepted(intake.check_requests(requests_df))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with recorded_stages(spark) as stages:
            assert (
                compaction.apply_requests(members_df, accepted_df).count()
                == 100_000 - 100
            )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1_000


@pytest.mark.parametrize(
    "job",
    [
        live.lookup_in_store,
        daily.apply_daily_runs,
        bulk.merge_staged_uploads,
        bulk.promote_dev_buckets,
    ],
)
def test_job_after_large_batch_does_not_shuffle_unaffected_members(
    spark, store, tmp_path, job
):
    size = 50_000
    members_df = spark.range(size).selectExpr(
        "'prod' AS env", "id % 2000 AS bucket_id", "string(id) AS bucket_value"
    )
    deletes_df = members_df.filter("bucket_id < 200").selectExpr(
        "*", "false present", "false cleared"
    )
    version = seed_if_empty(store, members_df)
    version.commit(build_incremental_changes(version, deletes_df))
    lookup_rows = make_member_rows(
        {bucket_id: [bucket_id] for bucket_id in range(2000)}
    )
    tables = {
        "lookups": [
            {"lookup_id": lookup_id, **row} for lookup_id, row in enumerate(lookup_rows)
        ],
        "requests": [make_request(1, ADD, "300", "300")],
        "staged_values": [{"upload_id": 1, "action": ADD, **lookup_rows[300]}],
        "bucket_picks": [{"env": "dev", "bucket_id": 300}],
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with recorded_stages(spark) as stages:
            job(spark, write_source(tmp_path / "inbox", tables), store.root)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < size * 0.6
    assert_rows_equal(
        read_members(store.latest()), members_df.filter("bucket_id >= 200")
    )


def test_large_requests_on_hot_bucket_are_distributed_across_tasks(spark):
    payload_expr = "array_join(sequence(id, id + IF(id % 10 = 0, 199, 0)), '\\n')"
    requests_df = spark.range(10_000).selectExpr(
        "id AS seq",
        "timestamp_seconds(id) AS ts",
        f"'{ADD}' AS action",
        "map('bucket_id', string(IF(id % 10 = 0, 0, id))) AS params",
        f"{payload_expr} AS payload",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        listings_df = RequestLog(
            intake.check_requests(requests_df)
        ).listings_between_replaces()
        task_counts_df = (
            listings_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .count()
        )
        counts = [row["count"] for row in task_counts_df.collect()]
    assert sum(counts) == 209_000
    assert max(counts) < sum(counts) / 10


def test_jobs_tolerate_far_future_timestamps(spark, tmp_path):
    source_dir = write_source(tmp_path, {"members": []})
    # Simulate epoch milliseconds being misread as seconds for every request after the first.
    rows = [
        make_request(1, ADD, "a"),
        make_request(2, ADD, "b"),
        make_request(3, "?", ""),
    ]
    requests_df = create_df(spark, "requests", rows)
    far_future_ts = F.expr("IF(seq = 1, ts, timestamp_seconds(unix_millis(ts)))")
    requests_df.withColumn("ts", far_future_ts).write.parquet(
        get_table_path(source_dir, "requests")
    )
    counters_df = streams.stream_counters(spark, source_dir).filter(
        "counter = 'add_success'"
    )
    assert_rows_equal(counters_df.select(F.year("window_start")), [(2025,), (57148,)])
    ledger_df = daily.apply_daily_runs(spark, source_dir)
    assert_rows_equal(
        ledger_df.select(F.year("run_day"), "member_count"), [(2025, 1), (57148, 2)]
    )
    assert streams.stream_requests(spark, source_dir).count() == 2
    assert streams.stream_edit_sessions(spark, source_dir).count() == 2
