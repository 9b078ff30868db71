"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from setwarden.jobs import sql, streams
from setwarden.model import ADD, DELETE, REPLACE
from setwarden.plans.sizing import TASK_BYTES_SETTING
from setwarden.sources.membership import (
    PENDING_MARKS_TABLE,
    SNAPSHOT_TABLE,
    read_members,
)
from setwarden.sources.store import Store
from setwarden.sources.tables import BATCH_BYTES_SETTING, stream_table
from setwarden.streaming import membership, metrics
from tests.awkward import BASE_TIME
from tests.brute_force import requests as expected
from tests.brute_force import service as model
from tests.brute_force import traffic
from tests.helpers import (
    add_table_file,
    assert_rows_equal,
    create_df,
    make_member_rows,
    max_shuffle_records_per_task,
    recorded_stages,
    make_request,
    run_sql,
    settings,
)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a stream just before or after it commits its next batch."""

    def run_with_failure(start_stream, *, after_commit):
        original_record = Store.record

        def failing_record(self, staged):
            if after_commit:
                original_record(self, staged)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(Store, "record", failing_record)
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_stream()

    return run_with_failure


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_counters", ["requests"]),
        ("stream_error_alerts", ["requests"]),
        ("stream_edit_sessions", ["requests"]),
        ("stream_counter_rollup", ["counter_flushes"]),
        ("stream_lookup_hits", ["lookups"]),
        ("stream_stale_lookups", ["lookups", "requests"]),
    ],
)
def test_handles_late_rows_duplicates_and_batch_replay(
    spark, odd, inbox, store, crash, name, tables
):
    def run_stream():
        return getattr(streams, name)(spark, inbox, store.root)

    add_table_file(inbox, "members", odd.tables["members"])
    for batch_id in range(3):
        for table in tables:
            add_table_file(inbox, table, odd.tables[table][batch_id::3])
        if batch_id == 1:
            crash(run_stream, after_commit=True)
        else:
            result_df = run_stream()
    assert store.latest().note == {"batch_id": 2}
    assert_rows_equal(result_df, getattr(traffic, name)(odd.tables))


@pytest.mark.usefixtures("large_data_paths")
@pytest.mark.parametrize(("n_members", "n_lookups"), [(20_000, 2_000), (4_000, 10_000)])
def test_lookup_hits_keep_shuffle_records_per_task_bounded(
    spark, inbox, store, n_members, n_lookups
):
    def make_lookup(lookup_id, value):
        ts = BASE_TIME + timedelta(seconds=lookup_id)
        return {
            "lookup_id": lookup_id,
            "ts": ts,
            **make_member_rows({value % 2_000: [value]})[0],
        }

    member_rows = make_member_rows(
        {n: range(n, n_members, 2_000) for n in range(2_000)}
    )
    first_batch = [make_lookup(n, n * 11) for n in range(n_lookups)]
    hot_key_lookups = [make_lookup(n_lookups + n, 7) for n in range(3_500)]
    second_batch = [*first_batch[::2], *first_batch[:1] * 3_500, *hot_key_lookups]
    add_table_file(inbox, "members", member_rows)
    with settings(spark, {TASK_BYTES_SETTING: "100000"}), recorded_stages(
        spark
    ) as stages:
        original_conf = spark.conf.getAll
        for batch in (first_batch, second_batch):
            add_table_file(inbox, "lookups", batch)
            result_df = streams.stream_lookup_hits(spark, inbox, store.root)
        assert spark.conf.getAll == original_conf
    assert_rows_equal(
        result_df,
        traffic.stream_lookup_hits(
            {"members": member_rows, "lookups": first_batch + second_batch}
        ),
    )
    assert max_shuffle_records_per_task(spark, stages) < 3_000


def test_applies_requests_exactly_once_across_restarts_and_compactions(
    spark, odd, inbox, store, crash
):
    members_df = create_df(spark, "members", odd.tables["members"])
    sorted_requests = sorted(odd.tables["requests"], key=lambda row: row["seq"])

    def run_stream():
        request_stream = stream_table(spark, inbox, "requests")
        query = membership.apply_request_stream(
            request_stream, members_df, store, compact_after=3
        )
        query.awaitTermination()

    for batch_id, (start, end) in enumerate(
        [(0, 100), (100, 101), (101, 300), (300, None)]
    ):
        add_table_file(inbox, "requests", sorted_requests[start:end][::-1])
        if batch_id in (1, 2):
            crash(run_stream, after_commit=batch_id == 2)
        run_stream()
        ingested_tables = {**odd.tables, "requests": sorted_requests[:end]}
        assert_rows_equal(
            read_members(store.latest()), expected.apply_requests(ingested_tables)
        )

    outcomes_df = store.latest().read(membership.OUTCOMES_TABLE)
    result_df = outcomes_df.select(
        "seq", "status", "error_id", "size_before", "size_after"
    )
    assert_rows_equal(result_df, expected.stream_request_outcomes(odd.tables))
    assert_rows_equal(
        result_df, run_sql(odd.folder, sql.render_job_sql("stream_request_outcomes"))
    )
    snapshot_dirs = {
        store.version(version).folders(SNAPSHOT_TABLE)[0] for version in range(1, 6)
    }
    assert (len(snapshot_dirs), len(store.latest().folders(PENDING_MARKS_TABLE))) == (
        2,
        1,
    )


def test_request_batch_order_takes_precedence_over_seq(spark, inbox, store):
    add_table_file(inbox, "members", [])
    for request_row in (make_request(9, REPLACE, "a\nb"), make_request(1, DELETE, "a")):
        add_table_file(inbox, "requests", [request_row])
        result_df = streams.stream_requests(spark, inbox, store.root)
    assert_rows_equal(result_df, [("prod", 1, "b")])


def test_out_of_order_calls_are_applied_by_id_and_quarantined_once(
    spark, odd, inbox, store
):
    calls = odd.tables["call_log"]
    for batch in (calls[2::3], calls[::3], calls[:50], calls[1::3]):
        add_table_file(inbox, "call_log", batch)
    members_df = create_df(spark, "members", odd.tables["members"])
    with settings(spark, {BATCH_BYTES_SETTING: 1}):
        call_stream = stream_table(spark, inbox, "call_log")
    membership.apply_call_stream(
        call_stream, members_df, store, compact_after=2
    ).awaitTermination()
    version = store.latest()
    assert (
        version.note["batch_id"],
        len(version.folders(membership.CALL_MARKS_TABLE)),
    ) == (3, 2)
    assert not version.folders(PENDING_MARKS_TABLE)
    assert_rows_equal(version.read(SNAPSHOT_TABLE), expected.stream_calls(odd.tables))
    rejected_ids = [
        (call["call_id"],)
        for call, r in model.parse_call_log(odd.tables)
        if not r or r.error_id
    ]
    assert_rows_equal(version.read("quarantine").select("seq"), rejected_ids)


def test_retracts_alert_when_late_requests_lower_error_rate(spark, inbox, store):
    add_table_file(
        inbox,
        "requests",
        [make_request(seq, "no-such-action", "a") for seq in range(5)],
    )
    assert streams.stream_error_alerts(spark, inbox, store.root).count() == 2
    add_table_file(
        inbox, "requests", [make_request(seq, ADD, "a") for seq in range(5, 20)]
    )
    assert streams.stream_error_alerts(spark, inbox, store.root).count() == 0


def test_late_request_merges_sessions_across_midnight(spark, inbox, store):
    midnight = BASE_TIME + timedelta(hours=12)
    gap = timedelta(minutes=30)
    add_table_file(
        inbox,
        "requests",
        [
            make_request(1, ADD, "a", ts=midnight - gap),
            make_request(2, ADD, "b", ts=midnight + gap),
        ],
    )
    assert streams.stream_edit_sessions(spark, inbox, store.root).count() == 2
    add_table_file(inbox, "requests", [make_request(3, DELETE, "a", ts=midnight)])
    merged_session = ("prod", 1, midnight - gap, midnight + gap, 2, 1, 0, 3)
    assert_rows_equal(
        streams.stream_edit_sessions(spark, inbox, store.root), [merged_session]
    )


def test_running_stream_drops_requests_beyond_max_lateness(spark, inbox, store):
    add_table_file(inbox, "requests", [make_request(1, ADD, "a", ts=BASE_TIME)])
    request_stream = stream_table(spark, inbox, "requests")
    query = metrics.count_requests(
        request_stream, store, every="100 milliseconds", max_lateness="1 hour"
    )
    try:
        query.processAllAvailable()
        late_requests = [
            make_request(seq, ADD, "a", ts=BASE_TIME - timedelta(minutes=seq))
            for seq in (30, 90)
        ]
        add_table_file(inbox, "requests", late_requests)
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = (
        metrics.MINUTE_COUNTERS.read(store)
        .filter("counter = 'requests'")
        .drop("counter")
    )
    assert_rows_equal(
        counts_df, [(BASE_TIME, 1), (BASE_TIME - timedelta(minutes=30), 1)]
    )
