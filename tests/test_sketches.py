"""Test the error bounds of the approximate jobs against exact results."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from setwarden.jobs import lookups, operations
from setwarden.operators import sketches, traffic
from setwarden.sources.store import Store
from tests.brute_force.service import accepted, group_by_key, deduplicate_by_key, triple
from tests.brute_force.traffic import minute
from tests.helpers import assert_rows_equal, collect_rows


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_estimates_daily_cumulative_and_date_range_distinct_counts(
    spark, data, tmp_path
):
    value_rows = [
        (r.env, r.ts.date(), value) for r in accepted(data.tables) for value in r.values
    ]

    def expect_distinct_count(env, day_filter):
        values = {
            value
            for row_env, day, value in value_rows
            if row_env == env and day_filter(day)
        }
        return pytest.approx(len(values), rel=0.05, abs=2)

    rows = collect_rows(
        operations.approx_distinct_values(spark, data.folder, str(tmp_path))
    )
    assert {row[:2]: row[2] for row in rows} == Counter(row[:2] for row in value_rows)
    for env, day, _, daily_estimate, cumulative_estimate in rows:
        assert daily_estimate == expect_distinct_count(env, day.__eq__)
        assert cumulative_estimate == expect_distinct_count(env, day.__ge__)
    sketches_df = Store(spark, str(tmp_path)).latest().read("value_sketches")
    for env, estimate in collect_rows(
        sketches.estimate_distinct_overall(sketches_df.filter("day(day) IN (5, 7)"))
    ):
        assert estimate == expect_distinct_count(env, lambda day: day.day in (5, 7))


def assert_heavy_hitters(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {value for value, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for value, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[value] >= 0.001 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_hot_lookups_are_within_error_bounds(spark, data):
    lookup_values = [
        row["bucket_value"]
        for row in deduplicate_by_key(data.tables["lookups"], "lookup_id")
    ]
    exact_counts = Counter(value for value in lookup_values if value is not None)
    assert_heavy_hitters(
        collect_rows(lookups.approx_hot_lookups(spark, data.folder)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    lookups_df = spark.range(300_000).selectExpr(
        "id AS lookup_id",
        "string(IF(id % 3 = 0, -floor(sqrt(id / 6)), id)) AS bucket_value",
    )
    exact_counts = dict(collect_rows(lookups_df.groupBy("bucket_value").count()))
    assert_heavy_hitters(
        collect_rows(sketches.find_heavy_hitters(lookups_df)), exact_counts
    )


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, data, tmp_path):
    members = set(map(triple, data.tables["members"]))
    rows = collect_rows(lookups.approx_member_filter(spark, data.folder, str(tmp_path)))
    lookup_rows = [
        (row["lookup_id"], *triple(row))
        for row in deduplicate_by_key(data.tables["lookups"], "lookup_id")
    ]
    assert_rows_equal(
        [row[:4] for row in rows], [row for row in lookup_rows if None not in row]
    )
    positives, negatives = (
        {row[1:4] for row in rows if row[4] is maybe_member}
        for maybe_member in (True, False)
    )
    assert negatives.isdisjoint(members | positives)
    assert len(positives - members) <= 0.01 * len(negatives) + 5
    stored_bytes = sum(
        file.stat().st_size for file in Path(tmp_path).rglob("*") if file.is_file()
    )
    assert stored_bytes <= 4 * len(members) + 64_000


def test_bloom_filter_false_positive_rate(spark):
    lookups_df = spark.range(150_000).selectExpr(
        "id AS lookup_id",
        "'prod' AS env",
        "id % 3 AS bucket_id",
        "string(id DIV 3) AS bucket_value",
    )
    probed_df = sketches.probe_bloom_filter(
        lookups_df, sketches.build_bloom_filter(lookups_df.filter("bucket_id = 0"))
    )
    positive_rates = dict(
        collect_rows(
            probed_df.groupBy("bucket_id").agg(F.expr("avg(int(maybe_member))"))
        )
    )
    assert positive_rates[0] == 1
    assert max(positive_rates[1], positive_rates[2]) < 0.003


def test_latency_p90_is_observed_value_within_rank_error(spark, data):
    calls = deduplicate_by_key(data.tables["call_log"], "call_id")
    timed_calls = [
        call for call in calls if call["ts"] and call["elapsed_ms"] is not None
    ]
    calls_by_minute = group_by_key(timed_calls, lambda call: minute(call["ts"]))
    rows = collect_rows(operations.approx_latency_p90(spark, data.folder))
    assert sorted(row[0] for row in rows) == sorted(calls_by_minute)
    for minute_start, count, p90, max_latency in rows:
        latencies = sorted(call["elapsed_ms"] for call in calls_by_minute[minute_start])
        assert (count, max_latency) == (len(latencies), latencies[-1])
        assert (
            p90
            in latencies[max(0, math.floor(0.89 * count) - 1) : math.ceil(0.91 * count)]
        )


def test_latency_p90_is_accurate_for_high_volume_minute(spark):
    calls_df = spark.range(200_000).selectExpr(
        "id AS call_id",
        "timestamp_seconds(id % 60) AS ts",
        "id * 7919 % 200000 AS elapsed_ms",
    )
    assert traffic.compute_latency_p90(calls_df).first().p90_ms == pytest.approx(
        180_000, abs=200
    )
