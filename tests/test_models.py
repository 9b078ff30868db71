"""Tests for the model-based jobs: value suggestions, anomaly detection and the call cost model."""

import math
import random
from collections import Counter
from itertools import islice

import pytest

from setwarden.jobs.similarity import suggest_bucket_values
from setwarden.model import ADD, DELETE
from setwarden.operators import anomalies, intake, suggestions, traffic
from setwarden.operators.replay import RequestLog
from setwarden.sources.store import Store
from tests.brute_force.members import get_non_blank_buckets
from tests.brute_force.service import accepted, group_by_key
from tests.helpers import (
    assert_rows_equal,
    create_df,
    make_member_rows,
    recorded_stages,
    make_request,
    collect_rows,
    settings,
    write_source,
)


def validate_suggestions_and_count_hits(rows, tables):
    """Validate the suggestions and return their hit count and that of a popularity baseline."""
    values_by_bucket = {
        key[1]: values
        for key, values in get_non_blank_buckets(tables).items()
        if key[0] == "prod"
    }
    value_counts = Counter(
        value for values in values_by_bucket.values() for value in values
    )
    popular_values = sorted(
        value_counts, key=lambda value: (-value_counts[value], value)
    )
    add_requests = [r for r in accepted(tables) if (r.action, r.env) == (ADD, "prod")]
    added_pairs = {(r.bucket_id, value) for r in add_requests for value in r.values}
    rows_by_bucket = group_by_key(sorted(rows), lambda row: row[0])
    baseline_hits = 0
    assert rows_by_bucket.keys() <= values_by_bucket.keys()
    for bucket_id, values in values_by_bucket.items():
        baseline = list(
            islice((value for value in popular_values if value not in values), 10)
        )
        baseline_hits += sum((bucket_id, value) in added_pairs for value in baseline)
        bucket_suggestions = rows_by_bucket[bucket_id]
        assert [suggestion[1] for suggestion in bucket_suggestions] == list(
            range(1, len(baseline) + 1)
        )
        assert len({suggestion[2] for suggestion in bucket_suggestions}) == len(
            bucket_suggestions
        )
        assert bucket_suggestions == sorted(
            bucket_suggestions, key=lambda suggestion: -suggestion[3]
        )
        for _, _, value, score, later_added in bucket_suggestions:
            assert (
                value in value_counts and value not in values and math.isfinite(score)
            )
            assert later_added == ((bucket_id, value) in added_pairs)
    return sum(row[4] for row in rows), baseline_hits


def test_suggestions_outperform_popularity_baseline_on_held_out_adds(
    spark, sample, tmp_path
):
    rows = collect_rows(suggest_bucket_values(spark, sample.folder, str(tmp_path)))
    hits, baseline_hits = validate_suggestions_and_count_hits(rows, sample.tables)
    assert hits >= 2 * baseline_hits > 0
    version = Store(spark, str(tmp_path)).latest()
    evaluation_df = version.read("evaluation").select("method", "hit_count")
    assert_rows_equal(
        evaluation_df, [("companions", hits), ("most_held", baseline_hits)]
    )
    assert version.read("companions").filter("weight <= 0 OR weight > 1").isEmpty()


@pytest.mark.usefixtures("large_data_paths")
def test_suggestions_on_edge_case_tables(spark, odd):
    validate_suggestions_and_count_hits(
        collect_rows(suggest_bucket_values(spark, odd.folder)), odd.tables
    )


def test_suggests_only_missing_values_for_nearly_complete_bucket(spark, tmp_path):
    values_by_bucket = {1: range(90), 2: [*range(40), *range(41, 89)], 3: [5], 4: [""]}
    tables = {
        "members": make_member_rows(values_by_bucket),
        "requests": [make_request(1, ADD, "89", "2")],
    }
    rows = collect_rows(suggest_bucket_values(spark, write_source(tmp_path, tables)))
    assert validate_suggestions_and_count_hits(rows, tables) == (1, 1)
    assert Counter(row[0] for row in rows) == {2: 2, 3: 10}


def test_suggestions_avoid_shuffling_every_member_cluster_pair(spark, tmp_path):
    rng = random.Random(0)
    members = make_member_rows(
        {bucket_id: rng.sample(range(2_000), 300) for bucket_id in range(100)}
    )
    source_dir = write_source(tmp_path, {"members": members, "requests": []})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with recorded_stages(spark) as stages:
            assert suggest_bucket_values(spark, source_dir).count() == 1_000
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 8 * len(members)


@pytest.mark.parametrize("block_values", [3, 24, 2_048])
def test_suggestions_match_reference_model_for_any_block_size(spark, block_values):
    rng = random.Random(1)
    values_by_bucket = {
        bucket_id: rng.sample(range(60), rng.randint(1, 40)) for bucket_id in range(80)
    }
    values_by_bucket |= {
        bucket_id: [*range(13), bucket_id] for bucket_id in range(100, 300)
    } | {-1: ["alone"]}
    matrix = suggestions.BucketValueMatrix(
        create_df(spark, "members", make_member_rows(values_by_bucket)), block_values
    )
    clusters_df = suggestions.assign_minhash_clusters(matrix)
    rows_by_bucket = group_by_key(matrix.ranks.collect(), lambda row: row.bucket_id)
    ranks_by_bucket = {
        bucket_id: {row.rank for row in rows}
        for bucket_id, rows in rows_by_bucket.items()
    }
    expected_model = []
    weight_sums = {bucket_id: Counter() for bucket_id in ranks_by_bucket}
    for cluster_id, rows in group_by_key(
        clusters_df.collect(), lambda row: row.circle
    ).items():
        rank_counts = Counter(
            rank for row in rows for rank in ranks_by_bucket[row.bucket_id]
        )
        ranks = sorted(rank_counts, key=lambda rank: (-rank_counts[rank], rank))
        weights = {rank: rank_counts[rank] / (len(rows) + 10) for rank in ranks}
        expected_model += [
            (cluster_id, rank, weights[rank], position)
            for position, rank in enumerate(ranks)
        ]
        for row in rows:
            for rank in [
                rank for rank in ranks if rank not in ranks_by_bucket[row.bucket_id]
            ][:10]:
                weight_sums[row.bucket_id][rank] += weights[rank]
    expected_suggestions = []
    for bucket_id, candidate_weights in weight_sums.items():
        popular_ranks = sorted(
            set(range(1, matrix.value_count + 1)) - ranks_by_bucket[bucket_id]
        )[:10]
        scores = {
            rank: round(candidate_weights[rank], 9)
            + suggestions.POPULARITY_PRIOR / rank
            for rank in [*candidate_weights, *popular_ranks]
        }
        top_ranks = sorted(scores, key=lambda rank: (-scores[rank], rank))[:10]
        expected_suggestions += [
            (bucket_id, rank, scores[rank], position)
            for position, rank in enumerate(top_ranks, 1)
        ]
    model_df = suggestions.fit_cooccurrence_model(matrix, clusters_df)
    assert_rows_equal(model_df, expected_model)
    assert_rows_equal(
        suggestions.recommend_values(matrix, clusters_df, model_df.repartition(5), 10),
        expected_suggestions,
    )


def test_anomalies_are_scored_against_per_bucket_baseline(spark):
    rng = random.Random(0)
    # Synthetic hostnames and IP addresses from the range reserved for documentation.
    sites = [f"site-{i}.test" for i in range(600)]
    addresses = [f"192.0.2.{i}" for i in range(200)]

    def sample_payload(values, count):
        return "\n".join(rng.sample(values, count))

    normal_requests = [
        *(
            (
                rng.choice([ADD, DELETE]),
                sample_payload(sites, rng.randint(1, 4)),
                str(n % 8),
            )
            for n in range(480)
        ),
        *((ADD, sample_payload(sites, 150), "8") for _ in range(40)),
        *((ADD, sample_payload(addresses, 4), "9") for _ in range(40)),
    ]
    anomalous_requests = [
        make_request(1_001, DELETE, "\n".join(sites[:4]), "10"),
        make_request(1_002, ADD, sample_payload(sites, 150), "1"),
        make_request(1_003, ADD, sample_payload(addresses, 4), "2"),
    ]
    values_by_bucket = {
        **dict.fromkeys(range(9), sites[:200]),
        9: addresses,
        10: sites[:4],
    }
    requests_df = create_df(
        spark,
        "requests",
        [make_request(seq, *args) for seq, args in enumerate(normal_requests)]
        + anomalous_requests,
    )
    log = RequestLog(intake.check_requests(requests_df))
    ranked_df = anomalies.unusual_changes(
        create_df(spark, "members", make_member_rows(values_by_bucket)), log
    )
    rows = ranked_df.orderBy("place").collect()
    assert {row.seq: row.reason for row in rows} == {
        1_001: "mass_removal",
        1_002: "oversized_list",
        1_003: "foreign_values",
    }
    assert [row.place for row in sorted(rows, key=lambda row: -row.score)] == [1, 2, 3]


def test_cost_model_with_positive_zero_and_undefined_slopes(spark):
    points = [
        *(("rising", x, 20 + 4 * x) for x in (1, 2, 3, 6)),
        *(("flat", x, y) for x in (1, 2, 7) for y in (2, 4)),
        *(("one size", 5, y) for y in (1, 9)),
    ]
    calls_df = create_df(
        spark, "action STRING, token_count INT, elapsed_ms BIGINT", points
    )
    assert {
        row[0]: row[1:] for row in collect_rows(traffic.fit_cost_model(calls_df))
    } == {
        "rising": pytest.approx((4, 20, 4, 0, 29_995), abs=1e-6),
        "flat": pytest.approx((6, 3, 0, 1, None)),
        "one size": (2, None, None, None, None),
    }
