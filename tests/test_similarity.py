"""Test similarity search on data distributions that make naive algorithms quadratic."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from setwarden.jobs.similarity import approx_similar_buckets
from setwarden.operators import similarity
from setwarden.operators.contents import COPIES_PER_BLOCK
from setwarden.operators.families import cluster_similar_buckets
from setwarden.operators.near_duplicates import find_near_duplicate_buckets
from tests.brute_force import members as expected
from tests.helpers import assert_rows_equal, create_df, make_member_rows, collect_rows


def make_buckets_df(spark, num_buckets, values_expr):
    """Build member rows with one bucket per `id`, exploding the SQL array `values_expr`."""
    columns = (
        "'prod' AS env",
        "id AS bucket_id",
        f"explode({values_expr}) AS bucket_value",
    )
    return spark.range(num_buckets).selectExpr(*columns)


@pytest.fixture(scope="module")
def overlapping():
    rng = random.Random(1)
    bucket_values = {
        n: rng.sample(range(n // 12 * 6, n // 12 * 6 + 12), rng.randint(1, 8))
        for n in range(150)
    }
    return {"members": make_member_rows(bucket_values)}


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(2, 3), Fraction(1)])
def test_finds_all_similar_pairs_at_each_threshold(spark, overlapping, threshold):
    result_df = similarity.find_similar_buckets(
        create_df(spark, "members", overlapping["members"]), threshold
    )
    assert_rows_equal(result_df, expected.similar_buckets(overlapping, threshold))


def test_hot_key_optimization_preserves_clusters(spark, overlapping):
    result_df = cluster_similar_buckets(
        create_df(spark, "members", overlapping["members"]), crowd=1
    )
    assert_rows_equal(result_df, expected.bucket_families(overlapping))


def test_clusters_many_near_duplicates_without_all_pairs_comparison(spark):
    members_df = make_buckets_df(spark, 30_000, "array('a', 'b', 'c', 'd', string(id))")
    by_cluster = cluster_similar_buckets(members_df).groupBy(
        "family_id", "family_size", "family_value_count"
    )
    assert_rows_equal(by_cluster.count(), [(0, 30_000, 30_004, 30_000)])


def test_value_shared_by_all_buckets_produces_no_candidates(spark):
    members_df = make_buckets_df(spark, 50_000, "array('everywhere', string(id))")
    assert similarity.find_similar_buckets(members_df).count() == 0


def test_counts_duplicate_buckets_as_supersets_without_enumerating_pairs(spark):
    members_df = make_buckets_df(
        spark, 40_000, "slice(array('a', 'b'), 1, int(id % 2) + 1)"
    )
    grouped = similarity.find_contained_buckets(members_df).groupBy(
        "superset_count", "parent_bucket_id"
    )
    assert_rows_equal(grouped.count(), [(20_000, 1, 20_000)])


def test_pairs_duplicate_buckets_across_multiple_blocks(spark):
    num_copies = 2 * COPIES_PER_BLOCK + 9
    members_df = create_df(
        spark,
        "members",
        make_member_rows({**dict.fromkeys(range(num_copies), "ab"), -1: "abc"}),
    )
    grouped_pairs = similarity.find_similar_buckets(members_df).groupBy("union_count")
    counts_df = grouped_pairs.agg(
        F.count("*"), F.count_distinct("bucket_a", "bucket_b")
    )
    assert_rows_equal(
        counts_df,
        [
            (2, math.comb(num_copies, 2), math.comb(num_copies, 2)),
            (3, num_copies, num_copies),
        ],
    )


def test_similarity_search_ignores_duplicate_member_rows(spark, overlapping):
    members_df = create_df(
        spark, "members", overlapping["members"] + overlapping["members"][::7]
    )
    assert_rows_equal(
        similarity.find_similar_buckets(members_df),
        expected.similar_buckets(overlapping),
    )


def test_near_duplicate_search_ignores_duplicate_member_rows(spark):
    members_df = create_df(
        spark,
        "members",
        make_member_rows({1: "ab", 2: "aab", 3: "vwxyz", 4: "vvwwxyz"}),
    )
    assert_rows_equal(
        find_near_duplicate_buckets(members_df),
        [("prod", 1, 2, 1.0), ("prod", 3, 4, 1.0)],
    )


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_approximate_search_has_high_recall_and_no_false_positives(
    spark, request, source
):
    dataset = request.getfixturevalue(source)
    expected_scores = {
        row[:3]: row[-1]
        for row in expected.similar_buckets(dataset.tables, Fraction(4, 5))
    }
    rows = collect_rows(approx_similar_buckets(spark, dataset.folder))
    actual_scores = {row[:3]: row[-1] for row in rows}
    assert len(actual_scores) == len(rows)
    assert actual_scores.items() <= expected_scores.items()
    missed_scores = [
        expected_scores[pair] for pair in expected_scores.keys() - actual_scores.keys()
    ]
    assert len(missed_scores) <= math.ceil(0.02 * len(expected_scores))
    assert 1.0 not in missed_scores


def test_computes_exact_similarity_for_large_buckets(spark):
    sizes = [1_900, 2_200, 4_000, 4_090, 30_000, 36_000, 60_000]
    values_expr = f"CAST(sequence(1, array{tuple(sizes)}[id]) AS ARRAY<STRING>)"
    result_df = find_near_duplicate_buckets(
        make_buckets_df(spark, len(sizes), values_expr)
    )
    assert_rows_equal(
        result_df, [("prod", i, i + 1, sizes[i] / sizes[i + 1]) for i in (0, 2, 4)]
    )


def test_applies_same_threshold_to_small_and_large_buckets(spark):
    sizes = [780, 1_000, 7_800, 10_000, 900, 1_000, 9_000, 10_000]
    values_expr = f"transform(sequence(1, array{tuple(sizes)}[id]), n -> concat(id DIV 2, ':', n))"
    result_df = find_near_duplicate_buckets(
        make_buckets_df(spark, len(sizes), values_expr)
    )
    assert_rows_equal(result_df, [("prod", 4, 5, 0.9), ("prod", 6, 7, 0.9)])


def test_finds_all_pairs_in_skewed_lsh_band(spark):
    colliding_buckets = {n: [*range(40), f"own {n // 2}"] for n in range(40)}
    member_rows = make_member_rows(
        {**colliding_buckets, 50: range(50, 70), 51: range(50, 71)}
    )
    expected_pairs = expected.similar_buckets({"members": member_rows}, Fraction(4, 5))
    result_df = find_near_duplicate_buckets(create_df(spark, "members", member_rows))
    assert_rows_equal(result_df, [(*row[:3], row[-1]) for row in expected_pairs])


def test_multi_value_join_keys_find_all_pairs(spark):
    rng = random.Random(2)
    bucket_values = {n: rng.sample(range(60), rng.randint(1, 14)) for n in range(400)}
    bucket_values |= {
        400 + n: rng.sample(range(60), rng.randint(25, 50)) for n in range(30)
    }
    members_df = create_df(spark, "members", make_member_rows(bucket_values))
    search = similarity.PrefixSearch(
        similarity.SharedValueIndex(members_df),
        similarity.DEFAULT_SIMILARITY_THRESHOLD,
        crowd=2,
    )
    assert search.keys.filter("reach = rest + 2").count() > 0
    tables = {"members": make_member_rows(bucket_values)}
    assert_rows_equal(
        similarity.find_similar_buckets(members_df, crowd=2),
        expected.similar_buckets(tables),
    )
    assert_rows_equal(
        cluster_similar_buckets(members_df, crowd=2), expected.bucket_families(tables)
    )


@pytest.mark.parametrize("count", [2_500, 10_000])
def test_high_frequency_values_produce_few_false_candidates(spark, count):
    rng = random.Random(3)
    superset_ids = range(0, count, 100)
    bucket_values = {n: rng.sample(range(300), 20) for n in range(count)}
    bucket_values |= {n + 1: bucket_values[n][:15] for n in superset_ids}
    index = similarity.SharedValueIndex(
        create_df(spark, "members", make_member_rows(bucket_values))
    )
    search = similarity.PrefixSearch(index, similarity.DEFAULT_SIMILARITY_THRESHOLD)
    joined_df = similarity.join_pair_sides(*search.sides(search.keys))
    for candidates_df in (
        search.candidates(joined_df),
        similarity.find_superset_candidates(index),
    ):
        pairs = set(collect_rows(candidates_df.select("small_id", "large_id")))
        assert pairs >= {(n + 1, n) for n in superset_ids}
        assert len(pairs) <= 1.1 * len(superset_ids)
