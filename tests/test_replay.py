"""Tests for request replay: a hand-computed scenario and properties that hold for any request log."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from setwarden.model import (
    ACTIONS,
    ADD,
    DELETE,
    FAILED_CHANGE_ERROR,
    INVALID_PARAMETERS_ERROR,
    REPLACE,
    UNKNOWN_ACTION_ERROR,
)
from setwarden.operators import compaction, counters, intake
from setwarden.operators.replay import RequestLog, compute_request_outcomes
from setwarden.plans.joins import union_by_name
from setwarden.sources.tables import read_table
from tests.brute_force import requests as expected
from tests.helpers import (
    assert_rows_equal,
    create_df,
    make_member_rows,
    make_request,
    collect_rows,
)

# Each request with its expected outcome: (added, total) for an add, (old, new, deleted) for a
# delete, (old, new) for a replace, or the error ID.
SCENARIO = [
    (make_request(1, ADD, "B\nc"), (1, 3)),
    (make_request(2, "BUCKET-ADD", "c"), (0, 3)),
    (make_request(3, DELETE, "a\nq"), (3, 2, 1)),
    (make_request(4, ADD, "b", isdev="1"), (1, 1)),
    (make_request(5, REPLACE, "x\ny\nw\nX", isdev="true"), (2, 3)),
    (make_request(6, REPLACE, "a\n%61"), (FAILED_CHANGE_ERROR,)),
    (make_request(7, ADD, "b\nx"), (1, 4)),
    (make_request(8, DELETE, "z", "2"), (1, 0, 1)),
    (make_request(9, DELETE, "z", "-9"), (0, 0, 0)),
    (make_request(10, ADD, "a", None), (INVALID_PARAMETERS_ERROR,)),
    (make_request(11, ADD, "a", " 1"), (INVALID_PARAMETERS_ERROR,)),
    (make_request(12, REPLACE, "\n"), (INVALID_PARAMETERS_ERROR,)),
    (make_request(13, "bucket-merge", "a", None), (UNKNOWN_ACTION_ERROR,)),
    (make_request(14, ADD, "ok\n100%"), (FAILED_CHANGE_ERROR,)),
    (make_request(15, REPLACE, ""), (4, 1)),
]


@pytest.fixture(scope="module")
def scenario(spark):
    requests_df = create_df(
        spark, "requests", [request for request, _ in reversed(SCENARIO)]
    )
    members_df = create_df(spark, "members", make_member_rows({1: "ab", 2: "z"}))
    return members_df, RequestLog(intake.check_requests(requests_df))


@pytest.fixture(scope="module")
def awkward(spark, odd):
    requests_df = read_table(spark, odd.folder, "requests")
    return read_table(spark, odd.folder, "members"), RequestLog(
        intake.check_requests(requests_df)
    )


def test_scenario_outcomes(scenario):
    count_columns = [
        "added_count",
        "total_count",
        "old_values_count",
        "new_values_count",
        "deleted_count",
    ]
    outcomes = collect_rows(
        compute_request_outcomes(*scenario)
        .orderBy("seq")
        .select(*count_columns, "error_id")
    )
    actual = [
        tuple(value for value in outcome if value is not None) for outcome in outcomes
    ]
    assert actual == [expected_outcome for _, expected_outcome in SCENARIO]


def test_scenario_final_state(scenario):
    members_df, log = scenario
    assert_rows_equal(
        compaction.apply_requests(members_df, log.accepted),
        [("prod", 1, ""), ("dev", 1, "b")],
    )


def test_scenario_counters(scenario):
    assert dict(collect_rows(counters.count_requests(scenario[1].requests))) == {
        "requests": 14,
        "errors": 6,
        "add_success": 4,
        "add_failure": 1,
        "delete_success": 3,
        "delete_failure": 0,
        "replace_success": 2,
        "replace_failure": 1,
    }


def test_apply_requests_is_idempotent(awkward, odd):
    members_df, log = awkward
    applied_df = compaction.apply_requests(members_df, log.accepted)
    assert_rows_equal(
        compaction.apply_requests(applied_df, log.accepted),
        expected.apply_requests(odd.tables),
    )


def test_change_marks_from_overlapping_batches_merge_in_any_order(awkward, odd):
    members_df, log = awkward
    batches = [
        log.listings.filter(f"pmod(seq, 3) != {excluded_remainder}")
        for excluded_remainder in (2, 0)
    ]
    marks_df = union_by_name(*map(compaction.value_marks, batches))
    assert_rows_equal(
        compaction.apply_change_marks(members_df, marks_df),
        expected.apply_requests(odd.tables),
    )


def test_net_operations_match_full_log_on_different_initial_members(
    spark, awkward, odd
):
    other_members = make_member_rows({7: ["a", "b", "other"], 1: ["", "c"]})
    marks_df = compaction.operations_to_marks(
        compaction.compute_net_operations(awkward[1].accepted), seq=1
    )
    result_df = compaction.apply_change_marks(
        create_df(spark, "members", other_members), marks_df
    )
    assert_rows_equal(
        result_df, expected.apply_requests({**odd.tables, "members": other_members})
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    stored=st.dictionaries(
        st.integers(0, 3), st.sets(st.sampled_from(["", "a", "b", "A"]))
    ),
    sent=st.lists(
        st.tuples(
            st.sampled_from(ACTIONS),
            st.text("aAb+ \n\n\r", max_size=6),
            st.sampled_from("0123"),
        ),
        min_size=25,
    ),
)
def test_outcomes_match_sequential_replay_for_any_log(spark, stored, sent):
    tables = {
        "members": make_member_rows(stored),
        "requests": [make_request(seq, *args) for seq, args in enumerate(sent)],
    }
    log = RequestLog(
        intake.check_requests(create_df(spark, "requests", tables["requests"]))
    )
    outcomes_df = compute_request_outcomes(
        create_df(spark, "members", tables["members"]), log
    )
    assert_rows_equal(
        outcomes_df.drop("error_msg", "size_before", "size_after"),
        expected.request_outcomes(tables),
    )
