"""Test that replaying sync requests reconciles a drifted replica with the members table."""

import pytest

from setwarden.jobs.inventory import copy_sync_requests
from setwarden.model import ADD
from setwarden.operators.comparison import sync_requests
from tests.brute_force import members as expected
from tests.brute_force import service as model
from tests.helpers import assert_rows_equal, create_df, make_member_rows


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_replaying_sync_requests_reconciles_replica_with_members(
    spark, request, source
):
    dataset = request.getfixturevalue(source)
    columns = ("env", "bucket_id", "bucket_value")
    replica = model.buckets(
        dict(zip(columns, row)) for row in expected.restore_from_copy(dataset.tables)
    )
    for row in copy_sync_requests(spark, dataset.folder).collect():
        params = {"bucket_id": str(row.bucket_id), "isdev": str(int(row.env == "dev"))}
        sync_request = model.Request(0, None, row.action, params, row.payload)
        assert sync_request.error_id is None
        assert (
            len(model.split_payload_lines(row.payload))
            == len(sync_request.values)
            == row.value_count
        )
        assert (sync_request.echo[0], sync_request.echo[-1]) == (
            row.first_value,
            row.last_value,
        )
        model.replay(replica, [sync_request])
    assert_rows_equal(
        model.flatten(replica), map(model.triple, dataset.tables["members"])
    )


@pytest.mark.usefixtures("large_data_paths")
def test_splits_large_bucket_into_sorted_requests_of_1000_values(spark):
    values = sorted(["", "\uffee", "🎲", *(f"Site {i}" for i in range(2_400))])
    members_df = create_df(spark, "members", make_member_rows({1: values[::-1]}))
    chunks = [values[start : start + 1_000] for start in range(0, len(values), 1_000)]
    assert_rows_equal(
        sync_requests(members_df, members_df.limit(0)).drop("payload"),
        [
            ("prod", 1, ADD, chunk_number, len(chunk), chunk[0], chunk[-1])
            for chunk_number, chunk in enumerate(chunks, 1)
        ],
    )
