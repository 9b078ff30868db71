"""Reference implementation for running several jobs sequentially on the same membership."""

from tests.brute_force import members, requests


def _with_members(tables, held):
    rows = [dict(zip(("env", "bucket_id", "bucket_value"), member)) for member in held]
    return {**tables, "members": rows}


def get_tables_after_stream(tables):
    return _with_members(tables, requests.apply_requests(tables))


def get_tables_after_all_jobs(tables):
    spooled_tables = {
        **get_tables_after_stream(tables),
        "requests": requests.load_spooled_requests(tables),
    }
    membership = requests.apply_requests(spooled_tables)
    membership ^= {
        row[:3]
        for row in members.merge_staged_uploads(_with_members(tables, membership))
    }
    return _with_members(
        tables, members.promote_dev_buckets(_with_members(tables, membership))
    )


def chain_jobs_on_store(tables):
    return [tuple(row.values()) for row in get_tables_after_all_jobs(tables)["members"]]
