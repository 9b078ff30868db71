"""Test every job that has an exact result against sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from setwarden.cli import discover_jobs
from setwarden.jobs import sql
from tests import helpers
from tests.brute_force import chain, members, requests, traffic

JOBS = discover_jobs()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (chain, members, requests, traffic)
    for name in JOBS
    if hasattr(module, name)
}
SQL_JOB_NAMES = sorted(
    path.name.removesuffix(".sql")
    for path in files(sql).iterdir()
    if path.name.endswith(".sql")
)

JOB_ARGUMENTS = dict.fromkeys(
    ["restore_members_as_of", "rollback_changes"], {"instant": "2025-03-06T12:00:00Z"}
)

# These jobs have more than one valid result, so separate tests check their guarantees instead.
APPROXIMATE_JOBS = {name for name in JOBS if name.startswith("approx_")} | {
    "copy_sync_requests",
    "suggest_bucket_values",
    "unusual_changes",
}


@pytest.fixture(scope="module")
def results(request, spark, sample, odd, empty):
    """Submit the jobs needed by the selected tests concurrently to keep all cores busy."""
    large_data_session = spark.newSession()
    for setting, value in helpers.LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(setting, value)
    inputs_by_test = {
        test_awkward_tables_on_the_large_data_paths: (large_data_session, odd),
        test_sample_tables: (spark, sample),
        test_empty_tables: (spark, empty),
    }

    def run_job(name, session, dataset):
        return JOBS[name](
            session, dataset.folder, **JOB_ARGUMENTS.get(name, {})
        ).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(
            run_job, item.callspec.params["name"], *inputs_by_test[item.function]
        )
        for item in request.session.items
        if getattr(item, "function", None) in inputs_by_test
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, results):
    return results[request.node.name].result()


def test_all_jobs_have_test_coverage():
    store_job_names = {"serve_calls", "read_bucket", "count_bucket", "lookup_in_store"}
    assert (
        set(JOBS) - set(REFERENCE_IMPLEMENTATIONS) - APPROXIMATE_JOBS == store_job_names
    )


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_sample_tables(name, result, sample):
    helpers.assert_rows_equal(result, REFERENCE_IMPLEMENTATIONS[name](sample.tables))
    if name in SQL_JOB_NAMES:
        sql_result = helpers.run_sql(sample.folder, sql.render_job_sql(name))
        assert result.column_names == sql_result.column_names
        helpers.assert_rows_equal(result, sql_result)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_awkward_tables_on_the_large_data_paths(name, result, odd):
    assert result.num_rows > 0
    helpers.assert_rows_equal(result, REFERENCE_IMPLEMENTATIONS[name](odd.tables))


@pytest.mark.parametrize(
    "name", [*REFERENCE_IMPLEMENTATIONS, *sorted(APPROXIMATE_JOBS)]
)
def test_empty_tables(name, result, empty):
    helpers.assert_rows_equal(
        result,
        (
            REFERENCE_IMPLEMENTATIONS[name](empty.tables)
            if name in REFERENCE_IMPLEMENTATIONS
            else []
        ),
    )


@pytest.mark.parametrize(
    "name", sorted(set(SQL_JOB_NAMES) & set(REFERENCE_IMPLEMENTATIONS))
)
def test_sql_matches_reference_on_edge_case_tables(name, odd):
    sql_result = helpers.run_sql(odd.folder, sql.render_job_sql(name))
    helpers.assert_rows_equal(sql_result, REFERENCE_IMPLEMENTATIONS[name](odd.tables))
