"""Test helpers for converting small tables between Python, Parquet and Spark and comparing results."""

from collections import Counter
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from setwarden.plans.joins import BROADCAST_KEYS_SETTING
from setwarden.plans.scans import SLICE_ROWS_SETTING
from setwarden.sources.tables import SCHEMAS, get_table_path
from tests.awkward import BASE_TIME

# Force small inputs through the large-data code paths: hot keys are sliced and size-based
# broadcast joins are disabled. The time zone does not align with UTC day or hour boundaries.
LARGE_DATA_SETTINGS = {
    SLICE_ROWS_SETTING: "8",
    BROADCAST_KEYS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def add_table_file(source_dir, table_name, rows):
    """Append rows to a table in a source directory as a new Parquet file."""
    table_dir = Path(get_table_path(str(source_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores dot-prefixed files, so write and then rename to keep streams from reading a partial file.
    pq.write_table(to_arrow_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_source(source_dir, tables):
    for name, rows in tables.items():
        add_table_file(source_dir, name, rows)
    return str(source_dir)


def read_source(source_dir):
    return {
        name: pq.read_table(get_table_path(source_dir, name)).to_pylist()
        for name in SCHEMAS
    }


def collect_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples with timezone-aware timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return list(result)


def run_sql(source_dir, statement):
    """Run DuckDB SQL against the tables in a source directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.register(name, pq.read_table(get_table_path(source_dir, name)))
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the status data of each stage run in the block."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def list_stages():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stage_list = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return jvm.scala.jdk.javaapi.CollectionConverters.asJava(stage_list)

    last_stage_id = next((stage.stageId() for stage in list_stages()), -1)
    new_stages = []
    yield new_stages
    new_stages.extend(
        takewhile(lambda stage: stage.stageId() > last_stage_id, list_stages())
    )


def max_shuffle_records_per_task(spark, stages):
    """Return the maximum number of shuffle records read by any one task in the recorded stages."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    summaries = (
        status_store.taskSummary(stage.stageId(), stage.attemptId(), quantiles).get()
        for stage in stages
        if stage.shuffleReadRecords()
    )
    return max(
        summary.shuffleReadMetrics().readRecords().apply(0) for summary in summaries
    )


def make_request(seq, action, payload, bucket_id="1", ts=BASE_TIME, **params):
    """Build a row for the requests table."""
    params = params if bucket_id is None else {"bucket_id": bucket_id, **params}
    return {
        "seq": seq,
        "ts": ts,
        "action": action,
        "params": params,
        "payload": payload,
    }


def make_member_rows(values_by_bucket, env="prod"):
    """Build rows for the members table from a mapping of bucket id to values."""
    return [
        {"env": env, "bucket_id": bucket_id, "bucket_value": str(value)}
        for bucket_id, values in values_by_bucket.items()
        for value in values
    ]


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_round_if_float, collect_rows(rows))) for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus rows, such as {str(extra[:3]):.900}\n"
            f"{len(missing)} missing rows, such as {str(missing[:3]):.900}"
        )


def _round_if_float(value):
    if isinstance(value, list | tuple):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value
