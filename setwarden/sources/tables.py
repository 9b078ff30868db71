"""Input table schemas and readers. Schemas are always explicit, never inferred."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "members": "env STRING, bucket_id BIGINT, bucket_value STRING",
    "member_copy": "env STRING, bucket_id BIGINT, bucket_value STRING",
    "bucket_picks": "env STRING, bucket_id BIGINT",
    "requests": (
        "seq BIGINT, ts TIMESTAMP, action STRING, params MAP<STRING, STRING>, payload STRING"
    ),
    "call_log": (
        "call_id BIGINT, ts TIMESTAMP, caller STRING, http_method STRING, uri STRING, "
        "body STRING, elapsed_ms BIGINT"
    ),
    "request_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "staged_values": (
        "upload_id BIGINT, action STRING, env STRING, bucket_id BIGINT, bucket_value STRING"
    ),
    "lookups": "lookup_id BIGINT, ts TIMESTAMP, env STRING, bucket_id BIGINT, bucket_value STRING",
    "response_log": (
        "response_id BIGINT, ts TIMESTAMP, node STRING, env STRING, action STRING, body STRING"
    ),
    "counter_flushes": (
        "flush_id BIGINT, node STRING, window_start TIMESTAMP, counter STRING, n BIGINT"
    ),
}

BATCH_BYTES_SETTING = "spark.setwarden.maxBatchBytes"
DEFAULT_BATCH_BYTES = 256 * 1024**3


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_table_path(source_dir: str, name: str) -> str:
    """Return the path of a source table, which is a Parquet file or a directory of them."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_files(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at `path` with the schema of the table `name`."""
    return spark.read.load(path, format=file_format, schema=SCHEMAS[name])


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table from the source directory."""
    return read_files(spark, get_table_path(escape_glob(source_dir), name), name)


def stream_table(
    spark: SparkSession, source_dir: str, name: str, *, whole_backlog: bool = False
) -> DataFrame:
    """Read a table from the source directory as a file stream, oldest file first.

    By default, a backlog is split into micro-batches of bounded size. If ordering matters and the
    pending files may be out of order, set `whole_backlog` to process them in a single batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if not whole_backlog:
        batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # A file stream requires a directory or a glob. Use a glob so that a single file also matches.
    return reader.parquet(get_table_path(escape_glob(source_dir), "{" + name + "}"))
