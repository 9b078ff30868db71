"""Derive task and shuffle partition counts from the measured size of the data."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_BYTES_SETTING = "spark.setwarden.taskBytes"
DEFAULT_TASK_BYTES = 32 * 1024**2

_MIN_TASK_BYTES = 1024**2
_BYTES_PER_FIELD = 16
# Approximate ratio of in-memory size to shuffle file size.
_COMPRESSION_RATIO = 4


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Estimate how many tasks keep per-task input bounded for `n_bytes` of in-memory data.

    Adaptive query execution uses compressed sizes and can only coalesce the partitions of a sort or
    an aggregation, so on its own it lets those tasks grow with the input.
    """
    min_tasks = min(spark.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES)
    return max(1, min_tasks, math.ceil(n_bytes / _get_task_bytes(spark)))


def with_sized_shuffles(rows: DataFrame, *inputs: DataFrame) -> DataFrame:
    """Return `rows` with its shuffle partition count scaled to the size of `inputs`.

    Unlike `repartition`, this lets a hot key be partially aggregated before the shuffle. It relies
    on session config, so for large inputs `rows` is moved to a copy of its session, where all
    downstream operations also run. Measuring `inputs` costs one extra read.
    """
    spark = rows.sparkSession
    n_bytes = (
        reduce(DataFrame.union, map(_estimate_row_sizes, inputs))
        .agg(F.sum("size"))
        .first()[0]
        or 0
    )
    if n_bytes <= _get_task_bytes(spark):
        return rows
    settings = {
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": str(estimate_task_count(spark, n_bytes)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            math.ceil(_get_task_bytes(spark) / _COMPRESSION_RATIO)
        ),
    }
    session = spark.newSession()
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    # A union runs in the session of its left side.
    return session.createDataFrame([], rows.schema).limit(0).union(rows)


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def _estimate_row_sizes(rows: DataFrame) -> DataFrame:
    """Estimate each row's in-memory size in bytes, assuming numeric, time and string columns."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    string_bytes = (
        F.coalesce(F.octet_length(name), F.lit(0)) for name in string_columns
    )
    fixed_bytes = F.lit(_BYTES_PER_FIELD * len(rows.columns)).cast("long")
    return rows.select(sum(string_bytes, fixed_bytes).alias("size"))
