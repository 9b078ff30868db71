"""Reliable checkpoints and scratch directories in the cluster's shared storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Hadoop FileSystem and Path of each table created by `write_scratch_table` in this run.
_scratch_dirs: WeakKeyDictionary[DataFrame, tuple[Any, Any]] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access and that survives executor loss.

    It may be left unset only in local mode, which falls back to a new temporary directory that is
    removed on exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="setwarden-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if current_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` in shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint `df` and collect counts, sums or maxima in the same pass (0 for empty input)."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed = checkpoint(df.observe(observation, *metric_columns))
    return checkpointed, {name: value or 0 for name, value in observation.get.items()}


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(df, row_count=F.count("*"))
    return checkpointed, metrics["row_count"]


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Write `df` to a new shared directory, deleted on application exit, and read it back.

    A checkpoint inherits the size estimate of its plan. Each join multiplies these estimates, until
    planning stalls on numbers with millions of digits. A Parquet table reports its actual size, and
    is also compressed and columnar.
    """
    spark = df.sparkSession
    scratch_dir = new_shared_path(spark, "scratch")
    df.write.parquet(scratch_dir)
    table = spark.read.schema(df.schema).parquet(scratch_dir)
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.deleteOnExit(path)
    _scratch_dirs[table] = fs, path
    return table


def drop_scratch_table(table: DataFrame) -> None:
    """Delete a `write_scratch_table` result early. Materialise everything derived from it first."""
    fs, path = _scratch_dirs.pop(table)
    fs.delete(path, True)
