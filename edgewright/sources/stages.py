"""Typed stages and versioned outputs: results saved as Parquet or text so a later step or a
restart can resume, without ever deleting earlier output.

Every write goes to a new folder named by a sortable timestamp plus a random suffix, under the
stage's (or output's) folder. An attempt counts as complete only when Spark's commit marker
``_SUCCESS`` is in it; readers take the newest complete attempt. An interrupted write leaves an
attempt without the marker, which is ignored from then on, so partial output is discarded
without removing anything. Reading a stage applies the declared schema, so ids stay BIGINT and
counts INT.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"
ATTEMPT_PREFIX = "attempt-"
RUN_PREFIX = "run-"


def new_version(prefix: str = ATTEMPT_PREFIX) -> str:
    """A folder name that sorts after every earlier one: UTC time to the nanosecond, then a
    random suffix."""
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9))
    return f"{prefix}{stamp}.{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def _jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as a Hadoop path."""
    hadoop_path = _jvm_path(spark, path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def complete_versions(spark: SparkSession, path: str, prefix: str = ATTEMPT_PREFIX) -> list[str]:
    """Full paths of the complete versions below ``path``, oldest first."""
    fs, folder = filesystem(spark, path)
    if not fs.exists(folder):
        return []
    found = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(),
                                                                       SUCCESS_MARKER)
            if fs.exists(marker):
                found.append(name)
    return [f"{path.rstrip('/')}/{name}" for name in sorted(found)]


def latest_version(spark: SparkSession, path: str, prefix: str = ATTEMPT_PREFIX) -> str | None:
    versions = complete_versions(spark, path, prefix)
    return versions[-1] if versions else None


def save_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a stage as a new attempt below ``path``; returns the attempt's folder."""
    folder = f"{path.rstrip('/')}/{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def load_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the newest complete attempt of a stage."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete attempt of the stage at {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def stage_complete(spark: SparkSession, path: str) -> bool:
    """True when some attempt of the stage was committed."""
    return latest_version(spark, path) is not None


def ensure_stage(spark: SparkSession, path: str, build, schema: T.StructType | None = None,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Reuse a complete stage, or compute it with ``build()`` and save it; then read it back.

    Reading back cuts the lineage: later steps start from the saved files, so a lost executor
    costs a re-read of the stage, not a recomputation from the sources.
    """
    if not stage_complete(spark, path):
        save_stage(build(), path, partition_by)
    return load_stage(spark, path, schema)


def new_run(out_dir: str) -> str:
    """Folder for the files of one new run of a job below ``out_dir``."""
    return f"{out_dir.rstrip('/')}/{new_version(RUN_PREFIX)}"


def publish(spark: SparkSession, run_dir: str) -> None:
    """Mark a run's files as complete by committing an empty marker write into the run folder."""
    spark.range(0, numPartitions=1).write.mode("errorifexists").parquet(f"{run_dir}/_published")


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """The newest published run folder below ``out_dir``, or None."""
    fs, folder = filesystem(spark, out_dir)
    if not fs.exists(folder):
        return None
    runs = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(RUN_PREFIX):
            marker = f"{out_dir.rstrip('/')}/{name}/_published/{SUCCESS_MARKER}"
            if exists(spark, marker):
                runs.append(name)
    return f"{out_dir.rstrip('/')}/{max(runs)}" if runs else None
