"""Raw extract lines ingested as they land in a folder, with the batch ingest's results.

Lines parse independently, so each micro-batch is validated on its own: typed rows and the
quarantine are appended per file, and a per-file tally of lines and blank lines is kept. Every
output of batch N goes to a new attempt folder of batch N, and readers use one attempt per
batch, so a batch replayed after a restart counts no line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgewright.functions import drop_trailing_cr
from edgewright.operators import raw as R
from edgewright.schemas import EXTRACT_LINES_SCHEMA
from edgewright.streaming import changelog


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of (line_no, file, line) rows arriving in a folder, as a stream."""
    reader = spark.readStream.schema(EXTRACT_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def ingest_batch(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Validate one batch of lines and write its typed rows, rejects and tally."""
    batch = batch.persist()
    try:
        tally = batch.groupBy("file").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(drop_trailing_cr("line") == "").alias("n_blank"))
        changelog.write_batch(tally, batch_id, f"{output_dir}/tally")
        annotated = R.annotated_files(batch).withColumn(
            "outcome", F.when(F.col("reason").isNull(), F.lit("rows")).otherwise(F.lit("rejects")))
        changelog.write_batch(annotated, batch_id, f"{output_dir}/typed")
    finally:
        batch.unpersist()


def start_ingest_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                        checkpoint_dir: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Ingest lines as they land; with ``available_now`` stop once all landed files are done."""
    writer = (line_stream(spark, landing_dir, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, output_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _typed(spark: SparkSession, output_dir: str) -> DataFrame:
    return changelog.read_changes(spark, f"{output_dir}/typed")


def streamed_rows(spark: SparkSession, output_dir: str, file: str) -> DataFrame:
    """Typed rows of one file ingested so far."""
    typed = _typed(spark, output_dir)
    return typed.filter((F.col("file") == file) & (F.col("outcome") == "rows")).select(
        "line_no", *R.LAYOUTS[file].names)


def streamed_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    """Quarantined lines of all files ingested so far."""
    return _typed(spark, output_dir).filter(F.col("outcome") == "rejects").select(
        "line_no", "file", "reason")


def streamed_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per file: n_lines, n_blank, n_rejected and n_rows over everything ingested."""
    tally = changelog.read_changes(spark, f"{output_dir}/tally").groupBy("file").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_blank").alias("n_blank"))
    outcomes = _typed(spark, output_dir).groupBy("file").agg(
        F.count_if(F.col("outcome") == "rejects").alias("n_rejected"),
        F.count_if(F.col("outcome") == "rows").alias("n_rows"))
    return tally.join(outcomes, "file", "left").select(
        "file", F.col("n_lines").cast("long"), F.col("n_blank").cast("long"),
        F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
