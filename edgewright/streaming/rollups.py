"""Evidence roll-ups and directed edges kept current while evidence arrives as a stream.

Evidence files landing in a folder are read as a stream. A streaming aggregation keeps, per
relation, the row count and the set of distinct values of every evidence column in Spark's
checkpointed state store; each micro-batch emits the relations it changed (``update`` mode). The
changed roll-ups go to an idempotent changelog, and for the edge stream they are joined with the
static relation table and cleaned as directed edges. Batch boundaries, arrival order and repeated
rows do not change the final state, which equals the batch roll-up over everything that arrived.

The first start of a stream fixes for good into how many parts its state is cut, and each part is one
task's work in every batch. ``expected_rows`` tells how much evidence will arrive, so that a stream over
a large table gets more parts. The state is kept on the executors' disks, in bounded memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgewright.functions import distinct_rollup
from edgewright.operators import clean as C
from edgewright.operators import extract as X
from edgewright.schemas import EVIDENCE_COLUMNS, REFERENCE_SCHEMA
from edgewright.session import session_settings, shuffle_parts
from edgewright.streaming import changelog

STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows costs a lookup for each row written.
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def evidence_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Evidence Parquet files arriving in a folder, as a stream with the declared schema."""
    reader = spark.readStream.schema(REFERENCE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def streaming_rollup(evidence: DataFrame) -> DataFrame:
    """Per relation id: row count and the twelve roll-ups, over all evidence seen so far."""
    return evidence.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[distinct_rollup(c).alias(c) for c in EVIDENCE_COLUMNS])


def _start(rollups: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str,
           available_now: bool, expected_rows: int) -> StreamingQuery:
    spark = rollups.sparkSession
    writer = (rollups.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A stream copies the session's settings when it starts.
    parts = {"spark.sql.shuffle.partitions": str(shuffle_parts(spark, expected_rows))}
    with session_settings(spark, STATE_SETTINGS | parts):
        return writer.start()


def start_rollup_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                        checkpoint_dir: str, files_per_batch: int | None = None,
                        available_now: bool = True, expected_rows: int = 0) -> StreamingQuery:
    """Keep the roll-up changelog in ``output_dir`` current; returns the running query.

    With ``available_now`` the query processes what has landed, in batches, and then stops;
    started again with the same checkpoint it resumes after the last committed batch.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, batch_id, output_dir)

    rollups = streaming_rollup(evidence_stream(spark, landing_dir, files_per_batch))
    return _start(rollups, sink, checkpoint_dir, available_now, expected_rows)


def rollup_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current roll-up per relation id, from the changelog."""
    return changelog.current_state(spark, output_dir, ["id"])


def compact_rollup_state(spark: SparkSession, output_dir: str) -> str:
    """Fold the roll-up changelog into a snapshot so later reads start from it."""
    return changelog.compact(spark, output_dir, ["id"])


def start_directed_edge_stream(spark: SparkSession, control: DataFrame, landing_dir: str,
                               output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                               available_now: bool = True, expected_rows: int = 0) -> StreamingQuery:
    """Keep cleaned directed edges current as evidence arrives; ``control`` is static.

    Each micro-batch joins the relations whose roll-ups changed with the directed relations and
    writes their refreshed edges to the changelog. A relation appears with its first evidence.
    """
    directed = X.with_endpoints(control).filter(F.col("shape") == X.DIRECTED).select(
        "id", "start_id", "end_id", "inoutkey", "controltype", "relationship", "num_refs", "shape")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # With the batch first, the join runs in the stream's own session, in as many parts as the state.
        edges = C.directed_edges(X.directed_rows(batch.drop("n_rows").join(directed, "id")))
        changelog.write_batch(edges, batch_id, output_dir)

    rollups = streaming_rollup(evidence_stream(spark, landing_dir, files_per_batch))
    return _start(rollups, sink, checkpoint_dir, available_now, expected_rows)


def directed_edge_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current directed edges, from the changelog."""
    return changelog.current_state(spark, output_dir, ["msrc_id"])


def compact_directed_edge_state(spark: SparkSession, output_dir: str) -> str:
    """Fold the edge changelog into a snapshot so later reads start from it."""
    return changelog.compact(spark, output_dir, ["msrc_id"])
