"""Stream jobs over files landing in a folder equal the batch results, across restarts."""

from __future__ import annotations

import glob
from collections import Counter

from graphs import control_df, reference_df
from oracle import spark_rows

from edgewright import session
from edgewright.operators import clean as C
from edgewright.operators import extract as X
from edgewright.schemas import EXTRACT_LINES_SCHEMA
from edgewright.streaming import ingest, rollups


def _land(df, folder):
    df.write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _evidence(spark):
    # Made-up evidence: relation 1 is hot, values repeat across batches, one row is repeated.
    rows = [{"id": 1, "effect": e, "organ": o} for e in ("up", "down", None) for o in ("lung", " Lung ")]
    rows += [{"id": 2, "effect": "up"}, {"id": 2, "effect": "up"}, {"id": 3, "phase": "2"}]
    return reference_df(spark, rows)


def test_rollup_stream_equals_batch_after_restart(spark, tmp_path):
    evidence = _evidence(spark)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = evidence.filter("id = 1 AND organ = 'lung'")
    second = evidence.filter("NOT (id = 1 AND organ = 'lung')")
    _land(first.repartition(2), landing)
    _run(rollups.start_rollup_stream(spark, landing, out, ckpt))
    rollups.compact_rollup_state(spark, out)
    _land(second.repartition(2), landing)
    _land(evidence.filter("id = 3"), landing)
    _run(rollups.start_rollup_stream(spark, landing, out, ckpt))
    _run(rollups.start_rollup_stream(spark, landing, out, ckpt))
    expected = X.evidence_rollup(evidence.unionByName(evidence.filter("id = 3")), count_rows=True)
    assert Counter(spark_rows(rollups.rollup_state(spark, out))) == Counter(spark_rows(expected))
    rollups.compact_rollup_state(spark, out)
    assert Counter(spark_rows(rollups.rollup_state(spark, out))) == Counter(spark_rows(expected))


def test_directed_edge_stream_equals_batch(spark, tmp_path):
    control = control_df(spark, [(1, [10], [20], None, "A", None, 9, 3),
                                 (2, [10], [30], None, "B", None, 9, 1),
                                 (3, None, None, [1, 2], "C", None, 9, 1)])
    evidence = _evidence(spark)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in (evidence.filter("id = 1"), evidence.filter("id <> 1")):
        _land(part, landing)
        _run(rollups.start_directed_edge_stream(spark, control, landing, out, ckpt))
    expected = C.directed_edges(X.extract_directed(control, evidence))
    assert Counter(spark_rows(rollups.directed_edge_state(spark, out))) == \
        Counter(spark_rows(expected))


def _state_parts(query):
    return {state["numShufflePartitions"] for progress in query.recentProgress for state in progress["stateOperators"]}


def test_a_roll_up_over_more_evidence_has_more_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PART", 10)
    evidence = reference_df(spark, [{"id": i % 150, "effect": f"e{i % 7}"} for i in range(300)])
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(evidence, landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = rollups.start_rollup_stream(spark, landing, out, ckpt, expected_rows=300)
    _run(query)
    assert _state_parts(query) == {30}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = rollups.rollup_state(spark, out)
    assert state.rdd.getNumPartitions() == 15
    assert Counter(spark_rows(state)) == Counter(spark_rows(X.evidence_rollup(evidence, count_rows=True)))


def test_ingest_stream_counts_each_line_once(spark, tmp_path):
    # Made-up raw lines, including a blank line, a stray CR and a malformed line.
    lines = spark.createDataFrame([
        (1, "attribute_rels_raw", "1|2|1|is-a|3"),
        (2, "attribute_rels_raw", ""),
        (3, "attribute_rels_raw", "1|2|1|is-a|n/a\r"),
        (4, "nodes_raw", "5|name|Protein\r"),
        (5, "nodes_raw", "6|a|b|c"),
    ], EXTRACT_LINES_SCHEMA)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(lines.filter("line_no <= 2"), landing)
    _run(ingest.start_ingest_stream(spark, landing, out, ckpt))
    _land(lines.filter("line_no > 2"), landing)
    _run(ingest.start_ingest_stream(spark, landing, out, ckpt))
    _run(ingest.start_ingest_stream(spark, landing, out, ckpt))
    counts = {r.file: (r.n_lines, r.n_blank, r.n_rejected, r.n_rows)
              for r in ingest.streamed_counts(spark, out).collect()}
    assert counts == {"attribute_rels_raw": (3, 1, 1, 1), "nodes_raw": (2, 0, 1, 1)}
    rejects = sorted((r.line_no, r.reason) for r in ingest.streamed_rejects(spark, out).collect())
    assert rejects == [(3, "bad_number"), (5, "field_count")]


def test_a_replayed_batch_counts_once(spark, tmp_path):
    # Made-up lines; the same batch is written twice, as after a crash before its commit.
    lines = spark.createDataFrame([
        (1, "nodes_raw", "5|name|Protein"),
        (2, "nodes_raw", "6|a|b|c"),
        (3, "nodes_raw", ""),
    ], EXTRACT_LINES_SCHEMA)
    out = str(tmp_path / "out")
    ingest.ingest_batch(lines, 0, out)
    ingest.ingest_batch(lines, 0, out)
    ingest.ingest_batch(lines.filter("line_no = 1").withColumn("line_no", lines.line_no + 10), 1, out)
    counts = [tuple(r) for r in ingest.streamed_counts(spark, out).collect()]
    assert counts == [("nodes_raw", 4, 1, 1, 2)]
