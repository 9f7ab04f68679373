"""Shape of the physical plans: built-in expressions only, pruned scans, shared shuffles."""

from __future__ import annotations

from edgewright.plans import edges, extract


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merged_edges_use_no_python_and_no_expand(spark, sf_medium):
    plan = _plan(edges.merged_edges(spark, sf_medium))
    for node in ("BatchEvalPython", "ArrowEvalPython", "Expand"):
        assert node not in plan, node


def test_evidence_scan_prunes_the_sentence_column(spark, sf_medium):
    plan = _plan(extract.extract_directed(spark, sf_medium))
    scans = [line for line in plan.splitlines() if "kg_reference" in line and "ReadSchema" in line]
    assert scans and all("sentence" not in s for s in scans)


def test_rollup_aggregates_before_the_shuffle(spark, sf_medium):
    plan = _plan(extract.evidence_rollup(spark, sf_medium))
    assert "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert plan.count("partial_collect_set") >= 12


def test_merged_edges_roll_evidence_up_once(spark, sf_medium):
    df = edges.merged_edges(spark, sf_medium)
    df.collect()
    plan = _plan(df)
    assert "isFinalPlan=true" in plan
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("partial_collect_set(effect") == 1
    assert final.count("kg_reference.parquet") == 1
    # The dedup reuses the relation-id hashing of the roll-up join: no shuffle on all columns.
    assert "Exchange hashpartitioning(msrc_id" in final or "REPARTITION_BY_COL" in final
    assert not [line for line in final.splitlines()
                if "Exchange hashpartitioning" in line and line.count("#") > 3]


def test_endpoint_check_shuffles_no_wide_rows(spark, sf_medium):
    def shuffles(df):
        df.collect()
        return _plan(df).split("== Initial Plan ==")[0].count("Exchange hashpartitioning")

    merged = edges.merged_edges(spark, sf_medium)
    assert shuffles(edges.loadable_edges(spark, sf_medium)) == shuffles(merged)
