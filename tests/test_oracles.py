"""Each query with reference SQL returns exactly what DuckDB computes over the same tables."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, duck

from edgewright.plans import analysis, edges, extract, jobs, quality, raw, roundtrips

MODULES = (extract, edges, quality, raw, roundtrips, analysis)
CASES = [(m, name[: -len("_SQL")].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_")
         and hasattr(m, name[: -len("_SQL")].lower())]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_query_matches_sql(spark, tables_dir, con, module, query):
    df = getattr(module, query)(spark, tables_dir)
    assert_same_rows(df, con, getattr(module, f"{query.upper()}_SQL"))


def test_every_plan_with_sql_is_checked():
    assert len(CASES) >= 35


def test_ingest_counts_match_sql(spark, tables_dir, con, tmp_path):
    lines = jobs.tables.extract_lines(spark, tables_dir)
    assert_same_rows(jobs.ingest_raw_lines(spark, lines, str(tmp_path)), con, raw.RAW_EXTRACT_INGEST_SQL)


def test_bundle_job_matches_sql(spark, tables_dir, con, tmp_path):
    lines = jobs.tables.extract_lines(spark, tables_dir)
    assert_same_rows(jobs.preprocess(spark, lines, str(tmp_path)), con, raw.BUNDLE_EDGES_SQL)


def test_bundle_with_literature_matches_sql(spark, tables_dir, con):
    assert_same_rows(jobs.cited_graph_bundle(spark, tables_dir), con, jobs.CITED_GRAPH_BUNDLE_SQL)
