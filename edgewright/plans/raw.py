"""Queries over the raw extract files of an earlier export, held as a table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.operators import endpoints as E
from edgewright.operators import raw as R
from edgewright.plans.sqltext import strip as sql_strip
from edgewright.schemas import (
    ATTRIBUTE_FILE,
    DIRECTED_FILE,
    EDGE_COLUMNS,
    NODES_FILE,
    UNDIRECTED_FILE,
)
from edgewright.sources import extract_text as P
from edgewright.sources import tables


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.extract_lines(spark, source_dir)


def parse_directional_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the raw directed extract (18 declared fields)."""
    return R.parsed_file(_lines(spark, source_dir), DIRECTED_FILE)


def parse_bidirectional_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the raw undirected extract; the member list stays text."""
    return R.parsed_file(_lines(spark, source_dir), UNDIRECTED_FILE)


def parse_attribute_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the raw attribute extract (5 declared fields)."""
    return R.parsed_file(_lines(spark, source_dir), ATTRIBUTE_FILE)


def parse_node_lines_unquoted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the raw node file, split at every '|' without quote handling."""
    return R.parsed_file(_lines(spark, source_dir), NODES_FILE)


def parse_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the raw files that fail their file's declared layout, with the reason."""
    return R.parse_rejects(_lines(spark, source_dir))


def inoutkey_text_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Endpoint pair parsed from the member-list text of each raw undirected row."""
    return R.inoutkey_pairs(parse_bidirectional_lines(spark, source_dir))


def raw_nodes_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows of the raw node file, as the preprocessing job writes them."""
    return R.clean_raw_nodes(parse_node_lines_unquoted(spark, source_dir))


def repeated_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines repeated within a raw file, as restarted exports leave them."""
    return R.repeated_lines(_lines(spark, source_dir))


def bundle_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """The relationship rows the preprocessing job builds from the raw files."""
    return R.raw_merged_edges(R.parsed_files(_lines(spark, source_dir)))


def bundle_dangling_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preprocessed relationship rows whose start or end is missing from the raw node file."""
    rows = R.parsed_files(_lines(spark, source_dir))
    directed, undirected, attribute = map(E.endpoint_ids, R.raw_edge_sets(rows))
    return E.dangling_edges(R.raw_merged_edges(rows), R.raw_nodes(rows), directed.union(undirected).union(attribute))


def case_collision_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relationship rows that repeat because types differing only in case were uppercased."""
    edges = bundle_edges(spark, source_dir)
    return (edges.groupBy(*EDGE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") > 1))


# Reference SQL: the same line rules written for DuckDB, whose RE2 engine is independent of the
# Java regular expressions the Spark parser uses.
def _sql_lines(file: str) -> str:
    return (f"SELECT line_no, file, CASE WHEN ends_with(line, chr(13)) "
            f"THEN left(line, length(line) - 1) ELSE line END AS t "
            f"FROM extract_lines WHERE file = '{file}'")


_Q = '"[^"]*(?:""[^"]*)*"'
_U = '[^"|][^|]*'
_SQL_LINE = f"(?:{_Q}|{_U})?(?:\\|(?:{_Q}|{_U})?)*"
_SQL_FIELD = f"\\|({_Q}|[^|]*)"


def _sql_int(x: str, kind: str) -> str:
    target = "INTEGER" if kind == P.OPTIONAL_INT else "BIGINT"
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS {target}) END"


def _sql_annotated(file: str) -> str:
    layout = R.LAYOUTS[file]
    n = len(layout.fields)
    if layout.quoted:
        raw = (f"CASE WHEN regexp_full_match(t, '{_SQL_LINE}') "
               f"THEN regexp_extract_all('|' || t, '{_SQL_FIELD}', 1) END")
    else:
        raw = "string_split(t, '|')"
    values, typed, bad = [], [], []
    for i, (name, kind) in enumerate(layout.fields, start=1):
        cell = f"raw[{i}]"
        if layout.quoted:
            cell = (f"CASE WHEN starts_with({cell}, '\"') THEN replace(substr({cell}, 2, "
                    f"length({cell}) - 2), '\"\"', '\"') WHEN {cell} <> '' THEN {cell} END")
        values.append(f"{cell} AS v{i}")
        if kind == P.TEXT:
            typed.append(f"v{i} AS {name}")
            continue
        text = sql_strip(f"v{i}") if layout.strip_numbers else f"v{i}"
        parsed = _sql_int(text, kind)
        if kind != P.SKIP:
            typed.append(f"{parsed} AS {name}")
        if kind == P.LONG:
            bad.append(f"({parsed}) IS NULL")
        elif kind in (P.OPTIONAL_LONG, P.OPTIONAL_INT):
            bad.append(f"(v{i} IS NOT NULL AND ({parsed}) IS NULL)")
    bad_sql = " OR ".join(bad) if bad else "false"
    return f"""
SELECT line_no, file, {", ".join(typed)},
       CASE WHEN raw IS NULL OR len(raw) <> {n} THEN 'field_count'
            WHEN {bad_sql} THEN 'bad_number' END AS reason
FROM (SELECT line_no, file, raw, {", ".join(values)}
      FROM (SELECT line_no, file, {raw} AS raw FROM ({_sql_lines(file)}) WHERE t <> ''))
"""


def _sql_rows(file: str) -> str:
    names = ", ".join(R.LAYOUTS[file].names)
    return f"SELECT line_no, {names} FROM ({_sql_annotated(file)}) WHERE reason IS NULL"


PARSE_DIRECTIONAL_LINES_SQL = _sql_rows(DIRECTED_FILE)
PARSE_BIDIRECTIONAL_LINES_SQL = _sql_rows(UNDIRECTED_FILE)
PARSE_ATTRIBUTE_LINES_SQL = _sql_rows(ATTRIBUTE_FILE)
PARSE_NODE_LINES_UNQUOTED_SQL = _sql_rows(NODES_FILE)

PARSE_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT line_no, file, reason FROM ({_sql_annotated(f)}) WHERE reason IS NOT NULL"
    for f in (DIRECTED_FILE, UNDIRECTED_FILE, ATTRIBUTE_FILE, NODES_FILE))

_SQL_ITEMS = (f"list_filter(list_transform(string_split(replace(replace(inoutkey, '[', ''), "
              f"']', ''), ','), lambda x: {sql_strip('x')}), lambda x: x <> '')")

INOUTKEY_TEXT_PAIRS_SQL = f"""
SELECT line_no, msrc_id, s AS start_id, e AS end_id, n_members,
       s IS NOT NULL AND e IS NOT NULL AS valid
FROM (SELECT line_no, msrc_id, {_sql_int('items[1]', P.LONG)} AS s,
             {_sql_int('items[2]', P.LONG)} AS e,
             CAST(coalesce(len(items), 0) AS INTEGER) AS n_members
      FROM (SELECT *, {_SQL_ITEMS} AS items FROM ({PARSE_BIDIRECTIONAL_LINES_SQL})))
"""

RAW_NODES_CLEANED_SQL = f"""
SELECT line_no, id, regexp_replace({sql_strip('name')}, ';;?', ':', 'g') AS name,
       upper({sql_strip('label')}) AS label
FROM ({PARSE_NODE_LINES_UNQUOTED_SQL})
"""

REPEATED_EXTRACT_LINES_SQL = f"""
SELECT file, t AS line, count(*) AS n_copies, min(line_no) AS first_line_no
FROM (SELECT line_no, file, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
             ELSE line END AS t FROM extract_lines)
WHERE t <> '' GROUP BY file, t HAVING count(*) > 1
"""

RAW_EXTRACT_INGEST_SQL = f"""
SELECT l.file, l.n_lines, l.n_blank, coalesce(r.n, 0) AS n_rejected,
       l.n_lines - l.n_blank - coalesce(r.n, 0) AS n_rows
FROM (SELECT file, count(*) AS n_lines,
             count_if(line = '' OR line = chr(13)) AS n_blank
      FROM extract_lines GROUP BY file) l
LEFT JOIN (SELECT file, count(*) AS n FROM ({PARSE_REJECTS_SQL}) GROUP BY file) r
  ON l.file = r.file
"""


def _sql_clean(c: str) -> str:
    return f"CASE WHEN {c} <> '' THEN {sql_strip(c)} END AS {c}"


def _sql_mark(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ('nan', 'None') THEN '_' ELSE {c} END AS {c}"


_TEXT = [c for c in EDGE_COLUMNS if c not in ("msrc_id", "start_id", "end_id", "ref_count")]
_UNDIRECTED_TEXT = [c for c in _TEXT if c not in ("nct_id", "phase")]

BUNDLE_EDGES_SQL = f"""
WITH d AS (
  SELECT msrc_id, start_id, ref_count, end_id, {", ".join(_sql_clean(c) for c in _TEXT)}
  FROM ({PARSE_DIRECTIONAL_LINES_SQL}) WHERE ref_count IS NOT NULL
), u AS (
  SELECT b.msrc_id, p.start_id, b.ref_count, p.end_id,
         {", ".join(_sql_clean("b." + c).replace(" AS b.", " AS ") for c in _UNDIRECTED_TEXT)},
         CAST(NULL AS VARCHAR) AS nct_id, CAST(NULL AS VARCHAR) AS phase
  FROM ({PARSE_BIDIRECTIONAL_LINES_SQL}) b JOIN ({INOUTKEY_TEXT_PAIRS_SQL}) p
    ON b.line_no = p.line_no
  WHERE b.ref_count IS NOT NULL AND p.valid
), a AS (
  SELECT msrc_id, start_id, CAST(NULL AS INTEGER) AS ref_count, end_id,
         replace({sql_strip('type')}, '-', '_') AS type,
         {", ".join(f"CAST(NULL AS VARCHAR) AS {c}" for c in _TEXT if c != "type")}
  FROM ({PARSE_ATTRIBUTE_LINES_SQL})
  WHERE start_id IS NOT NULL AND id2 IS NOT NULL AND end_id IS NOT NULL AND type <> ''
), m AS (
  SELECT DISTINCT msrc_id, start_id, CAST(coalesce(ref_count, 0) AS INTEGER) AS ref_count, end_id,
         {", ".join(_sql_mark(c) for c in _TEXT)}
  FROM (SELECT {", ".join(["msrc_id", "start_id", "ref_count", "end_id", *_TEXT])} FROM d
        UNION ALL SELECT {", ".join(["msrc_id", "start_id", "ref_count", "end_id", *_TEXT])} FROM u
        UNION ALL SELECT {", ".join(["msrc_id", "start_id", "ref_count", "end_id", *_TEXT])} FROM a)
)
SELECT {", ".join("upper(type) AS type" if c == "type" else c for c in EDGE_COLUMNS)} FROM m
"""

BUNDLE_DANGLING_EDGES_SQL = f"""
WITH n AS (SELECT DISTINCT id FROM ({RAW_NODES_CLEANED_SQL})),
m AS (SELECT *, start_id IN (SELECT id FROM n) AS s_ok, end_id IN (SELECT id FROM n) AS e_ok
      FROM ({BUNDLE_EDGES_SQL}))
SELECT {", ".join(EDGE_COLUMNS)},
       CASE WHEN NOT s_ok AND NOT e_ok THEN 'both' WHEN NOT s_ok THEN 'start' ELSE 'end' END
       AS missing
FROM m WHERE NOT (s_ok AND e_ok)
"""

CASE_COLLISION_EDGES_SQL = f"""
SELECT {", ".join(EDGE_COLUMNS)}, count(*) AS n_copies FROM ({BUNDLE_EDGES_SQL})
GROUP BY ALL HAVING count(*) > 1
"""
