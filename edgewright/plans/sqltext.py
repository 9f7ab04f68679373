"""Shared pieces of the DuckDB reference SQL that tests compare the Spark queries with."""

from __future__ import annotations

from edgewright.functions.text import WHITESPACE
from edgewright.schemas import EVIDENCE_COLUMNS

# The outer-whitespace set as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def clean(x: str) -> str:
    """NULL or '' to NULL, anything else stripped."""
    return f"CASE WHEN {x} <> '' THEN {strip(x)} END"


def mark(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} IN ('nan', 'None') THEN '_' ELSE {x} END"


def rollup(x: str) -> str:
    return f"string_agg(DISTINCT {x}, ', ' ORDER BY {x})"


def rollups(columns=EVIDENCE_COLUMNS, prefix: str = "") -> str:
    return ", ".join(f"{rollup(prefix + c)} AS {c}" for c in columns)
