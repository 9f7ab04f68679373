"""Conversations as training text, with the part of it that a model learns to produce.

Each turn is a line ``### role`` followed by its text and ``</turn>``. A backslash before these
control strings, and before backslashes, keeps them apart from equal strings in a text, so every
conversation can be read back exactly.

Turns are ordered by number, then role and text, so equal rows may be repeated in any order; NULL
numbers come first. NULL roles and texts are empty. A conversation is one output row and must fit
into one; turns are gathered by conversation only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewright.llm.chat_template import compile_template

TEMPLATE = (
    "{% for turn in turns %}"
    "### {{ turn.role | escape_line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n"
    "{% endfor %}"
)
_CONTROL = re.compile(r"\\|\n(?=### )|^(?=### )|</turn>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:\\.|[^\\\n])*)\n((?:\\.|(?!</turn>)[^\\])*+)</turn>\n", re.DOTALL)


def escape(text: str | None) -> str:
    """Put a backslash before every backslash and control string."""
    return _CONTROL.sub(lambda found: "\\" + found[0], text or "")


def escape_line(text: str | None) -> str:
    """As ``escape``, for a text that ends at a line break."""
    return re.sub(r"[\\\n]", lambda found: "\\" + found[0], text or "")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    found, end = [], 0
    for turn in _TURN.finditer(formatted):
        if turn.start() != end:
            break
        found.append((unescape(turn[1]), unescape(turn[2])))
        end = turn.end()
    if end != len(formatted):
        raise ValueError(f"not a formatted conversation from character {end} on")
    return found


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row a conversation: ``conv_id``, ``formatted`` text and the ``spans`` to learn from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. A span
    is a pair of character positions, start and end.
    """
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template, {"escape": escape, "escape_line": escape_line})
        for batch in batches:
            made = [render(turns=list(rows)) for rows in batch["turns"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": [text for text, _ in made],
                                "spans": [[list(span) for span in spans] for _, spans in made]})

    return grouped.mapInPandas(run, "conv_id long, formatted string, spans array<array<long>>")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the output, and digest what was read."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(batch["conv_id"], batch["formatted"], batch["spans"]):
                read = turns_of(text)
                learnt = "".join(unescape(text[start:end]) for start, end in spans)
                told = "".join(f"{role}\n{said}\n" for role, said in read)
                rows.append((key, len(read), _sha256(told), len(learnt), _sha256(learnt), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                              "loss_sha256", "formatted_chars"])

    return format_conversations(turns).mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
             " formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
