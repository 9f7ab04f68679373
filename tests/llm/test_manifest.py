"""The hash tree and its proofs against a plain construction level by level."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from edgewright.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def grown(row: list[str]) -> list[list[str]]:
    levels = [row]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def path(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for row in levels[:-1]:
        start = at // 16 * 16
        found.append(("".join(row[start:at]), "".join(row[at + 1:start + 16])))
        at //= 16
    return found


def test_subtrees_are_stored_in_van_emde_boas_order():
    for levels in range(1, 5):
        every = np.concatenate([manifest.places(levels, depth) for depth in range(levels)])
        assert sorted(every) == list(range(manifest.nodes_in(levels)))
    # Four levels are stored as an upper tree of two, then 256 lower trees of two.
    assert manifest.places(4, 2)[:3].tolist() == [17, 34, 51]
    assert manifest.places(4, 3)[:17].tolist() == [*range(18, 34), 35]


def test_proofs_equal_a_plain_tree(spark):
    """One source outgrows a stored subtree twice; others have one document."""
    rows = [(i, "big" if i % 3 else f"s{i % 23}" if i % 2 else None, "en" if i % 5 else None, i, f"Text É {i}" if i % 7 else None)
            for i in range(900)]
    rows += [rows[4], rows[4], (None, "lone", None, None, ""), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(4)
    changed = manifest.leaf_digest(text=manifest.tampered_text())
    claims = docs.withColumn("leaf", manifest.leaf_digest()).withColumn("claimed", F.when(F.col("doc_id") % 2 == 0, changed))
    found = sorted(map(tuple, manifest.proofs(claims, levels=2).collect()), key=str)

    def leaf(row: tuple, lower: bool = False) -> str:
        row = (*row[:4], row[4].replace("T", "t") if lower and row[4] else row[4])
        return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))

    trees = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, name or ""))
    sources = [grown([leaf(row) for row in trees[name]]) for name in names]
    top, expected = grown([levels[-1][0] for levels in sources]), []
    for number, name in enumerate(names):
        for at, row in enumerate(trees[name]):
            steps = [*path(sources[number], at), *path(top, number)]
            end = leaf(row, row[0] is not None and row[0] % 2 == 0)
            for left, right in steps:
                end = digest(left + end + right)
            expected.append((row[0], leaf(row), sources[number][-1][0], top[-1][0], digest("".join(map("".join, steps))),
                             end, end == top[-1][0]))
    assert found == sorted(expected, key=str)
    assert {row[-1] for row in found} == {True, False}


def test_a_single_document_and_an_empty_table(spark):
    leaf = digest("text")
    docs = spark.createDataFrame([(1, "a", leaf, None)], "doc_id long, source string, leaf string, claimed string")
    assert [tuple(r) for r in manifest.proofs(docs).collect()] == [(1, leaf, leaf, leaf, digest(""), leaf, True)]
    assert manifest.proofs(docs.limit(0)).count() == 0
