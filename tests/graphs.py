"""Small hand-written source tables for tests, with the declared schemas.

All rows are made up for the tests.
"""

from __future__ import annotations

from edgewright.schemas import CONTROL_SCHEMA, EVIDENCE_COLUMNS, NODE_SCHEMA, REFERENCE_SCHEMA

BIG = -7000000000000000001


def control_df(spark, rows):
    """rows: (id, inkey, outkey, inoutkey, controltype, relationship, attributes, num_refs)."""
    return spark.createDataFrame(rows, CONTROL_SCHEMA)


def reference_df(spark, rows):
    """rows: dicts with id and any evidence columns; the others are NULL."""
    names = ["id", *EVIDENCE_COLUMNS, "pubyear", "sentence"]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], REFERENCE_SCHEMA)


def node_df(spark, rows):
    return spark.createDataFrame(rows, NODE_SCHEMA)


def golden(spark):
    """The golden graph: seven relations, their evidence and five nodes."""
    control = control_df(spark, [
        (1, [10], [20, 30], None, "Regulation", None, 101, 3),
        (2, None, [], [30, 10, 20], "Binding", None, 102, 1),
        (3, [20], [BIG], None, "Cell-Effect", "is-a", 3, 2),
        (4, [10], [30], None, "Expression", None, 104, 1),
        (5, [10], [], None, "Expression", None, 105, 1),
        (6, [10], [20], None, "Expression", None, 6, 1),
        (7, [10], [99], None, "Expression", "part-of", 7, 1),
    ])
    reference = reference_df(spark, [
        {"id": 1, "effect": "positive", "organ": "liver"},
        {"id": 1, "effect": "negative", "organ": "liver", "phase": "Phase 2"},
        {"id": 1, "organ": "lung"},
        {"id": 2, "effect": "None", "phase": "Phase 1"},
        {"id": 3},
        {"id": 5, "effect": "positive"},
        {"id": 8, "effect": "positive"},
    ])
    node = node_df(spark, [
        (10, " alpha ", " protein"),
        (20, "b;;c;d", "Disease"),
        (30, "x|y;;;z", "SmallMol"),
        (40, None, "Protein"),
        (BIG, '"quoted', "Protein"),
    ])
    return control, reference, node


# Expected relationship file lines of the golden graph, after the header line.
GOLDEN_RELATIONSHIPS = [
    "1|10|REGULATION|negative, positive|_|3|20|_|_|_|_|liver, lung|_|_|_|_|Phase 2",
    "2|30|BINDING|_|_|1|10|_|_|_|_|_|_|_|_|_|_",
    f"3|20|CELL-EFFECT|_|_|2|{BIG}|_|_|_|_|_|_|_|_|_|_",
    f"3|20|IS_A|_|_|0|{BIG}|_|_|_|_|_|_|_|_|_|_",
    "7|10|PART_OF|_|_|0|99|_|_|_|_|_|_|_|_|_|_",
]

GOLDEN_NODES = [
    "10|alpha|PROTEIN",
    "20|b:c:d|DISEASE",
    '30|"x|y::z"|SMALLMOL',
    f'{BIG}|"""quoted"|PROTEIN',
]

RELATIONSHIP_HEADER_LINE = (
    "msrc_id|:START_ID|type:TYPE|effect|mechanism|ref_count:int|:END_ID|biomarkertype|"
    "celllinename|celltype|changetype|organ|organism|quantitativetype|tissue|nct_id|phase")
NODE_HEADER_LINE = ":ID|name|:LABEL"
