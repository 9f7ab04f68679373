r"""Plain-text table dumps of a relational database: one row a line, fields split by tabs.

NULL is ``\N``. Inside values a backslash starts an escape: ``\t``, ``\n`` and ``\r`` stand for tab and
line breaks, ``\\`` for a backslash. Arrays are written as ``{1,2}``, with NULL for a missing member.
Every line is one row, so Spark splits even a single large file over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewright.schemas import CONTROL_TABLE, NODE_TABLE, REFERENCE_TABLE
from edgewright.sources.tables import SCHEMAS, SourceTables

NULL_FIELD = r"\N"
BACKSLASH = "\\"
ESCAPES = {r"\t": "\t", r"\n": "\n", r"\r": "\r", r"\b": "\b", r"\f": "\f", r"\v": "\v"}


def unescape(field: Column) -> Column:
    """The value that a field's text stands for."""
    def between_backslashes(text: Column) -> Column:
        for escaped, plain in ESCAPES.items():
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return text

    # Cutting at doubled backslashes first keeps the second of them from starting an escape.
    parts = F.transform(F.split(field, r"\\\\"), between_backslashes)
    return F.when(field.contains(BACKSLASH), F.array_join(parts, BACKSLASH)).otherwise(field)


def _value(field: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.ArrayType):
        members = F.split(F.btrim(field, F.lit("{}")), ",")
        value = F.when(field == "{}", F.array().cast(kind)).otherwise(
            F.transform(members, lambda item: F.when(item != "NULL", item.cast(kind.elementType))))
    elif isinstance(kind, T.StringType):
        value = unescape(field)
    else:
        value = field.cast(kind)
    return F.when(field != NULL_FIELD, value)


def read_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A dumped table with the columns of ``schema``, in file order.

    A line with fewer fields, or a field that is not of its type, fails the job.
    """
    fields = spark.read.text(path, lineSep="\n").select(F.split("value", "\t").alias("fields"))
    return fields.select(*[_value(F.element_at("fields", place), field.dataType).alias(field.name)
                           for place, field in enumerate(schema.fields, start=1)])


def dumped_tables(spark: SparkSession, folder: str) -> SourceTables:
    """The source tables of a graph from a folder with one dump file or folder for each."""
    return SourceTables(*(read_dump(spark, f"{folder}/{table}", SCHEMAS[table])
                          for table in (CONTROL_TABLE, REFERENCE_TABLE, NODE_TABLE)), name=folder)
