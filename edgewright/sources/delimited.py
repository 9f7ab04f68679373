"""Pipe-delimited text: the raw extract dialect, the importer's data and header files, and the
unquoted dialect of older node exports.

Quoted dialect (raw extracts and import files): UTF-8, fields joined by '|', no header, a field
quoted with '"' only when it holds '|', '"', CR or LF, inner quotes doubled, no trimming. In raw
extracts NULL is an empty field. Import files hold no NULLs (missing values are marked '_'), so
an empty field there reads back as ''.

Writers produce a new folder of part files, one per task, and Spark commits the folder as a
whole; they never replace an existing folder.
Readers of the quoted dialect use Spark's multi-line CSV reader, which splits work by file. If a file is
too large for one task, records are cut first (:mod:`edgewright.sources.records`) and then parsed, both by
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewright.functions import members_text
from edgewright.schemas import RAW_FILES
from edgewright.sources.records import has_larger_file, read_records

PIPE = "|"
LARGE_FILE_BYTES = 256 * 1024 * 1024  # files up to this size are read by one task

_WRITE_OPTIONS = {
    "sep": PIPE, "quote": '"', "escape": '"', "escapeQuotes": "true", "quoteAll": "false",
    "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "header": "false", "lineSep": "\n", "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "sep": PIPE, "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "header": "false",
    "encoding": "UTF-8", "mode": "FAILFAST", "enforceSchema": "true",
    # Without an explicit separator the reader turns a CR inside a quoted value into LF.
    "lineSep": "\n",
}


def _read_quoted(spark: SparkSession, path: str, schema: T.StructType, large_file_bytes: int, **options: str) -> DataFrame:
    """Rows of the quoted dialect, whatever the size of its files."""
    options = {**_READ_OPTIONS, **options}
    if not has_larger_file(spark, path, large_file_bytes):
        return spark.read.schema(schema).options(**options).csv(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return read_records(spark, path).select(F.from_csv("record", columns, options).alias("row")).select("row.*")


def _text_arrays(df: DataFrame) -> DataFrame:
    """Array columns as '[a, b]' text, the way the extract files write member lists."""
    return df.select(*[
        members_text(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_pipe_text(df: DataFrame, path: str, header: bool = False) -> None:
    """Write rows in the quoted dialect into a new folder; arrays become '[a, b]'.

    With ``header`` every part file starts with the column names, for tools that want them in
    the data; a bulk importer given a separate header file wants them left out.
    """
    options = {**_WRITE_OPTIONS, "header": str(header).lower()}
    _text_arrays(df).write.mode("errorifexists").options(**options).csv(path)


def read_pipe_text(spark: SparkSession, path: str, schema: T.StructType,
                   large_file_bytes: int = LARGE_FILE_BYTES) -> DataFrame:
    """Read the quoted dialect with a declared schema; empty fields read as NULL.

    Array columns of the schema are read as their '[a, b]' text and parsed back to arrays.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType()) if isinstance(f.dataType, T.ArrayType) else f
        for f in schema.fields
    ])
    df = _read_quoted(spark, path, text_schema, large_file_bytes)
    return df.select(*[_parse_members(f) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
                       for f in schema.fields])


def _parse_members(field: T.StructField):
    text = F.col(field.name)
    inner = F.regexp_replace(text, r"^\[|\]$", "")
    items = F.split(inner, ", ")
    parsed = F.transform(items, lambda x: F.when(x != "None", x.cast(field.dataType.elementType)))
    return (F.when(text.isNull(), F.lit(None))
            .when(inner == "", F.array().cast(field.dataType))
            .otherwise(parsed)).alias(field.name)


def read_import_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read import data files; they hold no NULLs, so an empty text field is ''."""
    df = _read_quoted(spark, path, schema, LARGE_FILE_BYTES)
    return df.select(*[
        F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def write_header(spark: SparkSession, names: Sequence[str], path: str) -> None:
    """Write the importer's header file: the column names joined by '|', one line."""
    line = spark.range(1, numPartitions=1).select(F.lit(PIPE.join(names)).alias("value"))
    line.write.mode("errorifexists").text(path)


def write_unquoted(df: DataFrame, path: str, null_text: str = "None") -> None:
    """Write each row as one line of fields joined by '|', with no quoting; NULL as ``null_text``.

    A value holding '|' or a line break cannot be read back intact from this dialect.
    """
    cells = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns]
    df.select(F.concat_ws(PIPE, *cells).alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of text files as (line_no, file, line); line_no orders a file's lines.

    Lines end at LF, CR or CRLF. ``line_no`` is unique, and increases with the position of the
    line inside each split of a file; no global sort is needed to number the lines.
    """
    df = spark.read.text(path).select(
        F.input_file_name().alias("file"),
        F.col("value").alias("line"),
    )
    return df.select(F.monotonically_increasing_id().alias("line_no"), "file", "line")


def read_extract_lines(spark: SparkSession, folder: str, extension: str = "") -> DataFrame:
    """Lines of the four raw extract files of a folder as (line_no, file, line).

    A file may be one text file or a folder of part files. Lines end at LF, so large files are split
    over many tasks; a value that holds a line feed is cut there.
    """
    lines = None
    for file in RAW_FILES:
        part = spark.read.text(f"{folder}/{file}{extension}", lineSep="\n").select(
            F.lit(file).alias("file"), F.col("value").alias("line"))
        lines = part if lines is None else lines.union(part)
    return lines.select(F.monotonically_increasing_id().alias("line_no"), "file", "line")


CORRUPT_RECORD = "_corrupt_record"
FOURTH_FIELD = "_fourth"


def read_quoted_nodes(spark: SparkSession, path: str, large_file_bytes: int = LARGE_FILE_BYTES) -> DataFrame:
    """A node file read with '"' as the quote character, as a quote-aware tool would read it.

    An unclosed quote makes a name swallow the lines after it. Every record keeps its raw text in
    ``_corrupt_record``, which the repair uses: Spark fills that column for records with the wrong
    number of fields, and a fourth field that no node file has makes all records such.
    """
    schema = T.StructType([T.StructField(c, T.StringType())
                           for c in ("id", "name", "label", FOURTH_FIELD, CORRUPT_RECORD)])
    return _read_quoted(spark, path, schema, large_file_bytes, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD)
