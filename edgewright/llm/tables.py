"""Text tables of a corpus folder, saved intermediate tables, and a split of rows by their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.session import run_folder
from edgewright.sources.tables import table_path

# A word, for counting: a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(table_path(corpus_dir, table))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    This cuts the lineage: if an executor is lost later, its tasks read the table again.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text as a BIGINT; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """True for the rows set aside for testing: CRC-32 of the id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))
