"""Global shuffle of a corpus into equal shards, in two passes.

The first pass scatters rows by a seeded hash of all their columns into buckets that fit in memory. The
second pass shuffles each bucket (Fisher-Yates) and writes it. The shuffled buckets, one after the
other, are one random order of all rows; shards are equal slices of it, so their row counts differ
by one at most.

Buckets are evenly filled also if many rows share an id or have none. Rows that are repeated so often
that they would fill much of a bucket are counted and dealt out in parts. NULL ids and texts are kept,
repeated rows too; input columns called ``shard`` or ``slot`` are replaced. The columns must be of types
that Spark can order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewright.llm.tables import read, saved
from edgewright.session import run_folder

BUCKET_BYTES = 24_000_000
# The table of bucket offsets is broadcast; buckets grow beyond BUCKET_BYTES to keep it this short.
MAX_BUCKETS = 1_000_000
PARTS = 8  # equal rows are dealt out in parts of this fraction of a bucket


def scattered(docs: DataFrame, buckets: int, seed: int, bucket_bytes: int) -> DataFrame:
    """Every row as a struct ``row`` with its ``bucket``, whatever order the rows arrive in."""
    def bucket(*salt: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "row", *salt), F.lit(buckets)).cast("int").alias("bucket")

    rows = docs.select(F.struct(*docs.columns).alias("row"))
    key, part_bytes = F.xxhash64("row"), max(1, bucket_bytes // PARTS)
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)) + 64
    often = (rows.groupBy(key.alias("key")).agg(F.count("*").alias("copies"), F.max(size).alias("size"))
             .where((F.col("copies") > 1) & (F.col("copies") * F.col("size") > part_bytes)).select("key"))
    often = saved(often, "repeated-rows")
    if often.isEmpty():
        return rows.select(bucket(), "row")
    # At most PARTS keys for each bucket.
    keyed, often = rows.withColumn("key", key), F.broadcast(often)
    most = F.greatest(F.lit(1), F.floor(F.lit(part_bytes) / size)).cast("long")
    parts = (keyed.join(often, "key", "left_semi").groupBy("row").agg(F.count("*").alias("copies"))
             .withColumn("most", most)
             .withColumn("part", F.explode(F.expr("sequence(0L, (copies - 1) div most)"))).repartition("row", "part"))
    copies = parts.withColumn("copy", F.explode(F.expr("sequence(1L, least(most, copies - part * most))")))
    return keyed.join(often, "key", "left_anti").select(bucket(), "row").union(copies.select(bucket("part"), "row"))


def shuffled(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` with their ``shard`` and their ``slot`` in it, both counted from 0."""
    own = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    sort_first = ["doc_id", *(name for name in own if name != "doc_id")]
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text") + 64)).first()
    rows, buckets = max(rows, 1), min(MAX_BUCKETS, max(1, -(-(size or 0) // bucket_bytes)))
    dealt = scattered(docs.select(*sort_first), buckets, seed, bucket_bytes)
    offsets = (dealt.groupBy("bucket").count()
               .withColumn("offset", F.sum("count").over(Window.orderBy("bucket")) - F.col("count"))
               .select("bucket", "offset"))
    # Sorting first makes the shuffle the same whatever order the rows arrived in.
    mixed = (dealt.repartitionById(buckets, F.col("bucket")).groupBy("bucket")
             .agg(F.sort_array(F.collect_list("row")).alias("rows"))
             .select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("pos", "row")))
    first_slot = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return (mixed.join(F.broadcast(offsets), "bucket")
            .withColumn("position", F.col("offset") + F.col("pos"))
            .withColumn("shard", F.expr(f"cast(position * {shards} div {rows} as int)"))
            .withColumn("slot", F.col("position") - first_slot)
            .select(*(F.col("row").getField(name).alias(name) for name in own), "shard", "slot"))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0,
                 bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write the shuffled rows as Parquet, one folder ``shard=N`` each, in slot order."""
    (shuffled(docs, shards, seed, bucket_bytes).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_manifest(spark: SparkSession, corpus_dir: str, shards: int = 24) -> DataFrame:
    """Shard the corpus, then list what the written shards hold: place, size and checksum by row."""
    docs, path = read(spark, corpus_dir, "documents"), run_folder(spark, "shards")
    write_shards(docs, path, shards)
    text = F.coalesce("text", F.lit(""))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in docs.schema)}, slot long, shard int"
    return spark.read.schema(schema).parquet(path).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
