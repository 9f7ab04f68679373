"""Batches of documents of similar length, with as little padding as possible.

A document is padded to the length of its bucket. The best bucket lengths follow from the global
histogram of document lengths by dynamic programming. Inside each bucket, documents are put in a
seeded random order and cut into batches that hold at most ``token_budget`` padded words.

A document longer than the budget is a batch of its own. NULL and empty texts have length 0 and
lie in the shortest bucket. Rows that are equal may change places. An empty table gives no batches.
Input columns named like the new ones are replaced.
"""

from __future__ import annotations

from collections import deque
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewright.llm.tables import read, saved, word_count

BUCKETS = 16
TOKEN_BUDGET = 32_768
# Rows numbered in one task: a slice of a bucket. Only the last batch of a slice can be short.
SLICE_ROWS = 4096
NEW_COLUMNS = ("n_tokens", "bucket_length", "batch_id", "place")


def one_more_bucket(lengths: list[int], before: list[int], cost: list[int]) -> tuple[list[int], list[int]]:
    """Least cost of the first ``j`` lengths with one more bucket than in ``cost``, and where it starts.

    A last bucket that starts at ``i`` costs ``cost[i] + length * (before[j] - before[i])``: a line over
    ``length``. Later starts have steeper lines, so each line is lowest in one stretch, and the
    stretches follow each other as the lengths grow. All lengths together take linear time.
    """
    new, starts, lines = [0], [0], deque()
    for j, length in enumerate(lengths, 1):
        while len(lines) > 1:
            a, b, c = lines[-2], lines[-1], j - 1
            if (cost[c] - cost[a]) * (before[b] - before[a]) > (cost[b] - cost[a]) * (before[c] - before[a]):
                break
            lines.pop()
        lines.append(j - 1)
        while len(lines) > 1 and cost[lines[1]] - cost[lines[0]] <= length * (before[lines[1]] - before[lines[0]]):
            lines.popleft()
        starts.append(lines[0])
        new.append(cost[lines[0]] + length * (before[j] - before[lines[0]]))
    return new, starts


def bucket_lengths(lengths: list[int], counts: list[int], buckets: int = BUCKETS) -> list[int]:
    """The lengths to pad to that need the fewest padded words in total.

    ``lengths`` ascend, and each has a count above 0.
    """
    before = list(accumulate(counts, initial=0))
    cost, rounds = [0, *(length * rows for length, rows in zip(lengths, before[1:], strict=True))], []
    for _ in range(min(buckets, len(lengths)) - 1):
        cost, starts = one_more_bucket(lengths, before, cost)
        rounds.append(starts)
    at, found = len(lengths), []
    while at:
        found.append(lengths[at - 1])
        at = rounds.pop()[at] if rounds else 0
    return found[::-1]


def batches(docs: DataFrame, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET,
            seed: int = 0) -> DataFrame:
    """Add each document's length, the length it is padded to, its batch and its place in it."""
    docs = docs.select(*(name for name in docs.columns if name.lower() not in NEW_COLUMNS))
    measured = docs.select("*", word_count(F.col("text")).alias("n_tokens"))
    # Few rows at any size: a million different lengths take at least 500 billion words.
    histogram = measured.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    if not histogram:
        histogram = [(0, 0)]
    ends = bucket_lengths([row[0] for row in histogram], [row[1] for row in histogram], buckets)
    rows = {end: sum(row[1] for row in histogram if last < row[0] <= end) for last, end in pairwise([-1, *ends])}
    size = {end: max(1, token_budget // max(end, 1)) for end in ends}
    slices = {end: max(1, rows[end] // max(SLICE_ROWS, 16 * size[end])) for end in ends}

    def by_bucket(values: dict[int, int]) -> F.Column:
        return F.create_map(*(F.lit(int(x)) for pair in values.items() for x in pair))[F.col("bucket_length")]

    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    place = F.row_number().over(Window.partitionBy("bucket_length", "slice").orderBy("draw", "doc_id")) - 1
    return (measured
            .withColumn("bucket_length", F.expr(
                f"element_at(filter(array({', '.join(map(str, ends))}), x -> x >= n_tokens), 1)"))
            .withColumn("draw", draw)
            .withColumn("slice", F.pmod(F.xxhash64("draw"), by_bucket(slices)))
            .withColumn("row", place.cast("long"))
            .withColumn("size", by_bucket(size))
            .select(*docs.columns, "n_tokens", F.col("bucket_length").cast("long").alias("bucket_length"),
                    F.concat_ws("-", "bucket_length", "slice", F.expr("row div size")).alias("batch_id"),
                    F.expr("cast(row % size as int)").alias("place")))


def packing_plan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Bucket, batch and place of every document of the corpus."""
    return batches(read(spark, corpus_dir, "documents")).select("doc_id", *NEW_COLUMNS)
