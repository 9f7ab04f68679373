"""Build the merged edges while the first attempt of one input task fails, in its own session.

Usage: failing_task_run.py SOURCE_DIR OUT_FILE. Writes the number of rows and a checksum of the
result, first with the failing task, then without.
"""

from __future__ import annotations

import sys

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from edgewright.operators import graph as G
from edgewright.sources import tables


def main() -> None:
    source_dir, out_file = sys.argv[1], sys.argv[2]
    spark = (SparkSession.builder.master("local[4,3]").appName("failing-task")
             .config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
             .getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    @F.udf("long")
    def fail_first_attempt(value):
        # Made-up failure: the first attempt of partition 0 dies, as if its executor were lost.
        context = TaskContext.get()
        if context.partitionId() == 0 and context.attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")
        return value

    control = tables.control(spark, source_dir).repartition(4)
    flaky = control.withColumn("id", fail_first_attempt("id"))
    reference = tables.reference(spark, source_dir)

    def digest(df):
        row = df.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64(*df.columns) % 1000003).alias("h")).first()
        return f"{row['n']} {row['h']}"

    with open(out_file, "w") as handle:
        handle.write(digest(G.merged_edges(flaky, reference)) + "\n")
        handle.write(digest(G.merged_edges(control, reference)) + "\n")
    spark.stop()


if __name__ == "__main__":
    main()
