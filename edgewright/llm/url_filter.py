"""Dated URL lists applied as they stood when each page was fetched.

A list is a history of entries: on a day, a pattern was blocked, allowed or removed. Each entry holds
until the next one for its pattern in the same list. A capture is judged by the entries that held on
the day it was fetched; of several that match, the longest pattern decides, and ``block`` wins a tie.

A pattern is a host or domain, which covers its subdomains, or a host with the first parts of a path.
If a pattern has several entries on a day, ``block`` beats ``allow``, and ``allow`` beats ``remove``;
so repeated entries change nothing and a pattern has one interval a day at most. Entries without a
pattern or day are left out. A capture without a usable URL or day is ``unlisted``. Captures may repeat or
lack an id; without captures or entries the result is empty or all ``unlisted``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Host and path of a URL. Hosts with an underscore and paths with blanks or other odd signs are common in
# links, though the standard forbids them.
HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*:/{2,}(?:[^/?#\\]*@)?(\[[^\]]*\]|[^/?#:\\]*)"
PATH = HOST + r"(?::\d*)?([^?#]*)"
ACTIONS = ("remove", "allow", "block")  # a later one beats an earlier one


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive or NULL).

    ``entries`` has ``list_name``, ``pattern``, ``action`` and ``listed_on``.
    """
    key = ["list_name", "pattern"]
    daily = (entries.where(F.col("action").isin(*ACTIONS) & F.col("listed_on").isNotNull())
             .withColumn("pattern", F.lower(F.trim("pattern"))).where("pattern != ''")
             .groupBy(*key, F.col("listed_on").cast("date").alias("valid_from"))
             .agg(F.max(F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))).alias("rank")))
    following = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from"))
    return (daily.withColumn("valid_to", following).where("rank > 1")
            .select(*key, F.element_at(F.array(*map(F.lit, ACTIONS)), F.col("rank").cast("int")).alias("action"),
                    "valid_from", "valid_to"))


def patterns_of(url: Column) -> Column:
    """All patterns that match a URL: its host, the domains above it, and the host with each part of
    the path."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    parts = F.filter(F.split(F.lower(F.regexp_extract(url, PATH, 2)), "/"),
                     lambda part: part != "")

    def domain(start: Column) -> Column:
        return F.array_join(F.slice(labels, start, F.size(labels)), ".")

    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), domain)
    paths = F.when(F.size(parts) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1))),
        lambda end: F.concat_ws("/", host, F.array_join(F.slice(parts, F.lit(1), end), "/"))))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``verdict``, ``list_name``, ``pattern`` and ``valid_from`` to each capture.

    ``captures`` has ``page_id``, ``url`` and ``fetched_on``. Each URL is judged once a day, whatever the ids of
    its captures. A pattern that very many URLs match is split by adaptive execution.
    """
    intervals = validity_intervals(entries)
    wanted = (captures.select("url", F.col("fetched_on").cast("date").alias("day")).distinct()
              .withColumn("pattern", F.explode(patterns_of(F.col("url")))))
    active = (wanted.join(intervals, "pattern")
              .where((F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))))
    verdicts = active.groupBy("url", "day").agg(F.max(F.struct(
        F.length("pattern").alias("size"), F.col("action").alias("verdict"), "list_name", "pattern",
        "valid_from")).alias("found"))
    same = (F.col("c.url") == F.col("v.url")) & (F.col("c.fetched_on").cast("date") == F.col("v.day"))
    return captures.alias("c").join(verdicts.alias("v"), same, "left").select(
        "c.page_id", "c.url", "c.fetched_on", F.coalesce("v.found.verdict", F.lit("unlisted")).alias("verdict"),
        "v.found.list_name", "v.found.pattern", "v.found.valid_from")
