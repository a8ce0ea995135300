"""Checking crawled pages against dated domain lists, as the lists stood at fetch time.

List entries are dated additions and removals of domains.  They become validity
intervals, and each capture is joined with the intervals that hold on its fetch day, for
its host and every parent domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDED = "add"
REMOVED = "remove"


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and closing dots; null when there is none.

    A numeric address in brackets is a host with its brackets.
    """
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#@]*\]|[^/?#:@\[]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list_name, domain, valid_from, valid_to)`` from ``(list_name, domain, action, listed_on)``.

    An addition holds from its day until the day before the domain's next entry on the
    list; ``valid_to`` is that next day, or null.  Of several entries on a day a removal
    wins.  Entries without list, domain, action or day are ignored.
    """
    daily = (
        entries.dropna(subset=["list_name", "domain", "action", "listed_on"])
        .groupBy("list_name", F.lower("domain").alias("domain"), "listed_on")
        .agg(F.bool_or(F.col("action") == REMOVED).alias("_removed"))
    )
    history = Window.partitionBy("list_name", "domain").orderBy("listed_on")
    return (
        daily.withColumn("valid_to", F.lead("listed_on").over(history))
        .where(~F.col("_removed"))
        .select("list_name", "domain", F.col("listed_on").alias("valid_from"), "valid_to")
    )


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``host``, ``listed`` and ``lists``: the lists that held the host or a parent on ``fetched_on``.

    ``captures`` needs ``url`` and ``fetched_on``; its other columns are kept, but for the
    three that are added.  Captures without a host or a fetch day are on no list.  Each
    host and day is looked up once, so a host with many captures costs one lookup a day.
    Parents are looked up only at the depths that lists name: without a listed top-level
    domain, the hosts under one never meet.
    """
    pages = captures.drop("host", "listed", "lists").withColumn("host", host_of(F.col("url")))
    labels = F.split("host", r"\.")
    intervals = validity_intervals(entries)
    # Numbers of labels, a few at most: a domain name has no more than 127.
    depths = [r[0] for r in intervals.select(F.size(F.split("domain", r"\."))).distinct().collect()]
    listed_depths = F.filter(F.array(*[F.lit(d) for d in depths]).cast("array<int>"), lambda d: d <= F.size(labels))
    parents = F.transform(listed_depths, lambda d: F.array_join(F.slice(labels, -d, d), "."))
    visits = pages.where(F.col("host").isNotNull() & F.col("fetched_on").isNotNull()).select("host", "fetched_on").distinct()
    hits = (
        visits.select("host", "fetched_on", F.explode(parents).alias("domain"))
        .join(intervals, "domain")
        .where((F.col("fetched_on") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to"))))
        .groupBy("host", "fetched_on")
        .agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    )
    return pages.join(hits, ["host", "fetched_on"], "left").select(
        *[pages[c] for c in pages.columns],
        F.col("lists").isNotNull().alias("listed"),
        F.coalesce(F.col("lists"), F.array().cast("array<string>")).alias("lists"),
    )
