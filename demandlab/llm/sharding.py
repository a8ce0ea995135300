"""Assigning documents to output shards by jump consistent hashing.

A key's shard depends on the key and the number of shards alone, so no ring
table is kept.  Growing from ``n`` to ``n + 1`` shards moves about one key in
``n + 1``, and only into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.llm.columns import unit_interval
from demandlab.operators.ordering import global_order

# Jumps grow with the logarithm of the shard count (14 on average at a million
# shards), so a key that needs more than this many does not occur in practice.
MAX_JUMPS = 200


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` among ``shards`` (from 0).

    Standing in shard ``b``, a key next moves when the number of shards exceeds
    ``floor((b + 1) / u)``, where ``u`` in (0, 1] is hashed from the key and ``b``;
    the walk ends at the last move that the given number of shards allows.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def move(at: Column, _: Column) -> Column:
        to = F.floor((at + F.lit(1)) / unit_interval(F.xxhash64(key, at))).cast("long")
        return F.when(to < F.lit(shards), to).otherwise(at)

    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, F.lit(0).cast("long"), move).cast("int")


def shard_documents(documents: DataFrame, shards: int, key_col: str = "doc_id") -> DataFrame:
    """``documents`` with ``shard``, ``grown_shard`` (with one shard more) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in the order of a
    hash of the key, so that neighbours in the input are spread.  A null key is a
    key like any other; repeated keys share a shard and get slots of their own.
    Shard and slot come from one global order, so a large shard spans many tasks.
    Columns of the input named ``shard``, ``grown_shard`` or ``slot`` are replaced.
    """
    key = F.col(key_col)
    placed = documents.drop("shard", "grown_shard", "slot").withColumns(
        {"shard": jump_shard(key, shards), "grown_shard": jump_shard(key, shards + 1)}
    )
    others = [F.col(c) for c, kind in placed.dtypes if c not in ("shard", key_col) and not kind.startswith(("map", "variant"))]
    order = [F.col("shard"), F.xxhash64(key), key, *others]
    numbered = global_order(placed, order, rank_col="slot")
    # One row per shard: its first rank in the global order.
    counts = numbered.groupBy("shard").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return numbered.join(F.broadcast(starts), "shard").withColumn("slot", F.col("slot") - F.lit(1) - F.col("_start")).drop("_start")
