"""Mixing sources to target weights by weighted fair queueing.

Every source gets a target number of words.  Its documents are shuffled, and each
gets a virtual finish time: the words of its source up to and including it,
divided by the source's target.  Taking all documents in the order of their
finish times interleaves the sources in proportion to their targets; the mix ends
at the total budget.  A source whose target exceeds its size is passed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.llm.columns import with_row_key, word_count
from demandlab.operators.ordering import global_order
from demandlab.session import materialize


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_passes: int = 3) -> DataFrame:
    """Target words per source: ``(source, source_rank, source_size, target)``.

    ``sizes`` has one row per source with ``source`` and ``source_size``.  Sources in
    code-point order, null last, get ``weights`` in turn and share the total of all
    sizes by weight.  No target exceeds ``max_passes`` times its source's size; what
    is cut off is shared again by weight among the others until none is above.

    That state is found in one pass.  A source reaches its cap when the common level
    (words per unit of weight) passes ``cap / weight``; in that order, the level is
    what the sources before leave of the total over the weights still open, at the
    first source whose own cap it does not pass.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.pmod(F.col("source_rank") - 1, F.lit(len(weights))).cast("int")
    capped = (
        sizes.withColumn("source_rank", rank)
        .withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_passes)))
    )
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), "source_rank")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    fits = F.when(
        F.col("_level") * F.col("_weight") <= F.col("_cap"),
        F.struct((F.col("_cap") / F.col("_weight")).alias("cap_level"), "source_rank", F.col("_level").alias("level")),
    )
    levelled = capped.withColumn("_level", level).withColumn("_level", F.min(fits).over(everything)["level"])
    target = F.least(F.col("_cap"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")))
    return levelled.select("source", "source_rank", "source_size", target.alias("target"))


def plan_mix(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_passes: int = 3, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document, without its text.

    Returns one row per input row: ``doc_id, source, size, source_size, target, copies,
    _id, _text_hash``.  ``size`` counts words; a null text has none.  A document
    without words takes no room and is never taken.  Rows equal in id, source and text
    get the same number of copies.  The order of a source's documents is a hash of
    ``seed``, id and text, so reruns agree.  Only ids and sizes are shuffled.
    """
    meta = materialize(
        with_row_key(documents.select("doc_id", "text", "source")).select("_id", "_text_hash", "doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    sources = materialize(
        source_targets(meta.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_passes)
    ).withColumnRenamed("source", "_source")
    sourced = meta.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    keys = ["source_rank", "_id", "_text_hash"]
    units = sourced.where(F.col("size") > 0).groupBy(*keys).agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    shuffled = [F.col("source_rank"), F.xxhash64(F.lit(seed), F.col("_id"), F.col("_text_hash")), F.col("_id"), F.col("_text_hash")]
    queued = global_order(units, shuffled, rank_col="_place", running={"_served": F.col("words")})
    ahead = Window.orderBy("source_rank").rowsBetween(Window.unboundedPreceding, -1)
    starts = sources.select("source_rank", F.coalesce(F.sum("source_size").over(ahead), F.lit(0)).alias("_ahead"))
    finish = (F.col("_pass") * F.col("source_size") + F.col("_served") - F.col("_ahead")) / F.col("target")
    passes = (
        queued.join(starts, "source_rank")
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
        .select(*keys, "words", "_pass", finish.alias("_finish"))
    )
    order = [F.col("_finish"), *[F.col(k) for k in keys], F.col("_pass")]
    mixed = global_order(passes, order, rank_col="_place", running={"_total": F.col("words")})
    budget = sources.agg(F.sum("source_size")).scalar()
    taken = (
        mixed.where(F.col("_total") <= budget)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return sourced.join(taken, keys, "left").withColumn("copies", F.coalesce(F.col("copies"), F.lit(0))).drop("source_rank")


def mix_documents(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_passes: int = 3, seed: int = 0
) -> DataFrame:
    """The mixed corpus: each row of ``documents`` as often as :func:`plan_mix` takes it."""
    plan = plan_mix(documents, weights, max_passes, seed)
    copies = plan.where(F.col("copies") > 0).groupBy("_id", "_text_hash", "source").agg(F.max("copies").alias("_copies"))
    copies = copies.select("_id", "_text_hash", F.col("source").alias("_source"), "_copies")
    rows = documents.select("doc_id", "text", F.struct("*").alias("_row"))
    keyed = with_row_key(rows).select("_id", "_text_hash", "_row")
    same = (
        (keyed["_id"] == copies["_id"])
        & (keyed["_text_hash"] == copies["_text_hash"])
        & F.col("_row.source").eqNullSafe(copies["_source"])
    )
    repeated = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return keyed.join(copies, same).select("_row", repeated.alias("_copy")).select("_row.*")
