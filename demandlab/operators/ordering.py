"""Global ordering without a single-task window.

Numbering items in first-appearance order and running revenue shares both need a
total order over every row.  ``Window.orderBy`` without a partition runs in one
task, so the rows are range-partitioned on the full order, written once with
their partition number, numbered inside each partition, and shifted by the
offsets of the partitions before it (a table with one row per partition).

The order must end in a column that makes it unique: then rows tied on the
leading columns still spread over several partitions, and ranks are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.session import materialize

_PART = "_order_part"


def global_order(
    df: DataFrame,
    order_by: Sequence[Column],
    *,
    rank_col: str = "rank",
    running: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` (bigint, 1..n in ``order_by`` order) and running sums to ``df``.

    ``running`` maps output names to columns whose sum over this row and all
    earlier rows is returned.  ``partitions`` is the number of ranges (default:
    the session's shuffle partitions); it only balances the work.
    """
    running = dict(running or {})
    ranges = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(df.repartitionByRange(ranges, *order_by).withColumn(_PART, F.spark_partition_id()))

    totals = placed.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_order_n"),
        *[F.sum(col).alias(f"_order_tot_{name}") for name, col in running.items()],
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        F.coalesce(F.sum("_order_n").over(before), F.lit(0)).alias("_order_off_n"),
        *[F.sum(f"_order_tot_{name}").over(before).alias(f"_order_off_{name}") for name in running],
    )

    w = Window.partitionBy(_PART).orderBy(*order_by)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.withColumn("_order_local", F.row_number().over(w))
    for name, col in running.items():
        local = local.withColumn(f"_order_run_{name}", F.sum(col).over(upto))
    # One row per range: the broadcast side is bounded by the number of partitions.
    out = local.join(F.broadcast(offsets), _PART).withColumn(
        rank_col, (F.col("_order_off_n") + F.col("_order_local")).cast("long")
    )
    for name in running:
        off, run = F.col(f"_order_off_{name}"), F.col(f"_order_run_{name}")
        out = out.withColumn(name, F.when(off.isNull(), run).when(run.isNull(), off).otherwise(off + run))
    return out.drop(*[c for c in out.columns if c.startswith("_order_")])
