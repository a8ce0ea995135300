"""The range-partitioned global order equals a single-window order, also when every row ties."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandlab.operators.ordering import global_order


@pytest.mark.parametrize("values", [[0, 0, 1, 5, 5, 9, 12, None], [7]])
@pytest.mark.parametrize("partitions", [1, 6])
def test_rank_and_running_sum_match_single_window(spark, values, partitions):
    rnd = random.Random(7)
    rows = [(f"k{rnd.randint(0, 40):02d}", rnd.choice(values), i) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, v long, id int").repartition(5)
    order = [F.col("v").desc(), F.col("name"), F.col("id")]
    w = Window.orderBy(*order)
    running = F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))
    expect = {r.id: (r.rank, r.cum) for r in df.select("id", F.row_number().over(w).alias("rank"), running.alias("cum")).collect()}
    got = global_order(df, order, running={"cum": F.col("v")}, partitions=partitions)
    assert {r.id: (r.rank, r.cum) for r in got.collect()} == expect


def test_tied_rows_use_several_partitions(spark):
    df = spark.range(1000).select(F.lit(1).alias("v"), "id")
    parts = df.repartitionByRange(4, "v", "id").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
    assert [r.rank for r in global_order(df, [F.col("v"), F.col("id")], partitions=4).orderBy("id").collect()] == list(range(1, 1001))
