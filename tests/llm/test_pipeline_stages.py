"""Filters of the corpus pipeline over rows without id and repeated rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_duplicates, drop_toxic, run
from demandlab.sources.tables import table_path

SCHEMA = "doc_id long, text string, source string"


def test_one_row_of_each_group_stays(spark, scratch):
    def text(name: str, end: str = "") -> str:
        return " ".join(f"{name}{i}" for i in range(60)) + end

    rows = [
        (None, text("a"), "x"), (None, text("a"), "x"), (None, text("a", " more"), "x"),
        (None, text("b"), "x"), (3, text("b"), "x"), (3, text("b"), "x"), (4, text("b", " more"), "x"),
        (5, text("c"), "x"), (5, text("d"), "x"), (None, text("e"), "x"), (6, None, "x"), (None, "", "x"),
    ]
    kept = [tuple(r) for r in drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), scratch).collect()]
    assert sum(r[0] is None and (r[1] or "").startswith("a") for r in kept) == 1
    assert sorted(map(str, (r for r in kept if not (r[1] or "").startswith("a")))) == sorted(map(str, [rows[4], *rows[7:]]))


def test_toxic_rows_without_id_are_dropped(spark, scratch):
    # Insults here are made up for the test.
    rnd = random.Random(2)
    rows = []
    for i in range(600):
        words = [f"w{rnd.randint(0, 900)}" for _ in range(40)]
        if i % 5 == 0:
            words[5:5], words[20:20] = ["you", "idiot"], ["worthless", "grumblefink"]
        rows.append((i, " ".join(words), "x"))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(table_path(scratch, "labels"))
    toxic, clean = (None, rows[0][1] + " w1", "x"), (None, rows[1][1] + " w1", "x")
    docs = spark.createDataFrame([*rows, toxic, toxic, clean, clean, rows[5], (1, rows[0][1], "x")], SCHEMA)
    kept = [tuple(r) for r in drop_toxic(spark, docs, scratch).collect()]
    assert sorted(map(str, kept)) == sorted(map(str, [*(r for r in rows if r[0] % 5), clean, clean]))


@pytest.mark.parametrize("n", [0, 60])
def test_all_stages_on_small_tables_with_clashing_names(spark, scratch, n):
    rows = [(i, " ".join(f"w{i * 7 % 50}x{j}" for j in range(30)), f"s{i % 3}", f"own{i}") for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id string").withColumn("_text_hash", F.lit("own")).withColumn("row", F.lit(1))
    spark.createDataFrame([(i, 0) for i in range(n)], "doc_id long, toxic int").write.parquet(table_path(scratch, "labels"))
    docs.write.parquet(table_path(scratch, "documents"))
    for _, stage in STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        assert all(r["_id"] == f"own{r['doc_id']}" and r["_text_hash"] == "own" and r["row"] == 1 for r in out.collect())
    result = run(spark, scratch).collect()
    assert all(r["intact"] and r["n_tokens"] > 0 for r in result) and bool(result) == bool(n)
