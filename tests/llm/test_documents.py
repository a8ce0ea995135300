"""Corpus operators against brute-force versions over small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from demandlab.llm.columns import join_spread
from demandlab.llm.mixing import mix_documents, plan_mix, source_targets
from demandlab.llm.near_duplicates import jaccard_components
from demandlab.llm.passages import remove_repeated_passages, run_lengths
from demandlab.llm.sharding import jump_shard, shard_documents
from demandlab.llm.sketches import containment, distinct_shingles, merge_sketches, resemblance, sketch

SCHEMA = "doc_id long, text string, source string, n_words string"


def made_up_rows() -> list[tuple]:
    """Random words with copies, near-copies, shared passages and odd rows; ``n_words`` clashes with an output."""
    rnd = random.Random(5)

    def words(n: int) -> list[str]:
        return [f"w{rnd.randint(0, 5000)}" for _ in range(n)]

    passage, base, texts = words(45), words(120), []
    for _ in range(12):
        own = words(60)
        texts.append(" ".join(own[:20] + passage + own[20:]))
    for i in range(25):
        near = list(base)
        for _ in range(i % 6):
            near[rnd.randrange(len(near))] = "changed"
        texts.append("\t".join(near).upper() if i % 7 == 0 else " ".join(near))
    texts += [" ".join(words(80) * 2), " ".join(words(9000)), "", None, " \n ", "one two", "ONE  two", "a b c d e", " x y"]
    texts += [texts[3], texts[3], texts[20]]
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "kept?") for i, t in enumerate(texts)]
    return [*rows, rows[2], rows[-1]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(4)


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.mark.parametrize("size", [2, 9, 35, 70])
def test_repeated_passages_are_removed(documents, size):
    rows, places = made_up_rows(), {}
    for row in rows:
        w = tokens(row[1])
        for i in range(len(w) - size + 1):
            places[tuple(w[i : i + size])] = places.get(tuple(w[i : i + size]), 0) + 1
    expect = []
    for row in rows:
        w, gone = tokens(row[1]), set()
        for i in range(len(w) - size + 1):
            if places[tuple(w[i : i + size])] > 1:
                gone.update(range(i, i + size))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        expect.append((row[0], len(w), len(gone), kept))
    assert sorted(map(tuple, remove_repeated_passages(documents, size).collect())) == sorted(expect)


def test_dealing_out_a_frequent_key_loses_and_repeats_no_rows(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 500).alias("k"))
    keys = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where("k <> 7")
    joined = join_spread(rows, keys, ["k"], "n", ["id"])
    assert sorted(r.id for r in joined.select("id").collect()) == [i for i in range(4000) if i % 2 == 0 or i % 500 != 7]
    assert join_spread(rows, keys.limit(0), ["k"], "n", ["id"]).count() == 0


def test_passage_levels_double_up_to_the_window():
    assert [run_lengths(n) for n in (2, 15, 35, 70)] == [[1], [8], [9, 18], [9, 18, 35]]


def test_components_equal_all_pairs(documents):
    rows = made_up_rows()
    sets = []
    for row in rows:
        w = tokens("".join(c.lower() if c.isascii() else c for c in row[1] or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = [r[0] for r in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = jaccard_components(documents).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, label))


@pytest.mark.parametrize("operator", [remove_repeated_passages, jaccard_components, plan_mix, mix_documents])
def test_empty_table_gives_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 200)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # Of 1710 words a may take 30.  The others share 1680 by 2 : 1 : 5, but the null source stops at
    # 600, so b and c share 1080.
    assert got == pytest.approx({"a": 30, "b": 720, "c": 360, None: 600})


def test_mix_comes_near_targets_and_is_repeatable(documents):
    plan = plan_mix(documents).collect()
    largest = max(r["size"] for r in plan)
    taken, target = {}, {}
    for r in plan:
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= largest for s in target)
    assert sorted(map(str, plan)) == sorted(map(str, plan_mix(documents.repartition(7)).collect()))
    assert mix_documents(documents).count() == sum(r.copies for r in plan)


def test_growing_moves_rows_only_into_the_new_shard(spark):
    rows = spark.range(5000).withColumn("slot", F.lit("clash"))
    got = shard_documents(rows, 12, "id").collect()
    assert all(r.grown_shard in (r.shard, 12) for r in got)
    assert 250 < sum(r.grown_shard == 12 for r in got) < 550
    for shard in range(12):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and 300 < len(slots) < 540
    again = {r.id: r.s for r in rows.select("id", jump_shard(F.col("id"), 13).alias("s")).collect()}
    assert all(again[r.id] == r.grown_shard for r in got)


def test_sketches_estimate_and_merge(spark):
    a, b = " ".join(f"x{i}" for i in range(2004)), " ".join(f"x{i}" for i in range(1000, 3004))
    row = spark.createDataFrame([(a, b, "", None)], "a string, b string, e string, n string").select(
        *[sketch(F.col(c)).alias(c) for c in "aben"]
    )
    got = row.select(
        resemblance(F.col("a"), F.col("b")).alias("near"), containment(F.col("a"), F.col("b")).alias("inside"),
        distinct_shingles(F.col("a")).alias("size"), distinct_shingles(merge_sketches(F.col("a"), F.col("b"))).alias("both"),
        resemblance(F.col("e"), F.col("n")).alias("empty"), F.size("n").alias("none"),
    ).first()
    assert abs(got.near - 1 / 3) < 0.15 and abs(got.inside - 0.5) < 0.2
    assert abs(got.size - 2000) < 600 and abs(got.both - 3000) < 900 and got.empty == 1 and got.none == 0
