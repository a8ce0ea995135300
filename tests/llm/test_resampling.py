"""Resampling towards a target and its radix sort against plain versions on made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from demandlab.llm.resampling import gumbel_noise, radix_rank, resample_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank string, n_words string"


def runs(text: str | None, longest: int) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs: list[tuple], target: list[str | None], longest: int, buckets: int) -> list[tuple]:
    features = [[zlib.crc32(f.encode()) % buckets for f in runs(d[1], longest)] for d in docs]
    corpus = Counter(b for f in features for b in f)
    wanted = Counter(zlib.crc32(f.encode()) % buckets for t in target for f in runs(t, longest))
    n, m = corpus.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((corpus[b] + 1) * m))) for b in range(buckets)]
    rows = []
    for (doc_id, text, *_), f in zip(docs, features):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        rows.append((doc_id, len(f), weight, weight + gumbel_noise(doc_id, 2024), len(runs(text, 1))))
    eligible = sorted((r for r in rows if r[4] >= 5), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(eligible[: len(eligible) * 30 // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_version(spark, longest):
    rnd = random.Random(1)
    texts = [" ".join(rnd.choice(["Été", "x9", "a-b", "Zed", "no", f"w{rnd.randint(0, 50)}"]) for _ in range(rnd.randint(0, 30))) for _ in range(200)]
    texts += [None, "", " \n", "ONE", "one, two; three.", texts[3], "long " * 300_000]
    docs = [(i * 3 - 50, t, "?", "?") for i, t in enumerate(texts)]
    target = ["zed no w1 w2", None, "w1 w3 zed", ""]
    found = resample_documents(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=5, longest=longest, buckets=97
    )
    assert sorted(map(tuple, found.collect())) == plain(docs, target, longest, 97)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(None, text, "", ""), (7, text, "", ""), (7, text, "", "")], SCHEMA)
    none = docs.limit(0)
    found = resample_documents(docs, none, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]
    assert resample_documents(none, docs).count() == 0


def test_radix_sort_orders_any_range(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice([-(1 << 63), -5, 0, 9, (1 << 63) - 1]), rnd.randint(-5000, 90_000)) for _ in range(3000)]
    ranked = radix_rank(spark.createDataFrame(rows, "a long, b long").repartition(5), [("a", True), ("b", False)], block_rows=100)
    assert [tuple(r)[:2] for r in ranked.orderBy("rank").collect()] == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert ranked.selectExpr("min(rank)", "max(rank)", "count(distinct rank)").first() == (1, 3000, 3000)
