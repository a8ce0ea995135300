"""Forest components against a comparison of all pairs over made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

from demandlab.llm.lsh_forest import forest_duplicates

SCHEMA = "doc_id long, text string, node string, kept string"


def shingles(text: str | None, n: int) -> frozenset[tuple[str, ...]]:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))) if words else frozenset()


def all_pairs(rows: list[tuple], n: int, percent: int) -> dict[int, tuple[int, int, bool]]:
    sets = {r[0]: shingles(r[1], n) for r in rows}
    name = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((name[a], name[b]))
            name = {i: low if c == high else c for i, c in name.items()}
    return {i: (len(s), name[i], name[i] == i) for i, s in sets.items()}


def test_components_equal_all_pairs(spark):
    rnd = random.Random(8)
    base, passage, texts = [f"b{i}" for i in range(150)], [f"p{i}" for i in range(60)], []
    for i in range(300):
        near = list(base)
        for _ in range(rnd.randint(0, 16)):
            near[rnd.randrange(len(near))] = f"c{rnd.randint(0, 9)}"
        texts.append(" ".join(near).upper() if i % 9 == 0 else "\t".join(near))
    texts += [" ".join([f"o{rnd.randint(0, 9999)}" for _ in range(40)] + passage) for _ in range(60)]
    texts += ["", None, " \n ", "one two", "ONE  two", "a b c d", "x " * 40_000, texts[0], texts[310]]
    rows = [(i, t, "?", "?") for i, t in enumerate(texts)]
    found = {r[0]: tuple(r)[1:] for r in forest_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == all_pairs(rows, 4, 80)


def test_copies_that_resemble_only_their_original_are_found_in_a_large_group(spark):
    rnd = random.Random(5)
    base = [f"b{i}" for i in range(200)]
    rows = [(0, " ".join(base), "?", "?")]
    for i in range(1, 2500):
        copy = list(base)
        for at in rnd.sample(range(4, 196, 4), 5):
            copy[at] = f"c{i}"
        rows.append((i, " ".join(copy), "?", "?"))
    found = forest_duplicates(spark.createDataFrame(rows, SCHEMA)).where("component_id != 0").count()
    assert found == 0


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, "", ""), (None, text, "", ""), (4, text + " more", "", ""), (None, "else", "", ""), (None, None, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in forest_duplicates(docs).collect()]
    expected = [(None, 27, 4, None)] * 2 + [(4, 28, 4, True), (None, 1, None, None), (None, 0, None, None)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert forest_duplicates(docs.limit(0)).count() == 0
