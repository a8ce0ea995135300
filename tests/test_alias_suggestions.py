"""Alias suggestions against a comparison of all pairs of made-up names."""

from __future__ import annotations

import random
import re

from demandlab.operators.clean import suggest_aliases


def comparable(name: str) -> str:
    return re.sub(" +", " ", name.upper().replace(" ", " ")).strip(" ")


def one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts: dict[str, int]) -> list[tuple]:
    out = []
    for name, n in counts.items():
        own, digits = comparable(name), re.sub("[^0-9]", "", comparable(name))
        alike = [
            (-m, other) for other, m in counts.items()
            if (-m, other) < (-n, name) and (comparable(other) == own or (one_apart(own, comparable(other)) and re.sub("[^0-9]", "", comparable(other)) == digits))
        ]
        if alike:
            m, other = min(alike)
            out.append((name, n, other, -m))
    return sorted(out)


def test_suggestions_equal_all_pairs(spark):
    rnd = random.Random(11)
    names = set("".join(rnd.choice("abÑé1 ") for _ in range(rnd.randint(0, 5))) for _ in range(500))
    names |= {"SOAP 50ML", "SOAP 250ML", "SOAP  50ML", "soap 50ml ", "SOAAP 50ML", "SOAP 50M", "SAOP 50ML", "PIÑALUZ", "PINALUZ", "PIALUZ", "x" * 300, "x" * 299}
    counts = {name: rnd.randint(1, 9) for name in names}
    found = suggest_aliases(spark.createDataFrame(list(counts.items()), "item_desc string, n long"))
    assert sorted(map(tuple, found.collect())) == plain(counts)


def test_no_descriptions(spark):
    assert suggest_aliases(spark.createDataFrame([], "item_desc string, n long")).count() == 0
