"""Pseudonyms, URL lists, encoding, neighbours and toxicity over small made-up rows."""

from __future__ import annotations

import base64
import datetime as dt
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandlab.llm import encoding, neighbours
from demandlab.llm.encoding import SPLIT, ByteBPE
from demandlab.llm.neighbours import nearest_neighbours
from demandlab.llm.pseudonyms import permute_number, pseudonymize
from demandlab.llm.toxicity import score_toxicity
from demandlab.llm.url_lists import check_captures


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data made up for this test.
    rows = [
        (1, "Mail jo.doe7@mail.example.com or +1 (132) 555-1352, card 4111 1111 1111 1111."),
        (2, "card 4111111111111111; not a card 4111111111111112; born 1987-02-28, not 1987-02-30"),
        (3, "host 10.20.30.40, version 2.0, 300.1.1.1"), (4, ""), (5, None),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_pseudonyms string")
    got = {r.doc_id: r for r in pseudonymize(docs, "key").collect()}
    assert [got[i].n_pseudonyms for i in range(1, 6)] == [3, 2, 1, 0, 0]
    assert got[4].text == "" and got[5].text is None
    assert all(len(got[i].text) == len(t) for i, t in rows[:2])
    assert "jo.doe7" not in got[1].text and "@mail.example.com" in got[1].text and "555-1352" not in got[1].text
    first, second = got[1].text.split("card ")[1].rstrip("."), got[2].text.split("card ")[1].split(";")[0]
    assert first.replace(" ", "") == second != "4111111111111111"
    digits = [int(c) for c in second][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert "4111111111111112" in got[2].text and "1987-02-30" in got[2].text and "1987-02-28" not in got[2].text
    assert "300.1.1.1" in got[3].text and "version 2.0" in got[3].text and "10.20.30.40" not in got[3].text


def test_phone_ends_before_the_next_value(spark):
    # Personal data made up for this test.
    phones = ["+1 (826) 555-4081", "+44 20 7946 0958"]
    values = ["190.137.223.204", "4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "2021-03-05", "25.12.2021"]
    texts = [*phones, *values, *(f"{p} {v}" for p in phones for v in values), "+1 826 555 4081 12 people", "+49 30 12.34.56.78", "+49 30-1234-5678"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {texts[r.doc_id]: r for r in pseudonymize(docs, "key").collect()}
    got = {t: r.text for t, r in rows.items()}
    assert all(got[t] != t for t in phones + values)
    for phone in phones:
        for value in values:
            assert got[f"{phone} {value}"] == f"{got[phone]} {got[value]}"
            assert rows[f"{phone} {value}"].n_pseudonyms == 2
    assert got["+1 826 555 4081 12 people"].endswith(" 12 people")
    assert rows["+49 30 12.34.56.78"].n_pseudonyms == rows["+49 30-1234-5678"].n_pseudonyms == 1


def test_cards_are_found_beside_other_numbers(spark):
    # Card numbers and addresses made up for this test.
    card, spaced, address = "4111111111111111", "4111 1111 1111 1111", "190.137.223.204"
    around = ["{} 12/27", "{} 123", "no 12 {}", "1234 {} 12", "{} 12th", "{} 2021-13-05", "{}-7"]
    texts = [card, spaced, address, f"{card} {address}", f"{spaced} {spaced}", "3782 822463 10005 99", "4111111111111112 12"]
    texts += [a.format(c) for a in around for c in (card, spaced)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {texts[r.doc_id]: r for r in pseudonymize(docs, "key").collect()}
    got = {t: r.text for t, r in rows.items()}
    assert got[card] != card and got[spaced].replace(" ", "") == got[card]
    for a in around:
        for c in (card, spaced):
            assert got[a.format(c)] == a.format(got[c])
    assert got[f"{card} {address}"] == f"{got[card]} {got[address]}"
    assert got[f"{spaced} {spaced}"] == f"{got[spaced]} {got[spaced]}" and rows[f"{spaced} {spaced}"].n_pseudonyms == 2
    assert got["3782 822463 10005 99"].endswith(" 99") and rows["3782 822463 10005 99"].n_pseudonyms == 1
    assert rows["4111111111111112 12"].n_pseudonyms == 0


def test_names_of_any_script_long_domains_and_plain_numbers(spark):
    # Addresses and numbers made up for this test.
    plain = " ".join(str(n) for n in range(10_000, 11_000))
    texts = ["李明@example.com", "müé@example.com", "x@" + "a." * 20_000 + "b", plain, "иван.П@example.com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "_id long, text string").withColumn("new", F.lit("kept"))
    rows = {r["_id"]: r for r in pseudonymize(docs, "key").collect()}
    assert all(r["new"] == "kept" for r in rows.values())
    assert rows[3]["text"] == plain and rows[3]["n_pseudonyms"] == 0 and rows[2]["n_pseudonyms"] == 1
    for i in (0, 1, 4):
        old, new = texts[i].split("@"), rows[i]["text"].split("@")
        assert new[1] == old[1] and len(new[0]) == len(old[0]) and new[0] != old[0]
    assert not set("李明") & set(rows[0]["text"])
    with pytest.raises(ValueError):
        pseudonymize(docs, "")


def test_dates_with_slashes_are_read_day_first_if_month_first_fails(spark):
    # Dates made up for this test.
    texts = [f"{d}/{m:02}/2021" for m in range(1, 13) for d in range(13, 29)] + ["12/25/2021", "31/02/2021", "13/13/2021"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[r.doc_id]: r.text for r in pseudonymize(docs, "key").collect()}
    assert [t for t in texts if got[t] == t] == ["31/02/2021", "13/13/2021"]
    assert len(set(got.values())) == len(texts)
    assert all(dt.datetime.strptime(got[t], "%d/%m/%Y").day > 12 for t in texts[:-3])
    assert dt.datetime.strptime(got["12/25/2021"], "%m/%d/%Y")


def test_feistel_is_a_permutation(spark):
    values = spark.range(6 * 7).select(permute_number(F.col("id"), 6, 7, "key", "test").alias("p"))
    assert sorted(r.p for r in values.collect()) == list(range(42))


def test_lists_hold_as_of_fetch_day(spark):
    entries = spark.createDataFrame(
        [("spam", "Bad.example", "add", "2024-01-10"), ("spam", "bad.example", "remove", "2024-02-01"),
         ("spam", "bad.example", "add", "2024-03-01"), ("spam", "bad.example", "add", "2024-03-01"), (None, "x", "add", None)],
        "list_name string, domain string, action string, listed_on string",
    ).withColumn("listed_on", F.col("listed_on").cast("date"))
    days = ["2024-01-09", "2024-01-10", "2024-01-31", "2024-02-01", "2024-03-05", None]
    urls = [("https://www.bad.example:80/a?b", d) for d in days] + [("https://notbad.example/", "2024-01-20"), (None, "2024-01-20"), ("odd", "2024-01-20")]
    captures = spark.createDataFrame([(i, *u, "x") for i, u in enumerate(urls)], "page_id long, url string, fetched_on string, lists string")
    got = check_captures(captures.withColumn("fetched_on", F.col("fetched_on").cast("date")), entries).orderBy("page_id").collect()
    assert [r.listed for r in got] == [False, True, True, False, True, False, False, False, False]
    assert got[1].lists == ["spam"] and got[0].lists == []


def test_encoding_equals_tiktoken_and_decodes(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    expect = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(3)
    texts = ["".join(rnd.choice("ab cdE'st're\n\t 01½é中😀 .,!  ") for _ in range(rnd.randint(0, 40))) for _ in range(500)]
    texts += ["", None, "word " * 30000, "<|endoftext|>"]
    bpe = ByteBPE(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    got = {r.id: r for r in docs.select("id", bpe.encode(F.col("text")).alias("ids")).withColumn("back", bpe.decode(F.col("ids"))).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == expect.encode_ordinary(text or "")
        assert bytes(got[i].back).decode() == (text or "")
    spans = docs.where("text = '<|endoftext|>'").select(bpe.offsets(F.col("text")).alias("o")).first().o
    assert spans[0].start == 0 and spans[-1].end == 13


def test_encoding_in_parts_equals_encoding_at_once(monkeypatch):
    definition = encoding.tokenizer_json(encoding.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    tokenizer = encoding._tokenizer(definition)
    texts = pa.array(["", None, "one two  three ", "é " * 50, "", " x", "long" * 30, None])
    whole = encoding.encode_batch(tokenizer, texts[1:]).to_pylist()
    monkeypatch.setattr(encoding, "BYTES_AT_ONCE", 20)
    assert encoding.encode_batch(tokenizer, texts[1:]).to_pylist() == whole
    assert encoding.encode_batch(tokenizer, texts[:2]).to_pylist() == [[], []]


def test_a_large_batch_is_encoded_and_decoded_in_parts(monkeypatch):
    definition = encoding.tokenizer_json(encoding.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    texts = pa.array(["one two", None, "three é four", "", "long " * 30, "x"])
    monkeypatch.setattr(encoding, "BYTES_AT_ONCE", 20)
    parts = list(encoding.encode_parts(encoding._tokenizer(definition), texts))
    assert len(parts) > 2 and sum(map(len, parts)) == len(texts)
    table = pa.array(encoding._token_bytes(definition), pa.large_binary())
    back = [text for part in parts for text in encoding.decode_batch(table, part).to_pylist()]
    assert back == [(t or "").encode() for t in texts.to_pylist()]


def test_neighbours_equal_brute_force(spark, monkeypatch):
    # Blocks and slices small enough for several of each.
    for size, rows in {"QUERY_BLOCK": 20, "CANDIDATE_BLOCK": 70, "QUERY_SLICE": 7}.items():
        monkeypatch.setattr(neighbours, size, rows)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[7] = vectors[9] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (0, rows[0][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float)
    for q in range(0, 300, 10):
        scores = (exact * exact[q]).sum(axis=1)
        assert got[q] == [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
    assert len(got) == 30
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    # Insults here are made up for the test.
    rnd = random.Random(2)
    rows = []
    for i in range(600):
        words = [f"w{rnd.randint(0, 900)}" for _ in range(40)]
        if i % 4 == 0:
            words[5:5], words[20:20] = ["you", "idiot"], ["worthless", "grumblefink"]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 450] + [(450, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert all(got[i].predicted == t for i, _, t in rows[450:])
    assert all(0 <= r.score <= 1 for r in got.values()) and got[1000].score == got[1001].score
    alone = score_toxicity(docs, labels.limit(0)).collect()
    assert {r.score for r in alone} == {0.0}


@pytest.mark.parametrize("text", ["", None])
def test_texts_without_words_are_scored(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert score_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")).first().predicted == 0


def test_numeric_hosts_and_listed_depths(spark):
    """Hosts in brackets keep their address; parents count at every depth that a list names, a top-level domain too."""
    day = dt.date(2024, 1, 2)
    entries = spark.createDataFrame(
        [("a", d, "add", dt.date(2024, 1, 1)) for d in ("[2001:db8::1]", "zip", "x.y.example")],
        "list_name string, domain string, action string, listed_on date",
    )
    urls = {
        "http://[2001:DB8::1]:80/": True, "http://u@[2001:db8::2]/": False, "http://zip/": True, "http://q.r.s.zip/": True,
        "http://w.x.y.example/": True, "http://y.example/": False, "http://x.y.example.com/": False, "http://[broken/": False,
    }
    captures = spark.createDataFrame([(u, day) for u in urls], "url string, fetched_on date")
    got = {r.url: (r.host, r.listed) for r in check_captures(captures, entries).collect()}
    assert {u: listed for u, (_, listed) in got.items()} == urls
    assert got["http://[2001:DB8::1]:80/"][0] == "[2001:db8::1]"
    assert check_captures(captures, entries.limit(0)).where("listed").count() == 0
