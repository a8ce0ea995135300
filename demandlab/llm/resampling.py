"""Drawing the documents that look most like a target text collection.

Documents are weighted by how much more often their word runs stand in the target than in the corpus.
Runs are counted in a fixed number of hash buckets, so both collections become arrays of equal size and
a document's weight is a mean over array entries.  Noise of the Gumbel distribution turns the highest
scores into a draw without replacement.

The ranking is a distributed radix sort.  From the last digit of the key to the first, each pass counts
digits in blocks of rows; running sums over digits and blocks tell every row its next position, and rows
with equal digits keep their order.  No pass holds more than a block at once, however many keys are equal.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.session import materialize, ship_code_by_value

BUCKETS = 10_000
RUN_WORDS = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
# Bytes of text split at once, and words whose bucket a task remembers.
BYTES_AT_ONCE = 1 << 20
REMEMBERED = 200_000

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 16

# Word characters are ASCII digits and letters and everything beyond ASCII; A-Z is read as a-z.
_FOLDED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


class _Buckets(dict):
    """Bucket of a word run, computed once."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[run] = bucket = zlib.crc32(run) % self.buckets
        return bucket


def _run_buckets(text: bytes, longest: int, bucket_of: _Buckets) -> Iterator[list[int]]:
    """Buckets of a text's runs of 1 to ``longest`` words, in parts of about ``BYTES_AT_ONCE``."""
    text, start, before = text.translate(_FOLDED), 0, []
    while start < len(text):
        end = text.find(b" ", start + BYTES_AT_ONCE)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        yield [bucket_of[word] for word in words]
        joined = before + words
        for n in range(2, longest + 1):
            first = max(len(before) - n + 1, 0)
            yield [bucket_of[b" ".join(joined[i : i + n])] for i in range(first, len(joined) - n + 1)]
        before, start = joined[len(joined) - longest + 1 :] if longest > 1 else [], end


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket.  Tasks send sums, so the result has a fixed size."""
    ship_code_by_value()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, bucket_of = np.zeros(buckets, np.int64), _Buckets(buckets)
        for batch in batches:
            for text in batch.column(0):
                for part in _run_buckets(text.as_py() or b"", longest, bucket_of):
                    total += np.bincount(np.asarray(part, np.int64), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    sums = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the log of its smoothed share in the target over that in the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (
        float((t + 1) * (all_corpus + n)) / float((s + 1) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist())
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """A thousand times a Gumbel variable drawn from a hash of seed and id, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh_documents(documents: DataFrame, gains: np.ndarray, longest: int = RUN_WORDS, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_features, n_words, weight, score)`` of every document."""
    ship_code_by_value()
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain, bucket_of = shared.value, _Buckets(len(shared.value))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                n, n_words, total = 0, 0, 0
                for i, part in enumerate(_run_buckets(text.as_py() or b"", longest, bucket_of)):
                    n += len(part)
                    n_words += len(part) if i % longest == 0 else 0
                    total += int(gain[part].sum()) if part else 0
                weight = total // n if n else 0
                rows.append((doc_id, n, n_words, weight, weight + gumbel_noise(doc_id, seed)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_features", "n_words", "weight", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_features long, n_words long, weight long, score long")


def _digits(values: DataFrame, column: str, descending: bool) -> list[Column]:
    """Digits of a bigint column, last first, that sort like the column; only as many as its range needs."""
    least, most = values.agg(F.min(column), F.max(column)).first()
    if least is None:
        return []
    bits = (most - least).bit_length()
    if most - least < 1 << 63:
        key = F.lit(most) - F.col(column) if descending else F.col(column) - F.lit(least)
    else:
        unsigned = F.col(column).bitwiseXOR(F.lit(-(1 << 63)))
        key = F.bitwise_not(unsigned) if descending else unsigned
    return [
        F.shiftrightunsigned(key, low).bitwiseAND(F.lit((1 << min(DIGIT_BITS, bits - low)) - 1)).cast("int")
        for low in range(0, bits, DIGIT_BITS)
    ]


def radix_rank(rows: DataFrame, keys: list[tuple[str, bool]], rank_col: str = "rank", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``rank_col``, 1 to n by bigint ``keys`` ``(column, descending)``, the most important first.

    Keys must not be null.  Rows with equal keys get different ranks.
    """
    rows = materialize(rows.withColumn("_at", F.monotonically_increasing_id()))
    digits = [digit for column, descending in reversed(keys) for digit in _digits(rows, column, descending)]
    for digit in digits or [F.lit(0)]:
        rows = materialize(_counting_pass(rows, digit, block_rows))
    return rows.withColumnRenamed("_at", rank_col)


def _counting_pass(rows: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """Move every row to its place by ``digit``; rows with equal digits keep their order."""
    cell = ["_digit", "_block"]
    placed = rows.withColumns({"_digit": digit, "_block": F.floor(F.col("_at") / F.lit(block_rows))})
    counts = placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"))
    # One row for each value of a digit.
    totals = counts.groupBy("_digit").agg(F.sum("_n").alias("_total"))
    below = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    smaller = totals.select("_digit", F.coalesce(F.sum("_total").over(below), F.lit(0)).alias("_smaller"))
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(F.broadcast(smaller), "_digit")
    within = F.row_number().over(Window.partitionBy(*cell).orderBy("_at"))
    moved = placed.withColumn("_within", within).join(offsets, cell)
    return moved.select(
        *[c for c in rows.columns if c != "_at"], (F.col("_smaller") + F.col("_earlier") + F.col("_within")).cast("long").alias("_at")
    )


def resample_documents(
    documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
    longest: int = RUN_WORDS, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``documents``, drawn towards ``target``'s texts.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down: those with the
    highest scores, equal ones by smaller ``doc_id``.  ``rank`` counts them from 1; all others have none.
    Null and empty texts have no features and weight 0.  Repeated rows are ranked one after the other, rows
    without id after those with the same score.  An empty target or corpus changes nothing but the weights.
    """
    gains = bucket_gains(bucket_counts(documents, longest=longest, buckets=buckets), bucket_counts(target, longest=longest, buckets=buckets))
    weighed = materialize(weigh_documents(documents, gains, longest, seed))
    eligible = F.col("n_words") >= min_words
    drawn = weighed.where(eligible).count() * percent // 100
    ranked = radix_rank(
        weighed.where(eligible).withColumns({"_no_id": F.col("doc_id").isNull().cast("long"), "_id": F.coalesce("doc_id", F.lit(0))}),
        [("score", True), ("_no_id", False), ("_id", False)],
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).union(
        weighed.where(~eligible).select(*columns, F.lit(None).cast("long"))
    )
