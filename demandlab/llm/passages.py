"""Removing passages that occur more than once anywhere in a corpus.

A passage is repeated when a window of ``window`` words starts with the same words at another
place, in the same document or another.  Windows are found by levels.  The first level counts
short runs of words, and of those only the least in every window; where such a run is unique,
no window around it can repeat.  Windows around repeated runs alone go on to runs of twice the
length, until none are left or the runs are whole windows.  Most of a corpus ends at the first
level, so few windows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.llm.columns import join_spread, with_row_key
from demandlab.llm.words import Words, read_words
from demandlab.session import materialize, ship_code_by_value

WINDOW_WORDS = 35
# The first level's runs have at least this many words: shorter ones repeat by chance everywhere.
SHORTEST_RUN = 8
_KEY = ["_id", "_text_hash"]


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest (``pick``) of every ``width`` neighbours, by doubling the width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def run_lengths(window: int) -> list[int]:
    """Lengths of the levels before whole windows, each at least half of the next; at least one."""
    lengths = [(window + 1) // 2]
    while (lengths[0] + 1) // 2 >= SHORTEST_RUN:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _least_runs(words: Words, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``length`` words of a slice, and for each window the least hash among its runs.

    Windows that leave their text get 0, which no run has.
    """
    runs = np.maximum(words.runs(length), np.uint64(1))
    inside = words.within_text(window)
    if not len(inside):
        return runs, np.empty(0, np.uint64)
    return runs, np.where(inside, _sliding(runs, window - length + 1, np.minimum), np.uint64(0))


def _with_survivors(batch: pa.RecordBatch, window: int, length: int) -> Iterator[tuple[Words, np.ndarray]]:
    """Slices of texts with a mark at each window whose least run of ``length`` words is in the text's ``runs``."""
    sizes = batch["runs"].value_lengths().to_numpy(zero_copy_only=False)
    values = batch["runs"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    upto = np.concatenate([[0], np.cumsum(sizes)])
    for words in read_words(batch["text"]):
        own = values[upto[words.rows.start] : upto[words.rows.stop]]
        yield words, np.isin(_least_runs(words, window, length)[1], own)


def _runs(window: int, length: int, before: int | None = None):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's least runs of ``length`` words with the number of places (1, or 2 for more) they stand at.

        After a level of ``before`` words, only windows that it left count, and copies of the text are places too.
        """
        for batch in batches:
            slices = ((w, None) for w in read_words(batch["text"])) if before is None else _with_survivors(batch, window, before)
            for words, left in slices:
                runs, least = _least_runs(words, window, length)
                if left is not None:
                    least = np.where(left, least, np.uint64(0))
                if not least.any():
                    continue
                width = window - length + 1
                edge = np.zeros(width - 1, np.uint64)
                chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum)[: len(runs)] == runs)
                text = np.searchsorted(words.first, chosen, "right") - 1
                found = np.empty(len(chosen), [("text", np.int64), ("run", np.uint64)])
                found["text"], found["run"] = text, runs[chosen]
                found, places = np.unique(found, return_counts=True)
                rows = pa.array(found["text"] + words.rows.start)
                if before is not None:
                    places = places * batch["copies"].take(rows).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"].take(rows), batch["_text_hash"].take(rows), pa.array(found["run"].view(np.int64)),
                     pa.array(np.minimum(places, 2).astype(np.int32))],
                    ["_id", "_text_hash", "run", "places"],
                )

    return emit


def _windows(window: int, before: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Both 64-bit hashes of every window that the last level, of ``before`` words, left."""
        for batch in batches:
            for words, left in _with_survivors(batch, window, before):
                at = np.flatnonzero(left)
                text = np.searchsorted(words.first, at, "right") - 1
                rows = pa.array(text + words.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"].take(rows), batch["_text_hash"].take(rows), batch["copies"].take(rows),
                     pa.array((at - words.first[text]).astype(np.int32)),
                     pa.array(words.runs(window)[at].view(np.int64)), pa.array(words.runs(window, 1)[at].view(np.int64))],
                    ["_id", "_text_hash", "copies", "start", "h1", "h2"],
                )

    return emit


def _cut(window: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each text that no repeated window covers."""
        for batch in batches:
            starts, whole = batch["starts"].to_pylist(), batch["copies"].to_numpy(zero_copy_only=False) > 1
            n_words, n_removed, kept = [], [], []
            for words in read_words(batch["text"]):
                data = words.data.tobytes()
                for i, row in enumerate(range(words.rows.start, words.rows.stop)):
                    lo, hi = words.first[i], words.first[i + 1]
                    n = int(hi - lo)
                    step = np.zeros(n + 1, np.int32)
                    if whole[row] and n >= window:
                        step[0] = 1
                    elif starts[row]:
                        at = np.asarray(starts[row])
                        np.add.at(step, at, 1)
                        np.add.at(step, at + window, -1)
                    left = np.flatnonzero(np.cumsum(step[:-1]) == 0) + lo
                    n_words.append(n)
                    n_removed.append(n - len(left))
                    kept.append(b" ".join([data[a:b] for a, b in zip(words.start[left].tolist(), words.end[left].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return emit


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``: each text without the words of repeated windows.

    All windows are judged on the input.  Kept words are joined by one space.  Null texts have no
    words; texts shorter than the window lose nothing.  Every row is a document: rows repeated
    whole lose all their windows, as copies do.  Identical texts are compared once.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    ship_code_by_value()
    texts = with_row_key(documents.select("doc_id", "text")).select("doc_id", *_KEY, F.coalesce("text", F.lit("")).alias("text"))
    # Texts are told apart by 128 bits: at 64, two of some billions of texts would pass for copies.
    ids = texts.withColumn("_second_hash", F.xxhash64(F.lit(1), "text")).groupBy(*_KEY, "_second_hash").agg(F.count(F.lit(1)).alias("rows"))
    alike = ids.groupBy("_text_hash", "_second_hash").agg(F.min("_id").alias("_first_id"), F.sum("rows").alias("copies"))
    copies = materialize(
        ids.join(alike, ["_text_hash", "_second_hash"]).select(*_KEY, "copies", (F.col("_id") == F.col("_first_id")).alias("first"))
    )

    # All joins take the same columns of ``texts``, so that one plan shuffles them once.
    survivors, before = None, None
    for length in run_lengths(window):
        rows = texts if survivors is None else texts.join(survivors, _KEY)
        runs = rows.mapInArrow(_runs(window, length, before), "_id long, _text_hash long, run long, places int")
        if survivors is not None:
            runs = materialize(runs)
        repeated = materialize(runs.groupBy("run").agg(F.sum("places").alias("n"), F.count(F.lit(1)).alias("rows")).where("n > 1"))
        kept = join_spread(runs, repeated, ["run"], "rows", _KEY).groupBy(*_KEY).agg(F.collect_set("run").alias("runs"))
        survivors, before = materialize(kept.join(copies.where("first").drop("first"), _KEY)), length

    schema = "_id long, _text_hash long, copies long, start int, h1 long, h2 long"
    windows = materialize(texts.join(survivors, _KEY).mapInArrow(_windows(window, before), schema))
    repeated = materialize(windows.groupBy("h1", "h2").agg(F.sum("copies").alias("places"), F.count_if(F.col("copies") == 1).alias("rows")).where("places > 1"))
    found = (
        join_spread(windows.where("copies = 1").drop("copies"), repeated, ["h1", "h2"], "rows", [*_KEY, "start"])
        .groupBy(*_KEY)
        .agg(F.collect_list("start").alias("starts"))
    )
    decided = copies.where((F.col("copies") > 1) | F.col("first")).drop("first").join(found, _KEY, "left")
    return texts.join(decided, _KEY).mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept_text string")
