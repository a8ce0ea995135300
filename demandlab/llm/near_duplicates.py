"""Exact Jaccard join of documents on their word shingles, by pivots in the metric space.

One minus the Jaccard similarity is a metric, so distances to pivots bound the distance of two
documents.  Whole documents make poor pivots for a corpus at large: nearly all others are at
distance 1 from any of them.  The join therefore goes from small pivots to large ones:

1. Pivots of a single shingle.  Each opens a region of the documents that have it.  A document
   within the threshold of another can miss only so many of its shingles, so it is replicated into
   the regions of that many leading shingles plus one, in an order shared by all documents, and
   meets every partner in some region.  Shingles that many documents have come last in the order.
2. Pivots of a fixed share of all shingles each.  By the triangle inequality, two documents' counts in
   these classes bound how many shingles they share; pairs that cannot reach the threshold go.
3. What is left are families of documents that resemble each other.  Inside a family, documents are
   pivots: each is compared exactly with those that the bound does not exclude, and every document
   found becomes a pivot for the rest, until all that are linked are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.llm.columns import let, with_row_key
from demandlab.llm.words import Words, mix, read_words
from demandlab.session import materialize, ship_code_by_value

SHINGLE_WORDS = 5
PERCENT = 80
CLASSES = 64
# Documents of more shingles than this are told apart by finer classes as well.
LONG = 1000
FINE_CLASSES = 1024
# A shingle of more documents than this, beyond what chance puts on its mark, is frequent: it is put
# last in the order.  A region that it opens and that has more documents than ``REGION_PAIRS`` is
# taken together through one pivot instead of pair by pair.
FREQUENT = 64
REGION_PAIRS = 16
# Size of the table of marks, and of the blocks in which it is added up.  A mark that two shingles
# share only changes the order, which may be any, so the result does not depend on the size.
MARKS = 1 << 20
MARK_BLOCK = 1 << 12


def _needed(n, percent: int):
    """Least number of shingles a document of ``n`` shares with a partner."""
    return -(-n * percent // 100)


def shingle_sets(words: Words, shingle: int, marked: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a slice's texts, one text after the other, and where each text's begin.

    A text with fewer words than a shingle is one shingle.  Within a text, unmarked hashes come first,
    each part in ascending order.
    """
    sizes = np.diff(words.first)
    runs = words.runs(shingle)
    at = np.flatnonzero(words.within_text(shingle)) if len(runs) else np.empty(0, np.int64)
    hashes, text = [runs[at]], [np.searchsorted(words.first, at, "right") - 1]
    for n in range(1, shingle):
        short = np.flatnonzero(sizes == n)
        if len(short):
            hashes.append(words.runs(n)[words.first[short]])
            text.append(short)
    hashes, text = np.concatenate(hashes), np.concatenate(text)
    late = marked[(hashes % np.uint64(MARKS)).astype(np.int64)] if marked is not None else np.zeros(len(hashes), bool)
    order = np.lexsort((hashes, late, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(sizes) + 1))


def class_counts(hashes: np.ndarray, text: np.ndarray, n: int, classes: int) -> np.ndarray:
    """For each of ``n`` texts how many of its shingles fall into each class; classes divide the hash range evenly."""
    which = (hashes >> np.uint64(64 - (classes - 1).bit_length())).astype(np.int64)
    return np.bincount(text * classes + which, minlength=n * classes).astype(np.int32)


def _describe(shingle: int, percent: int, marked: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: set size, an id of the set, its leading shingles and its counts by class."""
        for batch in batches:
            for words in read_words(batch["text"], fold_case=True):
                hashes, first = shingle_sets(words, shingle, marked)
                n = np.diff(first)
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
                node = mix(total[first[1:]] - total[first[:-1]])
                text = np.repeat(np.arange(len(n)), n)
                classes = class_counts(hashes, text, len(n), CLASSES)
                long = np.flatnonzero(n > LONG)
                fine = class_counts(hashes, text, len(n), FINE_CLASSES).reshape(len(n), -1)[long].ravel()
                fine_at = np.concatenate([[0], np.cumsum(n > LONG)]) * FINE_CLASSES
                lead = np.where(n > 0, n - _needed(n, percent) + 1, 0)
                leads = np.arange(len(hashes)) - first[text] < lead[text]
                leading = hashes[leads]
                late = marked[(leading % np.uint64(MARKS)).astype(np.int64)]
                early = lead - np.bincount(text[leads], weights=late, minlength=len(n)).astype(np.int64)
                rows = batch.slice(words.rows.start, len(n))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["_id"], rows["_text_hash"], pa.array(n.astype(np.int64)),
                     pa.array(node.view(np.int64), mask=n == 0),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lead)]).astype(np.int32)), pa.array(leading.view(np.int64))),
                     pa.array(early.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array((np.arange(len(n) + 1) * CLASSES).astype(np.int32)), pa.array(classes)),
                     pa.ListArray.from_arrays(pa.array(fine_at.astype(np.int32)), pa.array(fine))],
                    ["doc_id", "_id", "_text_hash", "n_shingles", "node", "leading", "early", "classes", "fine"],
                )

    return describe


_DESCRIBED = "doc_id long, _id long, _text_hash long, n_shingles long, node long, leading array<long>, early int, classes array<int>, fine array<int>"


def _tally(shingle: int):
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents counted by the mark of each of their shingles, one table for each task, in blocks."""
        total = np.zeros(MARKS, np.int64)
        for batch in batches:
            for words in read_words(batch["text"], fold_case=True):
                hashes, _ = shingle_sets(words, shingle)
                total += np.bincount((hashes % np.uint64(MARKS)).astype(np.int64), minlength=MARKS)
        yield _blocks_of(enumerate(total.reshape(-1, MARK_BLOCK)))

    return tally


def _blocks_of(blocks) -> pa.RecordBatch:
    blocks = list(blocks)
    kinds = (pa.int32(), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array([b[i] for b in blocks], kind) for i, kind in enumerate(kinds)], ["block", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            sums[block] = sums.get(block, 0) + counts.values.to_numpy()
    yield _blocks_of(sums.items())


def _frequent(texts: DataFrame, shingle: int) -> np.ndarray:
    """Marks that clearly more documents have than the average mark: a table of fixed size, over all texts."""
    schema = "block int, counts array<long>"
    tallies = texts.select("text").mapInArrow(_tally(shingle), schema)
    ranges = min(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), MARKS // MARK_BLOCK)
    total = tallies.repartition(ranges, "block").mapInArrow(_add_up, schema).toArrow().sort_by("block")
    counts = total["counts"].combine_chunks().flatten().to_numpy()
    if not len(counts):
        return np.zeros(MARKS, bool)
    return counts > counts.mean() + 8 * np.sqrt(counts.mean()) + FREQUENT


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets with these counts by class can share enough: in no class more than the lesser count."""
    total = lambda counts: F.aggregate(counts, F.lit(0).cast("long"), lambda t, x: t + x)
    shared = total(F.zip_with(a, b, lambda x, y: F.least(x, y)))
    return let(shared, lambda most: most * 100 >= (total(F.col(a)) + total(F.col(b)) - most) * percent)


def _region_edges(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets that share a region and may be linked.

    Regions of frequent shingles hold documents made of little else, which resemble each other; where
    they are large, all are taken together through one pivot.
    """
    members = nodes.select(F.posexplode("leading").alias("i", "s"), "early", "node", F.col("n_shingles").alias("n")).select(
        "s", (F.col("i") >= F.col("early")).alias("late"), "node", "n"
    )
    region = Window.partitionBy("s")
    # Most shingles stand in one document only; what is left is small and read twice.
    shared = materialize(
        members.withColumns({"size": F.count(F.lit(1)).over(region), "pivot": F.min("node").over(region)}).where("size > 1")
    )
    dense = F.col("late") & (F.col("size") > REGION_PAIRS)
    small = shared.where(~dense).groupBy("s").agg(F.sort_array(F.collect_list(F.struct("node", "n"))).alias("m"))
    pair = F.explode(
        F.flatten(F.transform("m", lambda x, i: F.transform(F.slice("m", i + 2, F.size("m")), lambda y: F.struct(x.alias("x"), y.alias("y")))))
    )
    close = F.least("p.x.n", "p.y.n") * 100 >= F.greatest("p.x.n", "p.y.n") * percent
    pairs = small.select(pair.alias("p")).where(close).select(F.col("p.x.node").alias("a"), F.col("p.y.node").alias("b")).distinct()
    sides = [nodes.select(F.col("node").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("classes").alias(f"c_{k}")) for k in "ab"]
    bounded = pairs.join(sides[0], "a").join(sides[1], "b").where(_may_link("c_a", "c_b", percent)).select("a", "b", "n_a", "n_b")
    fine = nodes.where(F.size("fine") > 0)
    sides = [fine.select(F.col("node").alias(k), F.col("fine").alias(f"f_{k}")) for k in "ab"]
    both_long = (F.col("n_a") > LONG) & (F.col("n_b") > LONG)
    long = bounded.where(both_long).join(sides[0], "a").join(sides[1], "b").where(_may_link("f_a", "f_b", percent))
    possible = bounded.where(~both_long).select("a", "b").union(long.select("a", "b"))
    large = shared.where(dense & (F.col("node") != F.col("pivot"))).select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    return possible.union(large).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, family)`` of an undirected graph ``(a, b)``; ``family`` is the least node reachable.

    Each round takes the least label among the neighbours and then that label's own label, so long
    chains shorten quickly.  Every round is written to the shared checkpoint folder.
    """
    both = materialize(edges.union(edges.select("b", "a")))
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("family")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("family").alias("_near"))
        lower = labels.join(near, "node").select("node", F.col("family").alias("_old"), F.least("family", "_near").alias("_label"))
        jump = labels.select(F.col("node").alias("_label"), F.col("family").alias("_next"))
        moved = materialize(lower.join(jump, "_label", "left").select("node", "_old", F.least("_label", "_next").alias("family")))
        labels = moved.select("node", "family")
        if moved.where(F.col("family") != F.col("_old")).isEmpty():
            return labels


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of ascending hashes the index of the first set it is linked with, directly or through others.

    Every set found is in turn the pivot for those not found yet.
    """
    n = np.array([len(s) for s in sets])
    counts = np.stack([class_counts(s, np.zeros(len(s), np.int64), 1, FINE_CLASSES) for s in sets])
    label, left = np.full(len(sets), -1), np.arange(len(sets))
    for start in range(len(sets)):
        if label[start] >= 0:
            continue
        label[start], queue = start, [start]
        while queue:
            pivot = queue.pop()
            left = left[label[left] < 0]
            near = left[np.minimum(n[left], n[pivot]) * 100 >= np.maximum(n[left], n[pivot]) * percent]
            most = np.minimum(counts[near], counts[pivot]).sum(axis=1)
            for other in near[most * 100 >= (n[near] + n[pivot] - most) * percent].tolist():
                own, its = sets[pivot], sets[other]
                both = np.count_nonzero(own[np.minimum(np.searchsorted(own, its), len(own) - 1)] == its)
                if both * 100 >= (n[pivot] + n[other] - both) * percent:
                    label[other] = start
                    queue.append(other)
    return label


def _link_families(shingle: int, percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by family; one family's sets are held at a time."""
        family, nodes, sets = None, [], []

        def close() -> pa.RecordBatch:
            label = linked(sets, percent)
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([nodes[i] for i in label], pa.int64())], ["node", "component"])

        for batch in batches:
            families, ids = batch["family"].to_pylist(), batch["node"].to_pylist()
            for words in read_words(batch["text"], fold_case=True):
                hashes, first = shingle_sets(words, shingle)
                for i, row in enumerate(range(words.rows.start, words.rows.stop)):
                    if families[row] != family and nodes:
                        yield close()
                        nodes, sets = [], []
                    family = families[row]
                    nodes.append(ids[row])
                    sets.append(hashes[first[i] : first[i + 1]].copy())
        if nodes:
            yield close()

    return link


def jaccard_components(documents: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id, component, _id, _text_hash)`` for every row of ``documents``.

    Two documents are linked when their sets of ``shingle``-word runs, A-Z read as a-z, have a Jaccard
    similarity of ``percent`` or more; a component is what links connect, named by its least ``doc_id``.
    A document with fewer words is one run; one without words or text has none and is linked with
    nothing.  Documents with equal sets are compared once.  Rows without id take part; a component of
    such rows alone has a null id.  ``component`` tells all components apart and is null without words.
    """
    ship_code_by_value()
    texts = with_row_key(documents.select("doc_id", "text"))
    marked = _frequent(texts, shingle)
    described = materialize(texts.mapInArrow(_describe(shingle, percent, marked), _DESCRIBED))
    nodes = described.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("leading").alias("leading"), F.first("early").alias("early"), F.first("classes").alias("classes"), F.first("fine").alias("fine")
    )
    families = components(_region_edges(nodes, percent))

    chosen = described.join(families, "node").groupBy("node").agg(
        F.first("family").alias("family"), F.min(F.struct("_id", "_text_hash")).alias("_row")
    ).select("node", "family", "_row.*")
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    linked_nodes = materialize(
        texts.join(chosen, ["_id", "_text_hash"]).select("family", "node", "text").dropDuplicates(["node"])
        .repartition(ranges, "family").sortWithinPartitions("family", "node")
        .mapInArrow(_link_families(shingle, percent), "node long, component long")
    )
    labelled = described.select("doc_id", "n_shingles", "node", "_id", "_text_hash").join(linked_nodes, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    named = labelled.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(named, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "component", "_id", "_text_hash"
    )
