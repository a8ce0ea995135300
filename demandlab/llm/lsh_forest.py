"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's signature is read in several orders, one for each tree of the forest, and every tree sorts
all documents by theirs.  The longer the prefix that two documents share there, the more alike they are
likely to be, so a document's neighbours in the sorted order are its candidates.  How deep a shared prefix
has to be adapts to the region: where few documents begin alike all of them are compared, and in a dense
region only those that agree further.  Sorting also spreads a region of any size over many tasks.

Candidates are confirmed on their full shingle sets.  Documents that earlier links already connect are not
compared again, so a large group of copies costs a few comparisons for each member.  In a large group, copies
may resemble their common original only and not each other, and too many of them lie between the two in every
order.  So the documents with the most links in a region, its hubs, are compared with all others of the region.

At a similarity of 0.8 two documents share the least prefix in a tree with probability 0.41, and in none of
24 trees with probability 0.000003.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.llm.columns import with_row_key
from demandlab.llm.near_duplicates import class_counts, components, shingle_sets
from demandlab.llm.words import mix, read_words
from demandlab.operators.ordering import global_order
from demandlab.session import materialize, ship_code_by_value

SHINGLE_WORDS = 4
PERCENT = 80
TREES = 24
# 16-bit minima in the prefix that a region of a tree shares; each tree begins its order with its own.
PREFIX = 4
# A tree goes on with the prefix of the tree this far on.
NEXT_TREE = 7
# How many trees are searched, and how far on each side, one pass after the other.
PASSES = ((4, 1), (TREES, 1), (TREES, 32))
BLOCK_ROWS = 4096
# How many documents of a region are compared with all others of it.
HUBS = 8
# One bit of every minimum makes a sketch of 96 bits.  Pairs that differ in more of them than this are dropped
# unseen: at a similarity of 0.8 that is more than five standard deviations above the mean of 10.
MOST_DIFFERENT = 25
# Shingles are dealt into this many classes.  Two sets differ in at least as many shingles as there are
# classes where one has an odd number and the other an even one, so pairs beyond the threshold go for certain.
CLASSES = 256


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash signatures, ``TREES * PREFIX`` minima of 64 mixed bits, of sets that stand one after the other."""
    factors = mix(np.arange(1, TREES * PREFIX + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(first) - 1, len(factors)), np.uint64)
    for i, factor in enumerate(factors):
        out[:, i] = mix(np.minimum.reduceat((hashes ^ (factor >> np.uint64(7))) * factor, first[:-1]))
    return out


def _describe(shingle: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: set size, an id of the set, the prefix of each tree, the sketch and which classes are odd."""
        for batch in batches:
            for words in read_words(batch["text"], fold_case=True):
                hashes, first = shingle_sets(words, shingle)
                n = np.diff(first)
                filled = np.flatnonzero(n)
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
                node = mix(total[first[1:]] - total[first[:-1]])
                minima = np.zeros((len(n), TREES * PREFIX), np.uint64)
                if len(filled):
                    minima[filled] = signatures(hashes, np.append(first[filled], len(hashes)))
                prefixes = (minima >> np.uint64(48)).astype(np.uint16).view(np.int64).ravel()
                bits = np.zeros((len(n), 128), bool)
                bits[:, : minima.shape[1]] = minima & np.uint64(1)
                sketch = np.packbits(bits, axis=1).view(np.int64)
                odd = np.packbits(class_counts(hashes, np.repeat(np.arange(len(n)), n), len(n), CLASSES) & 1).view(np.int64)
                rows = batch.slice(words.rows.start, len(n))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["_id"], rows["_text_hash"], pa.array(n.astype(np.int64)), pa.array(node.view(np.int64), mask=n == 0),
                     pa.ListArray.from_arrays(pa.array((np.arange(len(n) + 1) * TREES).astype(np.int32)), pa.array(prefixes)),
                     pa.array(sketch[:, 0].copy()), pa.array(sketch[:, 1].copy()),
                     pa.ListArray.from_arrays(pa.array((np.arange(len(n) + 1) * (CLASSES // 64)).astype(np.int32)), pa.array(odd))],
                    ["doc_id", "_id", "_text_hash", "n_shingles", "node", "prefixes", "sketch1", "sketch2", "odd"],
                )

    return describe


def _sets(shingle: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch["text"], fold_case=True):
                hashes, first = shingle_sets(words, shingle)
                shingles = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["node"].slice(words.rows.start, len(first) - 1), shingles], ["node", "shingles"])

    return sets


def grow_forest(nodes: DataFrame) -> DataFrame:
    """All trees side by side: a row for each tree and node that begins like another, with its ``place`` in the order."""
    leaf = F.posexplode("prefixes").alias("tree", "prefix")
    leaves = nodes.select("node", "n_shingles", "sketch1", "sketch2", "odd", "prefixes", leaf).withColumn(
        "further", F.get("prefixes", (F.col("tree") + F.lit(NEXT_TREE)) % F.lit(TREES))
    )
    shared = leaves.groupBy("tree", "prefix").count().where("count > 1")
    crowded = leaves.drop("prefixes").join(shared, ["tree", "prefix"], "left_semi")
    return global_order(crowded, [F.col(c) for c in ("tree", "prefix", "further", "node")], rank_col="place")


def forest_neighbours(forest: DataFrame, families: DataFrame | None, neighbours: int, percent: int = PERCENT) -> DataFrame:
    """Distinct pairs ``(a, b, different)`` of nodes at most ``neighbours`` places apart that may be linked.

    Nodes of one family in ``families`` ``(node, family)`` make no pair.
    """
    if families is None:
        forest = forest.withColumn("family", F.lit(None).cast("long"))
    else:
        forest = forest.join(families, "node", "left")
    # The first rows of a block also close the block before, so that no neighbours are parted.
    block = F.floor(F.col("place") / F.lit(BLOCK_ROWS))
    blocks = F.when(F.col("place") % F.lit(BLOCK_ROWS) < neighbours, F.array(block, block - F.lit(1))).otherwise(F.array(block))
    along = Window.partitionBy("_block").orderBy("place").rowsBetween(1, neighbours)
    same_region = lambda o: (o["tree"] == F.col("tree")) & (o["prefix"] == F.col("prefix"))
    following = F.collect_list(F.struct("tree", "prefix", *_NODE)).over(along)
    rows = forest.withColumn("_block", F.explode(blocks)).withColumn("_others", following)
    return _pairs(rows, lambda o: same_region(o) & _may_link(o, percent))


def hub_neighbours(forest: DataFrame, families: DataFrame, links: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Distinct pairs ``(a, b, different)`` of a region's hubs and its other nodes that may be linked.

    Only regions too large for ``forest_neighbours`` to compare all their nodes are searched.  A hub is a node with
    many ``links``; nodes of one family make no pair.
    """
    region = ["tree", "prefix"]
    large = forest.groupBy(*region).count().where(F.col("count") > PASSES[-1][1] + 1).select(*region)
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    linked = forest.join(large, region, "left_semi").join(degrees, "node").join(families, "node")
    first = Window.partitionBy(*region).orderBy(F.desc("degree"), "node")
    hubs = linked.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= HUBS).groupBy(*region).agg(
        F.collect_list(F.struct(*_NODE)).alias("_others")
    )
    return _pairs(forest.join(families, "node", "left").join(hubs, region), lambda o: (o["node"] != F.col("node")) & _may_link(o, percent))


_NODE = ("family", "node", "n_shingles", "sketch1", "sketch2", "odd")


def _different(other: Column) -> Column:
    return sum(F.bit_count(F.col(c).bitwiseXOR(other[c])) for c in ("sketch1", "sketch2"))


def _may_link(other: Column, percent: int) -> Column:
    """Whether the row's node and ``other`` are of two families and can be alike enough."""
    sizes = [F.col("n_shingles"), other["n_shingles"]]
    unshared = sum(F.bit_count(F.get("odd", F.lit(i)).bitwiseXOR(F.get(other["odd"], F.lit(i)))) for i in range(CLASSES // 64))
    return (
        ~F.coalesce(other["family"] == F.col("family"), F.lit(False))
        & (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (_different(other) <= MOST_DIFFERENT)
        & (unshared * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent))
    )


def _pairs(rows: DataFrame, wanted: Callable[[Column], Column]) -> DataFrame:
    """Distinct pairs of each row's node and those of its ``_others`` that are ``wanted``."""
    found = F.transform(F.filter("_others", wanted), lambda o: F.struct(o["node"].alias("other"), _different(o).alias("different")))
    pairs = rows.select("node", F.explode(found).alias("o"))
    return pairs.select(F.least("node", "o.other").alias("a"), F.greatest("node", "o.other").alias("b"), "o.different").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are alike enough."""
    sides = [sets.select(F.col("node").alias(k), F.col("shingles").alias(f"s_{k}")) for k in "ab"]
    both = F.size(F.array_intersect("s_a", "s_b"))
    return materialize(
        pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b")
        .select("a", "b", both.alias("both"), (F.size("s_a") + F.size("s_b")).alias("sum"))
        .where(F.col("both") * 100 >= (F.col("sum") - F.col("both")) * percent).select("a", "b")
    )


def forest_duplicates(documents: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents``.

    Two documents are linked when their sets of ``shingle``-word runs, A-Z read as a-z, have a Jaccard
    similarity of ``percent`` or more; a component is what links connect, named by its least ``doc_id``,
    whose row is kept.  A document with fewer words is one run; one without words or text has none, is
    linked with nothing and kept.  Documents with equal sets are compared once.  Rows without id take part; a
    component of such rows alone has a null id and ``kept`` is null.
    """
    ship_code_by_value()
    texts = with_row_key(documents.select("doc_id", "text"))
    schema = "doc_id long, _id long, _text_hash long, n_shingles long, node long, prefixes array<long>, sketch1 long, sketch2 long, odd array<long>"
    described = materialize(texts.mapInArrow(_describe(shingle), schema))
    nodes = described.where(F.col("node").isNotNull()).groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("n_shingles", "prefixes", "sketch1", "sketch2", "odd")], F.min(F.struct("_id", "_text_hash")).alias("_row")
    )
    forest = materialize(grow_forest(nodes))
    rows = nodes.join(forest.select("node").distinct(), "node", "left_semi").select("node", "_row.*")
    sets = materialize(
        texts.join(rows, ["_id", "_text_hash"]).dropDuplicates(["node"]).select("node", "text").mapInArrow(_sets(shingle), "node long, shingles array<long>")
    )

    # Direct neighbours in a few trees connect most of a group, those in all trees most of the rest.  Further
    # neighbours are compared only where this has not connected them yet.
    links, families = None, None
    for trees, neighbours in PASSES:
        near = forest_neighbours(forest.where(F.col("tree") < trees), families, neighbours, percent)
        found = _confirmed(near, sets, percent)
        links = found if links is None else links.union(found)
        families = components(links)
    # Links found by a hub may make other hubs, so the search goes on while it finds any.
    while not (found := _confirmed(hub_neighbours(forest, families, links, percent), sets, percent)).isEmpty():
        links = links.union(found)
        families = components(links)

    labelled = described.select("doc_id", "n_shingles", "node").join(families, "node", "left").withColumn("family", F.coalesce("family", "node"))
    named = labelled.where(F.col("family").isNotNull()).groupBy("family").agg(F.min("doc_id").alias("_least"))
    component = F.when(F.col("family").isNull(), F.col("doc_id")).otherwise(F.col("_least"))
    return labelled.join(named, "family", "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
