"""Nearest neighbours by inner product, as a block matrix join.

Queries and candidates are packed into blocks of vectors, and every query block meets every
candidate block in one tile.  A tile multiplies the vectors rounded to 8-bit integers.  The
rounding error of a product has a known bound, so all candidates that could be among the
nearest are kept; their products are recomputed from the original vectors in double precision.
Heaps of the best candidates are merged within each task, then between tasks.  The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.session import ship_code_by_value

# Vectors in a block.  Each side is copied once for each block of the other, so large blocks save copies.
QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 8192
# Queries multiplied at a time, which bounds the memory of a tile's products.
QUERY_SLICE = 512


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as integers from -127 to 127 and the scale of each (float32 holds such products exactly)."""
    scale = np.abs(vectors).max(axis=1) / 127
    return np.rint(vectors / scale[:, None]).astype(np.int8), scale


def _survivors(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Pairs (query row, candidate row) that may be among a query's ``k`` nearest of the tile."""
    q, q_scale = _rounded(queries)
    c, c_scale = _rounded(candidates)
    # At most 1,000 products of 127 * 127 are summed in float32 at a time, so each sum is exact.
    products = sum(
        (q[:, i : i + 1000].astype(np.float32) @ c[:, i : i + 1000].astype(np.float32).T).astype(np.float64)
        for i in range(0, q.shape[1], 1000)
    ) * np.outer(q_scale, c_scale)
    error = np.outer(q_scale / 2, np.abs(candidates).sum(axis=1))
    error += np.outer(np.abs(q.astype(np.float64)).sum(axis=1) * q_scale, c_scale / 2)
    error *= 1 + 1e-9
    products[own] = -np.inf
    floor = products - error
    if floor.shape[1] > k:
        floor = np.partition(floor, -k, axis=1)[:, -k, None]
    else:
        floor = np.full((len(queries), 1), -np.inf)
    return np.argwhere((products + error >= floor) & ~own)


def _tile_search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for tile in range(batch.num_rows):
                ids, vectors = [], []
                for side in ("queries", "candidates"):
                    rows = batch[side][tile].values
                    ids.append(rows.field("id").to_numpy())
                    vectors.append(rows.field("vector").flatten().to_numpy().astype(np.float64).reshape(len(rows), -1))
                for first in range(0, len(ids[0]), QUERY_SLICE):
                    query_ids, queries = (side[0][first : first + QUERY_SLICE] for side in (ids, vectors))
                    own = query_ids[:, None] == ids[1][None, :]
                    pairs = _survivors(queries, vectors[1], own, k)
                    scores = (queries[pairs[:, 0]] * vectors[1][pairs[:, 1]]).sum(axis=1)
                    for query, score, found in zip(query_ids[pairs[:, 0]].tolist(), scores.tolist(), ids[1][pairs[:, 1]].tolist()):
                        heap = best.setdefault(query, [])
                        if len(heap) < k:
                            heapq.heappush(heap, (score, -found))
                        elif heap[0] < (score, -found):
                            heapq.heapreplace(heap, (score, -found))
        rows = [(query, -found, score) for query, heap in best.items() for score, found in heap]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
            ["query_id", "vec_id", "score"],
        )

    return search


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors packed into about equal blocks of at most some ``rows``, apart for each dimension."""
    n = max(1, -(-vectors.count() // rows))
    block = F.pmod(F.xxhash64("id"), F.lit(n))
    return vectors.groupBy(F.size("vector").alias("dim"), block.alias(f"{name}_block")).agg(
        F.collect_list(F.struct("id", "vector")).alias(name)
    )


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors with the largest inner product.

    ``is_query`` marks the rows of ``vectors`` that are queries; all rows but the query's own id
    are candidates.  Equal scores go to the smaller id.  A query with fewer than ``k`` candidates
    gets them all.  Vectors that are null or zero or hold a null, NaN or infinity take no part, nor
    do rows without id; a row repeated whole counts once.  Only vectors of one dimension are compared.
    """
    ship_code_by_value()
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query")
    ).where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct()
    queries = _blocks(rows.where("is_query").drop("is_query"), QUERY_BLOCK, "queries")
    candidates = _blocks(rows.drop("is_query"), CANDIDATE_BLOCK, "candidates")
    # Both sides are copied once for each block of the other, so a tile is an equality join on its place.
    across = queries.select("dim", "queries_block").join(candidates.select("dim", "candidates_block"), "dim")
    tiles = across.join(queries, ["dim", "queries_block"]).join(candidates, ["dim", "candidates_block"])
    tiles = tiles.select("queries", "candidates", F.xxhash64("dim", "queries_block", "candidates_block").alias("_tile"))
    ranges = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = tiles.repartition(ranges, "_tile").select("queries", "candidates").mapInArrow(
        _tile_search(k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
