"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's word
shingles.  The sketch of a union is the ``k`` smallest of both sketches together, so
parts of a text or corpus are sketched apart and merged.  Two sketches estimate how
alike their texts are, how much of one lies in the other, and how many distinct
shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlab.llm.columns import GAP, let

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, k: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> Column:
    """Bottom-``k`` sketch of a text; shorter texts count as one shingle, empty and null ones have none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != F.lit(""))

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - F.lit(shingle - 1), F.lit(1)))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, F.lit(shingle))))
        )

    return F.slice(F.sort_array(F.array_distinct(let(words, hashes))), 1, k)


def merge_sketches(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of what two sketches describe."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two sketches; exact while both sets fit; 1 for two empty ones."""
    return let(
        merge_sketches(a, b, k),
        lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
        ),
    )


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    span = (F.get(a, F.lit(k - 1)).cast("double") + F.lit(float(1 << 63))) / F.lit(float(1 << 64))
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(F.lit(float(k - 1)) / span)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share (0 to 1) of ``a``'s shingles that ``b`` has too; 1 when ``a`` has none."""
    shared = resemblance(a, b, k) * distinct_shingles(merge_sketches(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def sketch_text(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
