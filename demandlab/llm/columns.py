"""Column expressions the text operators share, all evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space (space and U+0009 to U+000D).
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_interval(bits: Column) -> Column:
    """A 64-bit hash as a double in (0, 1]."""
    return (F.shiftrightunsigned(bits, 11) + F.lit(1)) / F.lit(float(1 << 53))


def with_row_key(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``_id`` and ``_text_hash``, non-null join keys that tell rows apart by id and text.

    Rows equal in both are the same document and share every decision made by key.
    """
    return documents.withColumns(
        {
            "_id": F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))),
            "_text_hash": F.xxhash64(F.col(text_col)),
        }
    )


def join_spread(rows: DataFrame, keys: DataFrame, on: list[str], weight: str, split: list[str]) -> DataFrame:
    """``rows`` joined with the ``keys`` they have, where one key may stand in a large share of all rows.

    ``keys`` is a written table with one row for each key and, in ``weight``, how many rows have it.
    Rows of a key with more than its even share of a shuffle partition are dealt over several partitions by
    their ``split`` columns, and the key is sent to each.  There can be no more such keys than partitions,
    which bounds the table of them that every task gets.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = keys.agg(F.sum(weight)).first()[0] or 0
    share = max(total / parts, 1.0)
    hot = keys.where(F.col(weight) > share).select(*on, F.ceil(F.col(weight) / F.lit(share)).cast("int").alias("_pieces"))
    piece = F.coalesce(F.pmod(F.hash(*split), F.col("_pieces")), F.lit(0))
    dealt = rows.join(F.broadcast(hot), on, "left").withColumn("_piece", piece).drop("_pieces")
    last = F.greatest(F.ceil(F.col(weight) / F.lit(share)), F.lit(1)).cast("int") - 1
    return dealt.join(keys.withColumn("_piece", F.explode(F.sequence(F.lit(0), last))), [*on, "_piece"]).drop("_piece")
