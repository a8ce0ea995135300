"""Repairing the turn structure of conversations.

A well-formed conversation is empty, or pairs of a user and an assistant turn after at most one
system turn.  Turns are aligned to such a string of roles by the cheapest edits: a turn is kept,
given another role or deleted, and empty turns are inserted.  The alignment is that of Wagner and
Fischer, against every feasible length of the alternating string.  A first, simple repair bounds the
cost, and with it how far the lengths of both sides may drift apart, so only a band of the cost table
is filled.  Of equally cheap repairs the one whose edits come first in the alphabet is taken.

Conversations of any length are aligned in pieces of about a hundred turns, on as many tasks.  A piece is
solved for every role that may stand before and after it, and the solutions are then put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.operators.ordering import global_order
from demandlab.session import materialize, ship_code_by_value

PIECE_TURNS = 128
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
VISIBLE = r"[^\x20\x09-\x0D]"
COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"
LEGAL = frozenset(("su", "ua", "au"))
# The role before or after a piece: none yet, the system turn, a user's, an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# A turn as one letter: its role's initial, upper case if its text is cut off; or one that has to go.
REQUIRED = "-"


def _letter(left: int, last: str) -> str:
    """The first of the ``left`` remaining letters of an alternating string that ends in ``last``."""
    return last if left % 2 else ("a" if last == "u" else "u")


def _simple_repair(turns: str, wanted: str) -> int:
    """Cost of a repair that only inserts turns and changes roles, whatever role has to follow."""
    cost = 0
    for turn in turns:
        cost += 0 if turn == wanted else INSERT if turn in "ua" else REROLE
        if turn == wanted or turn not in "ua":
            wanted = _letter(2, wanted)
    return cost + INSERT


class _Alignment:
    """Cheapest edits of a piece's turns, costs counted above what every repair has to pay."""

    def __init__(self, codes: str):
        kept = [i for i, code in enumerate(codes) if code != REQUIRED]
        self.turns = "".join(codes[i] for i in kept).lower()
        self.delete = [DELETE - TRUNCATED * codes[i].isupper() for i in kept]
        # Turns that have to go before each of the others, and after the last.
        self.gone = [b - a - 1 for a, b in pairwise([-1, *kept, len(codes)])]
        self.due = DELETE * sum(self.gone) + TRUNCATED * sum(codes[i].isupper() for i in kept)
        bound = max(_simple_repair(self.turns, wanted) for wanted in "ua")
        # Each turn more or less than letters left costs at least this much.
        self.band = bound // min(INSERT, DELETE - TRUNCATED) + 2
        self.costs = {last: self._fill(last) for last in "ua"}

    def _fill(self, last: str) -> list[dict[int, int]]:
        """``costs[i][n]``: least cost of aligning the turns from ``i`` on to the last ``n`` letters."""
        n = len(self.turns)
        costs = [{left: INSERT * left for left in range(self.band + 1)}]
        for i in range(n - 1, -1, -1):
            after, row, never = costs[-1], {}, 1 << 60
            for left in range(max(0, n - i - self.band), n - i + self.band + 1):
                least = after.get(left, never) + self.delete[i]
                if left:
                    change = 0 if self.turns[i] == _letter(left, last) else REROLE
                    least = min(least, after.get(left - 1, never) + change, row.get(left - 1, never) + INSERT)
                row[left] = least
            costs.append(row)
        return costs[::-1]

    def _audit(self, i: int, left: int, last: str) -> str:
        """The first in the alphabet of the cheapest edits from a place in the table on."""
        costs, edits = self.costs[last], []
        arrived = True
        while True:
            if arrived:
                edits.append("D" * self.gone[i])
            if i == len(self.turns):
                return "".join([*edits, "I" * left])
            here = costs[i][left]
            arrived = True
            if costs[i + 1].get(left, -1) + self.delete[i] == here:
                edits.append("D")
            elif left and costs[i].get(left - 1, -INSERT - 1) + INSERT == here:
                edits.append("I")
                arrived = False
            else:
                edits.append("K" if self.turns[i] == _letter(left, last) else "R")
            i, left = i + arrived, left - (edits[-1] != "D")

    def to(self, i: int, wanted: str, last: str) -> tuple[int, str]:
        """Cost and edits from turn ``i`` on, for letters from ``wanted`` to ``last``, of every length in the band."""
        row = self.costs[last][i]
        lengths = [left for left in row if left and _letter(left, last) == wanted]
        least = min((row[left] for left in lengths), default=0)
        return least, min((self._audit(i, left, last) for left in lengths if row[left] == least), default="")

    def after_system(self, last: str | None) -> tuple[int, str] | None:
        """The same with a system turn kept first and all before it deleted; without ``last`` all after it go too."""
        found, before = [], 0
        for i, turn in enumerate(self.turns):
            if turn == "s":
                lead = "D" * (i + sum(self.gone[: i + 1])) + "K"
                rest = (sum(self.delete[i + 1 :]), "D" * (len(self.turns) - i - 1 + sum(self.gone[i + 1 :])))
                if last and not any(left and _letter(left, last) == "u" for left in self.costs[last][i + 1]):
                    continue
                cost, edits = self.to(i + 1, "u", last) if last else rest
                found.append((before + cost, lead + edits))
            before += self.delete[i]
        return min(found, default=None)


def align(codes: str) -> tuple[tuple[int, int, int, str], ...]:
    """``(before, after, cost, edits)`` of a piece for each role before it and after it."""
    piece = _Alignment(codes)
    nothing = (sum(piece.delete), "D" * len(codes))
    ways = [(role, role, nothing) for role in (NOTHING, SYSTEM, USER, ASSISTANT)] + [(NOTHING, SYSTEM, piece.after_system(None))]
    for after, last in ((USER, "u"), (ASSISTANT, "a")):
        from_user, from_assistant = piece.to(0, "u", last), piece.to(0, "a", last)
        ways += [(before, after, from_user) for before in (NOTHING, SYSTEM, ASSISTANT)]
        ways += [(USER, after, from_assistant), (NOTHING, after, piece.after_system(last))]
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before, after, way in ways:
        if way is not None:
            best[before, after] = min(best.get((before, after), way), way)
    return tuple((*ends, cost + piece.due, edits) for ends, (cost, edits) in best.items())


def put_together(pieces: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and edits of a whole conversation from those of its pieces."""
    reached = {NOTHING: (0, "")}
    for piece in pieces:
        ahead: dict[int, tuple[int, str]] = {}
        for before, after, cost, edits in piece:
            if before in reached:
                way = (reached[before][0] + cost, reached[before][1] + edits)
                ahead[after] = min(ahead.get(after, way), way)
        reached = ahead
    return min(reached[end] for end in (NOTHING, ASSISTANT) if end in reached)


def turns_of(audit: str) -> list[tuple[int | None, str | None]]:
    """The repaired turns: the number of the turn used (null for a new one) and its new role (null if kept)."""
    system = sum(edit != "D" for edit in audit) % 2
    out, used = [], 0
    for edit in audit:
        used += edit != "I"
        if edit != "D":
            role = "assistant" if (len(out) - system) % 2 else "user"
            out.append((None if edit == "I" else used, None if edit == "K" else role))
    return out


_ALIGNED = "struct<ways:array<struct<before:int,after:int,cost:long,edits:string>>,illegal:long>"
_REPAIRED = "struct<cost:long,audit:string,turns:array<struct<used:int,role:string>>>"


def _aligned(codes: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.struct([("ways", pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))), ("illegal", pa.int64())])
    solved = lru_cache(maxsize=100_000)(align)  # most conversations are short and alike
    for pieces, initials in codes:
        yield pa.array(
            [
                {"ways": [dict(zip(("before", "after", "cost", "edits"), way)) for way in solved(piece)],
                 "illegal": sum(a + b not in LEGAL for a, b in pairwise(roles))}
                for piece, roles in zip(pieces.to_pylist(), initials.to_pylist())
            ],
            kind,
        )


def _repaired(conversations: Iterator[pa.Array]) -> Iterator[pa.Array]:
    turn = pa.struct([("used", pa.int32()), ("role", pa.string())])
    kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(turn))])
    for batch in conversations:
        found = [put_together([[tuple(way.values()) for way in piece] for piece in pieces]) for pieces in batch.to_pylist()]
        yield pa.array(
            [{"cost": cost, "audit": audit, "turns": [{"used": used, "role": role} for used, role in turns_of(audit)]} for cost, audit in found], kind
        )


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")]


class Repairs(NamedTuple):
    """``audits``: ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` per conversation.

    ``turns``: ``(conv_id, place, role, text)``, the repaired turns, numbered from 1 in each conversation.
    """

    audits: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> Repairs:
    """Find the faults of conversations ``(conv_id, turn, role, text)`` and repair them at the least cost.

    Turns are taken by ``turn``, nulls first; equal ones in a fixed order.  A turn's first fault counts:
    ``blank`` text, ``duplicate`` of an earlier role and text, or ``truncated`` (not ending in ``.``, ``!``
    or ``?``).  Blank turns and duplicates are deleted.  ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles may not follow each other.  ``audit`` has a letter for each edit: Keep, Rerole,
    Delete, Insert.  A null role or text is read as one space.  Rows without ``conv_id`` belong to no
    conversation and are left out.  Other columns are ignored.
    """
    ship_code_by_value()
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"), *_text_key(text))
    fault = F.when(~F.col("text").rlike(VISIBLE), "blank").when(~F.col("text").rlike(COMPLETE), "truncated")
    short = rows.select("conv_id", "turn", "role", "h1", "h2", fault.alias("fault"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("h1"), F.col("h2")]
    placed = materialize(global_order(short, order, rank_col="place"))

    same = ["conv_id", "role", "h1", "h2"]
    first = placed.groupBy(*same).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    initial = F.coalesce(F.nullif(F.regexp_extract("role", "^[sua]", 0), F.lit("")), F.lit("o"))
    judged = placed.join(first, "place", "left").select(
        "conv_id", "turn", "place", initial.alias("initial"),
        F.when((F.col("fault") == "blank") | F.col("first"), F.col("fault")).otherwise("duplicate").alias("fault"),
    )
    code = F.when(F.col("fault").isin("blank", "duplicate"), REQUIRED).when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    counts = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    pieces = (
        judged.groupBy("conv_id", F.floor(F.col("place") / F.lit(piece_turns)).alias("piece"))
        .agg(F.sort_array(F.collect_list(F.struct("place", code.alias("code"), "initial"))).alias("t"), *counts)
        .withColumn("aligned", F.arrow_udf(_aligned, _ALIGNED)(F.array_join("t.code", ""), F.array_join("t.initial", "")))
        .select("conv_id", "piece", "blank", "duplicate", "truncated", "aligned", F.get("t.place", F.lit(0)).alias("start"),
                F.get("t.initial", F.lit(0)).alias("opens"), F.element_at("t.initial", -1).alias("closes"))
    )
    part = F.struct("piece", "opens", "closes", F.col("aligned.ways").alias("ways"))
    whole = pieces.groupBy("conv_id").agg(
        F.min("start").alias("start"), *[F.sum(kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.sum("aligned.illegal").alias("illegal"), F.sort_array(F.collect_list(part)).alias("p"),
    )
    between = F.zip_with(F.slice("p.closes", F.lit(1), F.size("p") - F.lit(1)), F.slice("p.opens", F.lit(2), F.size("p")), lambda a, b: F.concat(a, b))
    broken = F.size(F.filter(between, lambda pair: ~pair.isin(*LEGAL)))
    repaired = materialize(
        whole.select("conv_id", "start", "blank", "duplicate", "truncated", (F.col("illegal") + broken).alias("illegal"), F.arrow_udf(_repaired, _REPAIRED)(F.col("p.ways")).alias("r"))
    )
    missing = F.max("turn") - F.min("turn") + F.lit(1) - F.count("turn")
    gaps = placed.select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
    audits = repaired.join(gaps, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "r.cost", "r.audit")

    edited = repaired.select("conv_id", "start", F.posexplode("r.turns").alias("i", "t")).select(
        "conv_id", (F.col("i") + 1).alias("_i"), (F.col("start") + F.col("t.used") - 1).alias("place"), F.col("t.role").alias("_role")
    )
    used = edited.join(placed.select("place", "role", "h1", "h2"), "place", "left")
    texts = rows.groupBy(*same).agg(F.first("text").alias("text"))
    return Repairs(
        audits,
        used.join(texts, same, "left").select(
            "conv_id", F.col("_i").alias("place"), F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ),
    )


def hash_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)``: hash of each conversation's lines ``role:text`` in the order of ``place``.

    Lines are joined by line feeds.  They are read one by one, so a conversation may have any length.
    """
    ship_code_by_value()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, so_far, done = None, None, []
        for batch in batches:
            for key, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                line = f"{role}:{text}".encode()
                if key == conversation and so_far is not None:
                    so_far.update(b"\n" + line)
                    continue
                if so_far is not None:
                    done.append((conversation, so_far.hexdigest()))
                conversation, so_far = key, hashlib.sha256(line)
            yield _digests(done)
            done = []
        if so_far is not None:
            yield _digests([(conversation, so_far.hexdigest())])

    def _digests(done: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])

    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = turns.select(F.col("conv_id").cast("long"), "place", "role", "text").repartition(ranges, "conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(digest, "conv_id long, sha256 string")
