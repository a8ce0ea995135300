"""Conversation repair against a plain search over role states, and on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from demandlab.llm.conversations import align, hash_conversations, put_together, repair_conversations

# Which role may follow which: nothing yet, system, user, assistant.
FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
SCHEMA = "conv_id long, turn long, role string, text string, place string"


def cheapest(codes: str) -> tuple[int, str]:
    """Least cost and edits, turn by turn, keeping the best way to each state."""

    def better(ways: dict, state: int, way: tuple[int, str]) -> None:
        ways[state] = min(ways.get(state, way), way)

    def with_inserts(ways: dict) -> dict:
        ways = dict(ways)
        for _ in range(4):
            for state, (cost, edits) in list(ways.items()):
                for letter, after in FOLLOWS[state].items():
                    if letter != "s":
                        better(ways, after, (cost + 2, edits + "I"))
        return ways

    ways = {0: (0, "")}
    for code in codes:
        after_turn: dict = {}
        for state, (cost, edits) in with_inserts(ways).items():
            better(after_turn, state, (cost + 3, edits + "D"))
            for letter, after in FOLLOWS[state].items() if code != "-" else ():
                if letter == code.lower():
                    better(after_turn, after, (cost + code.isupper(), edits + "K"))
                if letter != "s":
                    better(after_turn, after, (cost + 2 + code.isupper(), edits + "R"))
        ways = after_turn
    ways = with_inserts(ways)
    return min(ways[state] for state in (0, 3) if state in ways)


def test_alignment_equals_the_search_whole_and_in_pieces():
    rnd = random.Random(3)
    for _ in range(5000):
        codes = "".join(rnd.choice("uaUAsSo-uaua") for _ in range(rnd.randint(0, 11)))
        a, b = sorted(rnd.randint(0, len(codes)) for _ in range(2))
        pieces = [align(piece) for piece in (codes[:a], codes[a:b], codes[b:])]
        assert put_together([align(codes)]) == put_together(pieces) == cheapest(codes)


@pytest.mark.parametrize("piece_turns", [2, 128])
def test_faults_and_repaired_turns(spark, piece_turns):
    # The chat turns are made up for the test.
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi.", "x"), (1, 1, "user", "Hi.", "x"), (1, 5, "assistant", "Yes", "x"),
        (2, None, "user", None, None), (2, None, None, "  ", None),
        (3, 2, "assistant", "Why?", "x"), (3, 1, "assistant", "So!", "x"),
        (None, 0, "user", "Lost.", "x"),
    ]
    audits, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA), piece_turns)
    assert {r[0]: tuple(r)[1:] for r in audits.collect()} == {
        1: (3, 0, 1, 1, 1, 4, "KKDK"),
        2: (0, 2, 0, 0, 1, 6, "DD"),
        3: (0, 0, 0, 0, 1, 2, "RK"),
    }
    assert sorted(map(tuple, turns.collect())) == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Yes"),
        (3, 1, "user", "So!"), (3, 2, "assistant", "Why?"),
    ]
    lines = "system:Be kind.\nuser:Hi.\nassistant:Yes"
    assert dict(map(tuple, hash_conversations(turns).collect()))[1] == hashlib.sha256(lines.encode()).hexdigest()


def test_no_rows(spark):
    audits, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert audits.count() == turns.count() == hash_conversations(turns).count() == 0
