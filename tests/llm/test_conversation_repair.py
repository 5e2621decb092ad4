"""Conversation repair against an enumeration of all edits, and on odd rows. All turns are made up for the tests."""

import random
import re

import pytest

from shelfwise.llm import conversation_repair
from shelfwise.llm.conversation_repair import cheapest_edits, repair_conversations


def every_repair(signs, inserts):
    """(cost, edits) of all edits that give a sound conversation, with so many inserts at most."""
    def go(at, roles, cost, edits, left):
        if at == len(signs) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, edits
        if left:
            for role in "ua":
                yield from go(at, roles + role, cost + 5, edits + "I", left - 1)
        if at < len(signs):
            yield from go(at + 1, roles, cost + 2, edits + "D", left)
            if signs[at] != "-":
                extra = 5 if signs[at].isupper() else 0
                yield from go(at + 1, roles + signs[at].lower(), cost + extra, edits + "K", left)
                for role in "ua":
                    yield from go(at + 1, roles + role, cost + extra + 1, edits + "R", left)
    return go(0, "", 0, "", inserts)


@pytest.mark.parametrize("piece", [256, 2])
def test_edits_are_the_least_of_all(monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    cheapest_edits.cache_clear()
    chance = random.Random(7)
    for signs in ["", "-", "s", "aau", "ssuu", *("".join(chance.choices("-suaxSUAX", k=4)) for _ in range(80))]:
        assert cheapest_edits(signs) == min(every_repair(signs, 2)), signs
    cheapest_edits.cache_clear()


def test_long_conversations_are_repaired_whole():
    cost, edits = cheapest_edits("ua" * 3000 + "u")
    assert (cost, len(edits)) == (2, 6001) and edits.count("D") == 1


def test_repair_of_odd_rows(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello."),
            (2, None, None, "No role."), (2, 3, "assistant", "Yes."), (3, None, "user", None), (4, 0, "user", ""),
            (None, 0, "user", "Who?"), (None, 1, "assistant", "Cut off in the"), (5, 0, "user", "A?"), (5, 1, "user", "B.")]
    table = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    out = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert set(out) == {1, 2, 3, 4, 5, None}
    first = out[1]
    assert (first.gaps, first.duplicate, first.illegal, first.cost, first.audit) == (2, 1, 1, 2, "KKDK")
    assert [tuple(t) for t in first.turns] == [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert (out[2].gaps, out[2].audit, out[2].turns[0].role) == (0, "RK", "user")
    assert (out[3].blank, out[3].gaps, out[3].cost, out[3].audit, out[3].turns) == (1, 0, 2, "D", [])
    assert (out[4].blank, out[4].audit) == (1, "D")
    assert (out[None].truncated, out[None].cost, out[None].audit) == (1, 4, "DD")
    assert (out[5].cost, out[5].audit, out[5].turns[1].role) == (1, "KR", "assistant")
    assert repair_conversations(table.limit(0)).count() == 0
