"""Repairing the turn structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn. Turns may be kept, given another role, deleted or inserted. These
edits span a lattice: a node is the number of turns read and the role written last.
Two Dijkstra searches, one from each end, meet in the middle. All crossings of the
least cost are finished, and the one whose edits read least as text is taken, so
that the result never depends on the order of the searches.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: The roles that may follow the one written last; "" stands for the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Turns that one search covers. Longer conversations are a chain of such pieces.
PIECE = 256

_REPAIR = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "turns array<struct<role: string, text: string>>")
_BLANK, _ENDS = " \t\n\v\f\r", (".", "!", "?")


def _edits(sign: str, last: str) -> list[tuple[int, str, str]]:
    """(cost, edit, role written last) of each way to read a turn after the role ``last``.
    ``sign``: the turn's role initial, in capitals if its text is truncated; "-" if it must go."""
    out = [(DELETE, "D", last)]
    if sign != "-":
        extra = TRUNCATED if sign.isupper() else 0
        out += [(extra, "K", role) for role in NEXT[last] if role == sign.lower()]
        out += [(extra + RELABEL, "R", role) for role in NEXT[last] if role in ROLES]
    return out


_INSERTS = [(last, role) for last, roles in NEXT.items() for role in roles if role in ROLES]
_READ = {sign: [(last, *edit) for last in NEXT for edit in _edits(sign, last)] for sign in "-suaxSUAX"}


def _steps(signs: str, node: tuple[int, str], forward: bool) -> list[tuple[int, str, tuple[int, str]]]:
    """(cost, edit, node) of all edits that leave ``node``, or that lead to it."""
    at, role = node
    if forward:
        out = [(INSERT, "I", (at, b)) for a, b in _INSERTS if a == role]
        return out + [(c, e, (at + 1, b)) for a, c, e, b in _READ[signs[at]] if a == role] if at < len(signs) else out
    out = [(INSERT, "I", (at, a)) for a, b in _INSERTS if b == role]
    return out + [(c, e, (at - 1, a)) for a, c, e, b in _READ[signs[at - 1]] if b == role] if at else out


def _search(signs: str, start: str, ends: str | tuple[str, ...]) -> tuple[int, str] | None:
    """Least cost and edits from the role ``start`` through all turns to one of ``ends``.

    Nodes are settled by cost, then by turns read: edits without cost always read a turn, so a
    node's best text is known when it is settled. Two edit texts of equal cost at one node never
    begin with each other, so the least text up to a node stays least whatever follows.
    """
    labels = [{(0, start): (0, "")}, {(len(signs), end): (0, "") for end in ends}]
    heaps = [[(0, 0, node) for node in side] for side in labels]
    settled, best = [set(), set()], float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0] < heaps[0][0])
        _, read, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        cost, text = labels[side][node]
        for more, edit, to in _steps(signs, node, side == 0):
            label = (cost + more, text + edit if side == 0 else edit + text)
            if to not in labels[side] or label < labels[side][to]:
                labels[side][to] = label
                heapq.heappush(heaps[side], (label[0], read + (to[0] != node[0]), to))
        if node in labels[1 - side]:
            best = min(best, cost + labels[1 - side][node][0])
    crossings = [(labels[0][n][0] + labels[1][n][0], labels[0][n][1] + labels[1][n][1])
                 for n in labels[0].keys() & labels[1].keys()]
    return min(crossings, default=None)


@lru_cache(maxsize=20_000)
def cheapest_edits(signs: str) -> tuple[int, str]:
    """Least cost of a repair, and its edits: K(eep), R(elabel), D(elete), I(nsert).

    ``signs`` has a character for each turn, see ``_edits``. Takes time in proportion to it.
    """
    reached = {"": (0, "")}
    for at in range(0, max(1, len(signs)), PIECE):
        piece = signs[at:at + PIECE]
        goals = [("", "a")] if at + PIECE >= len(signs) else [(role,) for role in NEXT]
        found = {}
        for goal in goals:
            ways = [(cost + way[0], text + way[1]) for role, (cost, text) in reached.items() if (way := _search(piece, role, goal))]
            if ways:
                found[goal[0]] = min(ways)
        reached = found
    return reached[""]


def repair(turns: list[tuple[str, str]]) -> dict:
    """The faults of a conversation of (role, text), and its cheapest repair."""
    signs, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        role, text = turn[0], turn[1].rstrip(_BLANK)
        fault = "blank" if not text else "duplicate" if turn in seen else "" if text.endswith(_ENDS) else "truncated"
        seen.add(turn)
        sign = role[0] if role[:1] in ("s", "u", "a") else "x"
        signs.append("-" if fault in ("blank", "duplicate") else sign.upper() if fault else sign)
        if fault:
            faults[fault] += 1
    cost, audit = cheapest_edits("".join(signs))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    out, left, last = [], iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            last = role[0] if edit == "K" else "a" if last == "u" else "u"
            out.append({"role": role if edit == "K" else ROLES[last], "text": text})
    return faults | {"illegal": illegal, "cost": cost, "audit": audit, "turns": out}


def _repairs(conversations: pa.Array) -> pa.Array:
    kind = pa.struct([*((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
                      ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    return pa.array([repair([(t["role"], t["text"]) for t in turns]) for turns in conversations.to_pylist()], kind)


def repair_conversations(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id under the same name, ``gaps`` (missing turn numbers), the
    numbers of ``blank``, ``duplicate`` (same role and text as before) and ``truncated`` turns (no
    ``.``, ``!`` or ``?`` at the end) by their first fault, ``illegal`` (neighbours whose roles may
    not follow each other), and the cheapest repair: ``cost``, ``audit`` (its edits) and ``turns``.

    Turns are taken in order of their number, without one first, then by role and text. A null role
    or text counts as one space, so it is blank or needs another role. Rows without an id form one
    conversation. Repeated rows are duplicates. An empty table gives no row; other columns are left
    out. A conversation is repaired in one task, whose memory must hold its texts; the time that it
    takes grows in proportion to its turns.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(" "))

    number = F.col(turn)
    grouped = rows.groupBy(F.col(conv_id).alias("id")).agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list(F.struct(number.alias("turn"), filled(role).alias("role"), filled(text).alias("text")))).alias("turns"))
    repaired = grouped.select("id", "gaps", F.arrow_udf(_repairs, _REPAIR)("turns").alias("repair"))
    return repaired.select(F.col("id").alias(conv_id), "gaps", "repair.*")
