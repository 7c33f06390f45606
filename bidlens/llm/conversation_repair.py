"""Repair the structure of conversations with the cheapest edits.

A sound conversation may start with a system turn, then user and assistant
take turns, and the assistant has the last word.  Roles are told by their first
letter.  The turns of a conversation are read in order; each may be kept (K, at
no cost), given the role user or assistant (R, 3) or deleted (D, 4), and empty
turns of user or assistant may be inserted anywhere (I, 3).  The first fault of
a turn counts:

* blank: no text but white space; such a turn must be deleted;
* duplicate: an earlier turn has the same role and text; it must be deleted too;
* truncated: the text does not end with one of ``.!?``; leaving it in costs 3.

The letters of the edits, in order, are the audit.  Of several cheapest repairs
the one with the least audit is chosen.

The edits are found by depth-first branch and bound: an explicit stack of
partial repairs, a lower bound for the cost of the turns still to come, the best
whole repair so far, and for every turn and role before it the best partial
repair, which rules out all others that get there.  Long conversations are
searched in stretches of ``STRETCH`` turns, each from every role the one before
may end with, so the work grows in proportion to the turns.

Null roles and texts count as one space.  Null turn numbers come first; turns
with equal numbers are ordered by role and text.  Memory for a conversation is
one letter for each edit; its texts are read as a stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.groups import in_runs, map_runs
from bidlens.session import checkpoint_table

STRETCH = 32
SPACE = " \t\n\v\f\r"
_END = "*"      # what a sound conversation may be followed by
# For each last role letter ("" at the start): what a kept turn may be, and the role to give or insert.
_FOLLOWERS = {"": ("su", "u"), "s": ("u", "u"), "u": ("a", "a"), "a": ("u", "u")}
_ROLES = {"u": "user", "a": "assistant"}
KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# The rest of a repair can follow any other last role, if at most this much is paid for more edits.
_DETOUR = 3 * DELETE
Repair = tuple[int, str]


def _least_cost(fault: str) -> int:
    return DELETE if fault in ("blank", "duplicate") else min(DELETE, TRUNCATED) if fault == "truncated" else KEEP


def _edits(last: str, turn: tuple[str, str] | None) -> Iterator[tuple[str, int, str, int]]:
    """Edits after role ``last``: letter, turns consumed, last role then, cost."""
    kept, given = _FOLLOWERS[last]
    yield "I", 0, given, INSERT
    if turn:
        letter, fault = turn
        yield "D", 1, last, DELETE
        if fault not in ("blank", "duplicate"):
            left_in = TRUNCATED if fault == "truncated" else 0
            yield "R", 1, given, RENAME + left_in
            if letter and letter in kept:
                yield "K", 1, letter, KEEP + left_in


def search(turns: list[tuple[str, str]], last: str = "", whole: bool = True) -> dict[str, Repair]:
    """The best repair (cost, audit) of ``turns`` after a turn of role ``last``, by the role it ends with.

    ``turns`` are pairs of role letter and fault.  A ``whole`` repair has to end soundly and only the best is returned;
    otherwise all are that a continuation could need.
    """
    bound = [0]
    for _, fault in reversed(turns):
        bound.append(bound[-1] + _least_cost(fault))
    bound.reverse()
    reached: dict[tuple[int, str], Repair] = {(0, last): (0, "")}
    stack, ends, best = [(0, last, (0, ""))], {}, None
    while stack:
        done, last, so_far = stack.pop()
        if so_far > reached[done, last]:
            continue
        cost, audit = so_far
        if best and (cost + bound[done] > best[0] + (0 if whole else _DETOUR) or whole and (cost + bound[done], audit) > best):
            continue
        if done == len(turns) and (not whole or last in ("", "a")):
            ends[last] = so_far
            best = min(best or so_far, so_far)
            continue
        found = []
        for letter, taken, role, added in _edits(last, turns[done] if done < len(turns) else None):
            after = cost + added, audit + letter
            if after < reached.get((done + taken, role), (cost + added + 1,)):
                reached[done + taken, role] = after
                found.append((after[0] + bound[done + taken], letter, (done + taken, role, after)))
        stack += [entry for *_, entry in sorted(found, reverse=True)]
    return {_END: best} if whole else ends


class Repairer:
    """Takes the turns of one conversation in order and finds its best repair."""

    def __init__(self):
        self._waiting, self._repairs = [], {"": (0, "")}

    def _advance(self, whole: bool) -> None:
        found: dict[str, Repair] = {}
        for last, (cost, audit) in self._repairs.items():
            for role, (added, letters) in search(self._waiting, last, whole).items():
                repair = cost + added, audit + letters
                found[role] = min(found.get(role, repair), repair)
        self._waiting, self._repairs = [], found

    def add(self, letter: str, fault: str) -> None:
        if len(self._waiting) >= STRETCH:
            self._advance(whole=False)
        self._waiting.append((letter, fault))

    def repair(self) -> Repair:
        self._advance(whole=True)
        return self._repairs[_END]


def _summary(conversation, turns: Iterable[tuple]) -> Iterator[tuple]:
    repairer, faults, illegal, before = Repairer(), {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}, 0, None
    first = last = None
    distinct = 0
    for number, letter, fault in turns:
        if number is not None and number != last:
            first, last, distinct = number if first is None else first, number, distinct + 1
        faults[fault] += 1
        illegal += before is not None and before + letter not in ("su", "ua", "au")
        before = letter
        repairer.add(letter, fault)
    cost, audit = repairer.repair()
    yield (conversation, last - first + 1 - distinct if distinct else 0, faults["blank"], faults["duplicate"], faults["truncated"],
           illegal, cost, audit)


def _repaired(conversation, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that the audit leaves in or adds; it comes first, as the text of a row."""
    last, place = "", 0
    for letter in next(rows)[1]:
        role, text = next(rows) if letter != "I" else (None, "")
        if letter != "D":
            role = role if letter == "K" else _ROLES[_FOLLOWERS[last][1]]
            last, place = role[0], place + 1
            yield conversation, place, letter, role, text


def repair_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Faults and repair of every conversation, and the repaired turns.

    The first table has the id, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles do not
    follow each other), ``cost`` and ``audit``.  The second has the id,
    ``place`` (from 1), ``edit``, ``role`` and ``text``; the turns of a
    conversation stand together and in order.
    """
    id_type, turn_type = (turns.schema[c].dataType.simpleString() for c in (id, turn))
    rows = turns.select(F.col(id).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text")).withColumn("digest", F.md5("text"))
    earlier = Window.partitionBy("id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    ends_well = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).isin(".", "!", "?")
    own_fault = F.when(F.btrim("text", F.lit(SPACE)) == "", "blank").when(~ends_well, "truncated").otherwise("")
    repeated = (F.col("fault") != "blank") & (F.row_number().over(earlier) > 1)
    faults = (rows.select("id", "turn", "role", "digest", own_fault.alias("fault"))
              .withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault"))))
    order = [F.asc_nulls_first("turn"), "role", "digest", F.col("fault") == "duplicate"]
    summaries = checkpoint_table(map_runs(in_runs(faults, "id", order).select("id", "turn", F.left("role", F.lit(1)), "fault"), _summary,
                         f"{id} {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"), turns.sparkSession, "repairs")

    # each audit goes before the turns of its conversation
    audits = summaries.select(F.col(id).alias("id"), F.lit(None).cast(turn_type).alias("turn"), F.lit(None).cast("string").alias("role"),
                              F.col("audit").alias("text"), F.lit(None).cast("string").alias("digest"))
    both = audits.withColumn("is_turn", F.lit(False)).union(rows.withColumn("is_turn", F.lit(True)))
    repaired = map_runs(in_runs(both, "id", ["is_turn", *order[:3]]).select("id", "role", "text"), _repaired,
                        f"{id} {id_type}, place long, edit string, role string, text string")
    return summaries, repaired
