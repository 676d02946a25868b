"""Repair of conversations whose turns don't alternate, by alignment with a grammar.

A whole conversation is empty, or an optional system turn followed by one or
more pairs of a user's and an assistant's turn. Wagner-Fischer alignment finds the
cheapest edits that turn a conversation into such a string, for each feasible
length. All these strings end alike, so their alignments share one table, which is
filled from the end. An alignment turn by turn gives an incumbent cost, and with
it Ukkonen's band: cells that take more deletions or insertions than that cost
pays for are left out. Where several lengths or edits cost the same, their
backtraced audits are compared letter by letter.

First only roles, faults and digests of the turns are gathered by conversation;
then the texts stream past the audits. No step holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; a truncated turn that stays costs TRUNCATED besides
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\x0b\x0c\r"
FAR = 1 << 40  # cost of what can't be


class Alignment:
    """Costs of aligning the turns from each one on with what is left of the grammar string.

    ``roles`` has the first letter of each turn's role. A row of the table
    belongs to a turn, its cells to the number of letters left. Of the rows, about as many are
    kept as the square root of their number; those between are worked out again.
    """

    def __init__(self, roles: str, truncated: tuple[bool, ...]) -> None:
        self.roles, self.truncated, self.turns = roles, truncated, len(roles)
        spare = self.turn_by_turn()  # the incumbent cost, but for what truncated turns cost anyway
        self.below = spare // (DELETE - TRUNCATED if any(truncated) else DELETE)
        self.offsets = np.arange(-self.below, spare // INSERT + 1)
        self.every = isqrt(self.turns) + 1
        row = np.where(self.offsets >= 0, INSERT * self.offsets, FAR)
        self.kept = {self.turns: row}
        # Cost from each turn on while the system turn is still to come.
        self.opened = [FAR] * (self.turns + 1)
        for i in range(self.turns - 1, -1, -1):
            self.opened[i] = DELETE + self.opened[i + 1]
            if roles[i] == "s":
                self.opened[i] = min(self.opened[i], self.stay(i) + int(row[self.pairs(i + 1)].min(initial=FAR)))
            row = self.before(i, row)
            if i % self.every == 0:
                self.kept[i] = row
        self.whole = self.pairs(0) | (self.left(0) == 0)
        self.cost = min(self.opened[0], int(row[self.whole].min(initial=FAR)))

    def turn_by_turn(self) -> int:
        """Cost of giving every turn the role that its place asks for, and of a last turn where one is missing."""
        changed = lambda roles: REROLE * sum(r != "ua"[i % 2] for i, r in enumerate(roles)) + INSERT * (len(roles) % 2)
        plain = changed(self.roles)
        return min(plain, changed(self.roles[1:])) if self.roles[:1] == "s" and self.turns > 1 else plain

    def stay(self, i: int) -> int:
        return TRUNCATED if self.truncated[i] else 0

    def left(self, i: int) -> np.ndarray:
        """Letters left at each cell of row ``i``."""
        return self.offsets + (self.turns - i)

    def pairs(self, i: int) -> np.ndarray:
        """Cells of row ``i`` at which whole pairs are left, at least one."""
        return (self.left(i) >= 2) & (self.left(i) % 2 == 0)

    def fits(self, i: int) -> np.ndarray:
        """Cells at which turn ``i`` has the role of the next letter."""
        return np.where(self.left(i) % 2 == 1, self.roles[i] == "a", self.roles[i] == "u")

    def before(self, i: int, after: np.ndarray) -> np.ndarray:
        """Row ``i`` from the row of the turn after it."""
        stays = after + self.stay(i) + np.where(self.fits(i), 0, REROLE)
        row = np.minimum(np.append(after[1:], FAR) + DELETE, stays)
        slope = INSERT * self.offsets
        return np.where(self.left(i) >= 0, np.minimum.accumulate(row - slope) + slope, FAR)

    def rows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each turn with its row and the one after."""
        for start in range(0, self.turns, self.every):
            end = min(start + self.every, self.turns)
            block = {end: self.kept[end]}
            for i in range(end - 1, start - 1, -1):
                block[i] = self.before(i, block[i + 1])
            for i in range(start, end):
                yield i, block[i], block[i + 1]

    def audit(self) -> str:
        """The first of all cheapest lists of edits, by their letters: D, I, K and R.

        All lists that begin alike are followed together: ``at`` has the cells
        where they are, ``waits`` tells whether one still waits for a system turn.
        """
        edits, at, waits = [], None, self.opened[0] == self.cost
        for i, row, after in self.rows():
            at = self.whole & (row == self.cost) if at is None else at
            while True:
                deleted = at & (np.append(after[1:], FAR) + DELETE == row)
                waits_on = waits and self.opened[i] == DELETE + self.opened[i + 1]
                if deleted.any() or waits_on:
                    edits.append("D")
                    at, waits = np.append(False, deleted[:-1]), waits_on
                    break
                inserted = at & (np.append(FAR, row[:-1]) + INSERT == row)
                if inserted.any():
                    edits.append("I")
                    at, waits = np.append(inserted[1:], False), False
                    continue
                kept = at & self.fits(i) & (after + self.stay(i) == row)
                if waits:
                    kept = kept | (self.pairs(i + 1) & (after + self.stay(i) == self.opened[i]))
                edits.append("K" if kept.any() else "R")
                at, waits = kept if kept.any() else at, False
                break
        return "".join(edits) + "I" * (int(self.left(self.turns)[at][0]) if self.turns else 0)


@lru_cache(maxsize=100_000)
def cheapest(roles: str, truncated: tuple[bool, ...]) -> tuple[int, str]:
    """Cost and audit of repairing turns of which none must go."""
    found = Alignment(roles, truncated)
    return found.cost, found.audit()


def with_forced(edits: str, must_go: list[bool]) -> str:
    """The audit of all turns from that of the turns that may stay."""
    out, left = [], iter(edits)
    for gone in must_go:
        if gone:
            out.append("D")
            continue
        for edit in left:
            out.append(edit)
            if edit != "I":
                break
    return "".join([*out, *left])


def examined(turns: Iterator[tuple]) -> tuple:
    """What is wrong with a conversation, what its repair costs, and the audit."""
    roles, faults, seen, numbers = [], [], set(), set()
    for _, known_only, turn, role, digest, fault in turns:
        if known_only:
            continue
        faults.append(fault if fault == "blank" or (role, digest) not in seen else "duplicate")
        roles.append(role[:1])
        seen.add((role, digest))
        numbers.add(turn)
    numbers.discard(None)
    must_go = [f in ("blank", "duplicate") for f in faults]
    stay = [i for i, gone in enumerate(must_go) if not gone]
    letters = "".join(roles[i] if roles[i] in ("s", "u", "a") else "?" for i in stay)
    cost, edits = cheapest(letters, tuple(faults[i] == "truncated" for i in stay))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost + DELETE * sum(must_go), with_forced(edits, must_go)


def digest_of_repaired(audit: str, turns: Iterator[tuple[str, str]]) -> str:
    """SHA-256 of the repaired conversation as lines ``role:text``; inserted turns have no text."""
    total = len(audit) - audit.count("D")
    sha, place = hashlib.sha256(), 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = role if edit == "K" else ROLES["ua"[(total - place) % 2]]
        sha.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        place += 1
    return sha.hexdigest()


def by_conversation(rows: DataFrame, order: list, compute: Callable[[Iterator[tuple]], tuple], result: str) -> DataFrame:
    """``conv_id`` and what ``compute`` makes of each conversation's rows, which stream past in ``order``."""
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {result}"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = ((key, *compute(turns)) for key, turns in groupby(each, itemgetter(0)))
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in some], types)

    types = pa.schema([(n, ARROW.get(field.split()[1], pa.string())) for n, field in zip(names, schema.split(", "))])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, schema)


ARROW = {"bigint": pa.int64(), "long": pa.int64(), "int": pa.int32()}
FOUND = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a NULL role or
    text counts as one space, and turns without a number come first. Turns of
    one number are ordered by role and the digest of their text. Other columns play no part.
    ``ids`` may name conversations of which no turn is left; they have no
    faults and an empty audit. An empty table gives no rows.

    A turn's first fault counts: ``blank``, ``duplicate`` (the same role and text
    came before) or ``truncated`` (no full stop, exclamation or question mark
    ends it). Blank and duplicate turns must go. ``gaps`` is how many turn numbers
    are missing between the first and the last, ``illegal`` how often a role follows one that it can't.
    The audit has a letter for every edit: Keep, Rerole, Delete or Insert.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    trimmed = F.rtrim(text, F.lit(WHITE))
    fault = F.when(F.length(F.trim(text, F.lit(WHITE))) == 0, F.lit("blank")).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), F.lit("truncated"))
    placed = turns.select("conv_id", F.lit(False).alias("known_only"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.sha2(text, 256).alias("digest"), fault.alias("fault"), text.alias("text"))
    heads = placed.drop("text")
    if ids is not None:
        nothing = [F.lit(None).cast(heads.schema[c].dataType) for c in heads.columns[2:]]
        heads = heads.union(ids.select("conv_id", F.lit(True), *nothing))
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    audits = by_conversation(heads, order, examined, ", ".join(f"{c} long" for c in FOUND) + ", audit string")

    def digested(rows: Iterator[tuple]) -> tuple:
        # The audit's row comes first.
        found = next(rows)[-len(FOUND) - 1 :]
        return *found, digest_of_repaired(found[-1], (row[3:5] for row in rows))

    found = [*FOUND, "audit"]
    first = audits.select("conv_id", F.lit(0).alias("place"), *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"), ("digest", "string"))], *found)
    rest = placed.select("conv_id", F.lit(1).alias("place"), "turn", "role", "text", "digest", *[F.lit(None).cast(audits.schema[c].dataType).alias(c) for c in found])
    result = ", ".join(f"{c} long" for c in FOUND) + ", audit string, repaired_sha256 string"
    return by_conversation(first.union(rest), ["place", *order], digested, result)
