"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant turns by turns, ending with an assistant.  Edits keep, rerole or
delete a turn or insert an empty one.  Choosing them is a shortest path over a
lattice: a node is a place in the conversation and the role that came last.

The path is found by the auction algorithm.  Every node has a price, a lower
bound on the cost from there to the end.  A path grows from its last node along
the arc with the least cost plus price; where that sum is above the node's own
price, the price rises to it and the path steps back.  Starting points are taken
from the last turn to the first, so that a path ends as soon as it meets a node
whose price is already exact.  An arc is on a cheapest path exactly if it is
tight: its cost is the difference of the prices at its ends.  Tight arcs are
followed from the start, the first letter of the alphabet first.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.config import materialize

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
# The last role so far, and the roles that may follow, each with the state it leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
FINAL = (NOTHING, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
ENDINGS, WHITE = ".!?", " \t\n\x0b\x0c\r"
# Turns whose paths one task searches, about.  The rows are so small that Spark would merge far too many.
TURNS_PER_TASK = 20_000
# Edits handed over at once.
EDITS_AT_ONCE = 10_000


def arcs(state: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, bool, int]]:
    """Edits at a turn in a state: letter, cost, whether the turn is used up, next state."""
    (spoken, after), = ((r, s) for r, s in FOLLOWS[state].items() if r in ROLES)
    yield DELETE, DELETE_COST, True, state
    yield INSERT, INSERT_COST, False, after
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault else 0
        if initial in FOLLOWS[state]:
            yield KEEP, extra, True, FOLLOWS[state][initial]
        yield REROLE, REROLE_COST + extra, True, after


def settle(later: list[int] | None, initial: str = "", fault: str | None = None) -> tuple[list[int], str]:
    """Exact prices of the four states at a turn and each one's first tight edit.

    ``later`` has the exact prices at the next turn; None means that there is
    no turn here, only the end.  A final state at the end has the edit " ".
    """
    def leaving(state: int) -> list[tuple[int, str, int | None]]:
        if later is None:
            (after,) = (s for r, s in FOLLOWS[state].items() if r in ROLES)
            stop = [(0, " ", None)] if state in FINAL else []
            return [*stop, (INSERT_COST + price[after], INSERT, after)]
        return [(cost + (later if used else price)[to], letter, None if used else to)
                for letter, cost, used, to in arcs(state, initial, fault)]

    price, exact = [0] * 4, set()
    for origin in range(4):
        path = [origin]
        while path[-1] is not None and path[-1] not in exact:
            least, _, to = min(leaving(path[-1]), key=lambda arc: arc[0])
            if least > price[path[-1]]:
                price[path[-1]] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        exact.update(path)
    return price, "".join(min(letter for cost, letter, _ in leaving(s) if cost == price[s]) for s in range(4))


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, Iterator[tuple[str, int, str | None]]]:
    """Cost and edits of a conversation whose turns are given as (initial of the role, fault).

    An edit is its letter, the turn it stands at and the role it gives, None
    for the turn's own.  Of equally cheap edits, those whose letters come first
    in the alphabet are taken.  Four letters are kept for each turn.
    """
    known: dict[tuple, tuple[list[int], str]] = {}
    price, letters = settle(None)
    tight, base = [letters], 0
    for turn in reversed(turns):
        # Prices of neighbouring places differ by a common amount again and again.
        key = (turn, tuple(price))
        if key not in known:
            known[key] = settle(price, *turn)
        price, letters = known[key]
        tight.append(letters)
        least = min(price)
        base, price = base + least, [p - least for p in price]

    def edits() -> Iterator[tuple[str, int, str | None]]:
        at, state = 0, NOTHING
        while (letter := tight[len(turns) - at][state]) != " ":
            spoken = next(r for r in FOLLOWS[state] if r in ROLES)
            yield letter, at, ROLES[spoken] if letter in (INSERT, REROLE) else None
            if letter != DELETE:
                state = FOLLOWS[state][turns[at][0] if letter == KEEP else spoken]
            at += letter != INSERT

    return base + price[NOTHING], edits()


def find_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name each one's first fault.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored, and
    a null role or text is empty.  Turns go by ``turn``, nulls first, then by
    role and text.  ``fault`` is ``blank`` (white space at most), ``duplicate``
    (role and text of an earlier turn), ``truncated`` (the last character other
    than white space ends no sentence) or null.  ``place`` counts from 0;
    ``skipped`` is the number of turn numbers missing before this turn, and
    ``illegal`` says whether its role can't follow the one before.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    along = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    before, skipped = F.lag(initial).over(along), F.col("turn") - F.lag("turn").over(along) - 1
    rows = rows.select("*", (F.row_number().over(along) - 1).cast("long").alias("place"),
                       F.when(skipped > 0, skipped).otherwise(0).alias("skipped"),
                       (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    written = F.rtrim("text", F.lit(WHITE))
    return rows.withColumn("fault", F.when(written == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                           .when(~F.substring(written, -1, 1).isin(*ENDINGS), "truncated"))


def repair(faults: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound.

    ``faults`` is the written result of :func:`find_faults`.  Returns one row
    per edit: ``conv_id, step`` (from 0), ``edit`` (D, I, K or R), ``cost``,
    ``turn, fault, role, text``.  The rows whose edit isn't D are the repaired
    conversation.  The path needs one letter of each role, not the texts, so
    a long conversation is never held with its texts; these are joined to the
    edits by their place.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "step", "edit", "place", "new_role"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]

        def edits(conv_id: int | None, turns: list[tuple[str, str | None]]) -> Iterator[pa.RecordBatch]:
            steps = enumerate(cheapest_edits(turns)[1])
            while part := [(conv_id, i, *edit) for i, edit in islice(steps, EDITS_AT_ONCE)]:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), kinds)], names)

        current, turns, alike = None, [], {}
        for batch in batches:
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current and turns:
                    yield from edits(current, turns)
                    turns = []
                current = conv_id
                turns.append(alike.setdefault(tuple(turn), tuple(turn)))
        if turns:
            yield from edits(current, turns)

    initial = F.substring("role", 1, 1)
    rows = (faults.select(F.col("conv_id").cast("long").alias("conv_id"), "place",
                          F.when(initial.isin("s", "u", "a"), initial).otherwise("").alias("initial"), "fault")
            .repartition(faults.count() // TURNS_PER_TASK + 1, "conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "initial", "fault"))
    found = rows.mapInArrow(solve, "conv_id long, step long, edit string, place long, new_role string")
    own = faults.select(F.col("conv_id").alias("own_id"), F.col("place").alias("own_place"), "turn", "fault", "role", "text")
    # An inserted turn stands before a place but has none of its own.
    joined = found.join(own, F.col("own_id").eqNullSafe(F.col("conv_id")) & (F.col("own_place") == F.col("place"))
                        & (F.col("edit") != INSERT), "left")
    cost = (F.when(F.col("edit") == DELETE, DELETE_COST).when(F.col("edit") == INSERT, INSERT_COST)
            .otherwise(F.when(F.col("edit") == REROLE, REROLE_COST).otherwise(0)
                       + F.when(F.col("fault") == "truncated", TRUNCATED_COST).otherwise(0)))
    return joined.select("conv_id", "step", "edit", cost.cast("long").alias("cost"), "turn", "fault",
                         F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def summarise(faults: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, the cost and letters of its edits, a digest of the result.

    The digest is that of all repaired turns as ``role:text``, joined by line
    breaks; it is taken turn by turn from sorted partitions.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["conv_id", "cost", "audit", "repaired_sha256"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
        current, cost, letters, state = None, 0, io.StringIO(), None

        def close() -> pa.RecordBatch:
            row = [current, cost, letters.getvalue(), (state or hashlib.sha256()).hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], names)

        for batch in batches:
            for conv_id, edit, own_cost, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current and letters.tell():
                    yield close()
                    cost, letters, state = 0, io.StringIO(), None
                current, cost = conv_id, cost + own_cost
                letters.write(edit)
                if edit != DELETE:
                    line = f"{role}:{text}"
                    if state:
                        line = "\n" + line
                    state = state or hashlib.sha256()
                    state.update(line.encode())
        if letters.tell():
            yield close()

    named = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    counts = faults.groupBy("conv_id").agg(F.sum("skipped").alias("gaps"), named("blank"), named("duplicate"),
                                           named("truncated"), F.count(F.when(F.col("illegal"), 1)).alias("illegal"))
    digests = (edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
               .select("conv_id", "edit", "cost", "role", "text")
               .mapInArrow(digest, "conv_id long, cost long, audit string, repaired_sha256 string"))
    return (counts.withColumnRenamed("conv_id", "own_id")
            .join(digests, F.col("own_id").eqNullSafe(F.col("conv_id")))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))


def repair_summary(turns: DataFrame) -> DataFrame:
    """Find the faults of all conversations, repair them and sum both up."""
    faults = materialize(find_faults(turns), "turn-faults")
    return summarise(faults, repair(faults))
