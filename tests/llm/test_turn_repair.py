"""Conversation repair against a search through all edits, on turns made up for the test."""

import hashlib
import itertools
import re

import pytest

from enrichkit.config import materialize
from enrichkit.llm.turn_repair import cheapest_edits, find_faults, repair, repair_summary

SOUND = re.compile("(s?(ua)+)?")


def by_search(turns):
    """Cost and letters of the cheapest edits, found by trying all with up to two insertions at a place."""
    options = []
    for initial, fault in turns:
        own = [("D", 4, "")]
        if fault not in ("blank", "duplicate"):
            extra = 3 if fault else 0
            own += [("K", extra, initial or "?"), ("R", 3 + extra, "u"), ("R", 3 + extra, "a")]
        options.append(own)
    inserts = [("", 0, "")] + [("I" * n, 3 * n, "".join(r)) for n in (1, 2) for r in itertools.product("ua", repeat=n)]
    places = [inserts]
    for own in options:
        places += [own, inserts]
    best = None
    for way in itertools.product(*places):
        if SOUND.fullmatch("".join(w[2] for w in way)):
            found = (sum(w[1] for w in way), "".join(w[0] for w in way))
            best = min(best or found, found)
    return best


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_edits_are_the_cheapest_and_first_in_order(length):
    kinds = [*itertools.product(["s", "u", "a", ""], [None, "truncated"]), ("u", "blank"), ("a", "duplicate")]
    for turns in itertools.product(kinds, repeat=length) if length < 3 else itertools.product(kinds[::3] + kinds[2:3], repeat=3):
        cost, edits = cheapest_edits(list(turns))
        assert (cost, "".join(e[0] for e in edits)) == by_search(turns), turns


def test_a_long_conversation_takes_time_in_proportion():
    turns = [("u", None), ("u", "truncated"), ("a", None), ("s", None), ("a", "blank")] * 40_000
    cost, edits = cheapest_edits(turns)
    assert cost > 0 and sum(e[0] != "I" for e in edits) == len(turns)


# Made-up turns with every kind of fault.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi!  \n"),
    (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 2, "assistant", "cut o"), (2, None, "tool", " \t"),
    (3, 5, None, None), (4, 0, "assistant", "No question."), (None, 0, "user", "Who am I?"),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*r, "n/a", 0) for r in ROWS], "conv_id long, turn long, role string, text string, fault string, place int")


def test_faults_edits_and_digests(turns):
    got = {r.conv_id: tuple(r)[1:] for r in repair_summary(turns).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (2, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hi!  \n")),
        2: (0, 1, 1, 1, 2, 4 + 4 + 3, "DKDK", digest("user:One.", "assistant:cut o")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        4: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:No question.")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Who am I?", "assistant:")),
    }


def test_repaired_turns_are_sound_and_stay_so(spark, turns):
    edits = repair(materialize(find_faults(turns), "turn-faults")).where("edit != 'D'")
    again = edits.select("conv_id", edits["step"].alias("turn"), "role", edits["text"])
    assert again.where("conv_id = 2").orderBy("turn").select("role", "text").collect() == [("user", "One."), ("assistant", "cut o")]
    roles = {}
    for r in again.orderBy("turn").collect():
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert all(SOUND.fullmatch(r) for r in roles.values())


def test_empty_table(turns):
    assert repair_summary(turns.limit(0)).count() == 0
