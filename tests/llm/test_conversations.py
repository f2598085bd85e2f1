"""Conversation repair against a search through all repairs.  All turns here are made up for the test."""

import hashlib
import random
import re
from itertools import product

import pytest

from tidemark.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")


def cheapest(rows):
    """All ways to keep, rerole or delete each row, with at most one inserted turn at each place."""
    best = None
    for letters in product("DKR", repeat=len(rows)):
        reroled = letters.count("R")
        for targets in product("ua", repeat=reroled):
            cost, roles, target = 0, [], iter(targets)
            for letter, (role, fault) in zip(letters, rows, strict=True):
                if letter == "D":
                    cost += 2
                    continue
                if fault in ("blank", "duplicate"):
                    break
                cost += (letter == "R") + 5 * (fault == "truncated")
                roles.append(next(target) if letter == "R" else role[:1])
            else:
                gaps = product(("", "u", "a"), repeat=len(roles) + 1) if len(rows) < 4 else [("",) * (len(roles) + 1)]
                for inserted in gaps:
                    mixed = "".join(a + b for a, b in zip(inserted, [*roles, ""], strict=True))
                    if not SOUND.match(mixed):
                        continue
                    kept, audit = iter(inserted), ""
                    for letter in letters:
                        audit += ("I" if letter != "D" and next(kept) else "") + letter
                    audit += "I" if next(kept) else ""
                    found = cost + 5 * sum(map(bool, inserted)), audit
                    best = min(best or found, found)
    return best


def coded(rows):
    seen = conversations._Conversation(1)
    for role, fault in rows:
        seen.see(1, role, fault)
    return "".join(seen.codes)


def test_repair_equals_a_full_search():
    draw = random.Random(4)
    roles = ["user", "assistant", "system", "tool", ""]
    for _ in range(250):
        rows = [(draw.choices(roles, [6, 6, 2, 1, 1])[0], draw.choice([None] * 6 + ["blank", "duplicate", "truncated"]))
                for _ in range(draw.randint(0, 6))]
        assert conversations.repair(coded(rows))[:2] == cheapest(rows), rows


def test_blocks_do_not_change_the_repair(monkeypatch):
    draw = random.Random(5)
    for _ in range(20):
        codes = "".join(draw.choices("uasxUA!-", [9, 9, 1, 1, 1, 1, 2, 1], k=draw.randint(20, 60)))
        whole = conversations.repair(codes)
        monkeypatch.setattr(conversations, "BLOCK", 7)
        conversations.repair.cache_clear()
        assert conversations.repair(codes) == whole
        monkeypatch.setattr(conversations, "BLOCK", 64)
        conversations.repair.cache_clear()


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!  \n"),  # sound
    (2, 0, "user", "A?"), (2, 0, "user", "A?"), (2, 3, "user", "Well."), (2, 4, "assistant", "cut of"), (2, 5, "tool", None),
    (3, None, "assistant", "Yes."), (3, None, None, "No."), (3, 7, "assistant", "Yes."),
    (4, 1, "user", "Anyone?"),
]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(*row, "x") for row in TURNS]
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, fault string").repartition(3)


def test_audits(spark, turns):
    asked = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id int")
    found = {row.conv_id: tuple(row)[1:] for row in conversations.conversation_audits(turns, asked).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Hi.\nassistant:Hello!  \n")),
        2: (2, 1, 1, 1, 3, 7, "KDRDD", digest("user:A?\nassistant:Well.")),
        3: (0, 0, 1, 0, 2, 3, "RKD", digest("user:No.\nassistant:Yes.")),
        4: (0, 0, 0, 0, 0, 2, "D", digest("")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
    }


def test_repaired_turns(spark, turns):
    rows = conversations.repaired_turns(turns.where("conv_id in (1, 2, 4)")).orderBy("conv_id", "position").collect()
    assert [tuple(row) for row in rows] == [
        (1, 0, "K", "system", "Be brief."), (1, 1, "K", "user", "Hi."), (1, 2, "K", "assistant", "Hello!  \n"),
        (2, 0, "K", "user", "A?"), (2, 1, "R", "assistant", "Well."),
    ]


def test_no_turns(spark, turns):
    nothing = turns.limit(0)
    assert conversations.conversation_audits(nothing, nothing).collect() == []
    assert conversations.repaired_turns(nothing).collect() == []
