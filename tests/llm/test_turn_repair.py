"""Cheapest edits against trying all of them, and repaired turns, on made-up conversations."""

import hashlib
import heapq
import random
import re
import time

from gwasflow.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """The cheapest edits by uniform-cost search over whole edit strings, with the roles that stay."""
    queue = [(0, "", "", 0)]
    while True:
        price, audit, roles, at = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return price, audit
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (price + 2, audit + "D", roles, at + 1))
            if fault in ("", "truncated"):
                broken = 5 * (fault != "")
                heapq.heappush(queue, (price + broken, audit + "K", roles + role, at + 1))
                for new in "ua":
                    heapq.heappush(queue, (price + broken + 1, audit + "R", roles + new, at + 1))
        for new in "ua":
            heapq.heappush(queue, (price + 5, audit + "I", roles + new, at))


def test_cheapest_edits():
    rng = random.Random(2)
    for _ in range(150):
        turns = [(rng.choice("suaua "), rng.choice(("", "", "", "truncated", "blank", "duplicate"))) for _ in range(rng.randint(0, 5))]
        assert turn_repair._Search(turns).cheapest() == cheapest(turns)


def test_spans_change_nothing(monkeypatch):
    rng = random.Random(3)
    talks = [[(rng.choice("suaua"), rng.choice(("", "", "truncated", "blank"))) for _ in range(40)] for _ in range(60)]
    whole = [turn_repair._Search(turns).cheapest() for turns in talks]
    monkeypatch.setattr(turn_repair, "_SPAN", 3)
    assert [turn_repair._Search(turns).cheapest() for turns in talks] == whole


def test_long_conversation_in_linear_time():
    turns = [(random.Random(i).choice("ua"), "") for i in range(50_000)]
    began = time.process_time()
    price, audit = turn_repair._Search(turns).cheapest()
    assert len(audit) >= 50_000 and price > 0 and time.process_time() - began < 60


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "user", "Why?"), (1, 4, "assistant", "So."), (1, 5, "user", "and then"),
        (2, None, None, None), (2, 3, "assistant", "Hello."), (2, 3, "assistant", "Again."), (3, 7, "user", "\n"),
    ]
    damaged = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("audit", turn_repair.F.lit("x"))
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id int")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_digests(damaged, ids).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (1, 0, 1, 1, 1, 4, "KKDKD", digest("system:Be brief.\nuser:Why?\nassistant:So.")),
        2: (0, 1, 0, 0, 2, 3, "DRK", digest("user:Again.\nassistant:Hello.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    assert turn_repair.repair_digests(damaged.limit(0)).count() == 0
