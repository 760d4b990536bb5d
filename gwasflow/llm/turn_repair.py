"""Finding and mending faults in the order and texts of conversations.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns are kept, given another
role, deleted, or inserted without text, each at its price, and the cheapest
edits are wanted: of equally cheap ones, those whose initials come first in
ASCII order.

They are found by iterative-deepening A*.  A depth-first search tries edits in
that order and gives up where the price so far and the least that the remaining
faults cost exceed a bound; the bound then rises.  A table remembers with how
much money left each state has failed, so no state is searched twice for the same.
The first path to the end is the answer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gwasflow.sources.tables import store

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5  # prices; the last is for keeping a text that breaks off
ROLES = {"u": "user", "a": "assistant"}
_NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}  # the turn to follow each; the first may also be the system's
_SPAN = 64  # turns searched at a time
_WORD = r"[^\x20\x09-\x0D]"


class _Search:
    """Cheapest edits of one conversation, given as role initial and fault of each turn.

    A state is the number of turns dealt with and the initial of the last one that stays."""

    def __init__(self, turns: list[tuple[str, str]]):
        self.turns = turns
        self.least = [*accumulate((DELETE * (fault != "") for _, fault in reversed(turns)), initial=0)][::-1]
        self.failed: dict[tuple[int, str], int] = {}
        self.solved: dict[tuple[int, str], tuple[int, str, tuple[int, str] | None]] = {}

    def cheapest(self) -> tuple[int, str]:
        """Price and initials of the edits."""
        # The search goes as deep as there are turns, so long conversations are solved span by span from the end.
        more = 0
        for start in range(len(self.turns) // _SPAN * _SPAN, 0, -_SPAN):
            more += min(self._deepen((start, last)) for last in _NEXT) - self.least[start]
            for at in range(start - _SPAN, start):
                self.least[at] += more
        price = self._deepen((0, ""))
        edits, state = [], (0, "")
        while state:
            _, edit, state = self.solved[state]
            edits.append(edit)
        return price, "".join(edits)

    def _deepen(self, state: tuple[int, str]) -> int:
        bound = self.least[state[0]]
        while not self._descend(state, bound):
            bound += 1
        return self.solved[state][0]

    def _descend(self, state: tuple[int, str], money: int) -> bool:
        if state in self.solved:
            return self.solved[state][0] <= money
        if money < self.least[state[0]] or money <= self.failed.get(state, -1):
            return False
        if state[0] == len(self.turns) and state[1] in ("", "a"):
            self.solved[state] = (0, "", None)
            return True
        for edit, price, after in self._edits(*state):
            if self._descend(after, money - price):
                self.solved[state] = (money, edit, after)
                return True
        self.failed[state] = money
        return False

    def _edits(self, at: int, last: str) -> Iterator[tuple[str, int, tuple[int, str]]]:
        """Possible edits in ASCII order of their initials."""
        following = _NEXT[last]
        role, fault = self.turns[at] if at < len(self.turns) else ("", "gone")
        if fault != "gone":
            yield "D", DELETE, (at + 1, last)
        yield "I", INSERT, (at, following)
        if fault in ("", "truncated"):
            broken = TRUNCATED * (fault != "")
            if role == following or (role == "s" and not last):
                yield "K", broken, (at + 1, role)
            yield "R", REROLE + broken, (at + 1, following)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _by_conversation(rows: DataFrame, work: Callable[[object, Iterator[tuple]], Iterable[tuple]], schema: StructType) -> DataFrame:
    """Apply ``work`` to each conversation of sorted rows, which pass as a stream."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done = (out for conv_id, turns in groupby(values, itemgetter(0)) for out in work(conv_id, turns))
        for chunk in batched(done, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*chunk), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def _schema(rows: DataFrame, columns: str) -> StructType:
    return StructType([rows.schema["conv_id"], *StructType.fromDDL(columns)])


def _turns(rows: DataFrame) -> DataFrame:
    blank = F.lit(" ")
    return rows.select("conv_id", F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), blank).alias("role"), F.coalesce(F.col("text").cast("string"), blank).alias("text"))


def find_faults(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    ``rows`` hold ``conv_id``, ``turn``, ``role`` and ``text``, null roles and
    texts counting as one blank.  Turns go by number (none first), equal
    numbers by role and text.  Returns per conversation, and for every
    ``conv_id`` of ``conversations`` without rows: ``gaps`` (turn numbers that
    are missing), turns that are ``blank``, ``duplicate`` (said earlier by the
    same role) or ``truncated`` (not ending in a full stop, question or
    exclamation mark), ``illegal`` neighbours, the ``cost`` of the edits and
    ``audit``, their initials: keep, rerole, delete, insert.

    One task searches a conversation; it holds some hundred bytes per turn,
    never the texts."""
    turns = _turns(rows)
    fault = F.when(~F.col("text").rlike(_WORD), "blank").when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("")
    said = F.md5(F.to_json(F.struct("role", "text")))
    if conversations is not None:
        turns = turns.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    marked = _in_order(turns).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), said.alias("said"), F.col("text").isNotNull().alias("there"))

    def judge(conv_id: object, turns: Iterator[tuple]) -> Iterator[tuple]:
        seen, numbers, least, most, judged = set(), 0, None, None, []
        for _, turn, role, fault, said, there in turns:
            if not there:
                continue
            if turn is not None and turn != most:
                least, most, numbers = turn if least is None else least, turn, numbers + 1
            judged.append((role, "duplicate" if fault != "blank" and said in seen else fault))
            seen.add(said)
        count = [sum(fault == kind for _, fault in judged) for kind in ("blank", "duplicate", "truncated")]
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(judged, judged[1:]))
        yield conv_id, 0 if least is None else most - least + 1 - numbers, *count, illegal, *_Search(judged).cheapest()

    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _by_conversation(marked, judge, _schema(rows, columns))


def repair(rows: DataFrame, faults: DataFrame) -> DataFrame:
    """Carry out the edits that ``find_faults`` found for the same rows.

    Returns ``conv_id``, ``turn`` (numbered from 0), ``role`` and ``text`` of
    every turn that stays or is inserted; each partition holds whole
    conversations in order."""
    edits = faults.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    ordered = _in_order(_turns(rows).withColumn("kind", F.lit(1)).unionByName(edits), "kind").drop("kind")

    def edit(conv_id: object, turns: Iterator[tuple]) -> Iterator[tuple]:
        last, number = "", 0
        for step in next(turns)[3]:
            _, _, role, text = (None, None, "", "") if step == "I" else next(turns)
            if step == "D":
                continue
            if step in "IR":
                role = ROLES[_NEXT[last]]
            yield conv_id, number, role, text
            last, number = role[0], number + 1

    return _by_conversation(ordered, edit, _schema(rows, "turn long, role string, text string"))


def repair_digests(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The result of ``find_faults`` with ``repaired_sha256``, a digest of the
    repaired turns, each as ``role:text``, joined by newlines."""
    faults = store(find_faults(rows, conversations), "conversation-faults")

    def digest(conv_id: object, turns: Iterator[tuple]) -> Iterator[tuple]:
        state = hashlib.sha256()
        for _, turn, role, text in turns:
            state.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
        yield conv_id, state.hexdigest()

    digests = _by_conversation(repair(rows, faults), digest, _schema(rows, "repaired_sha256 string")).withColumnRenamed("conv_id", "_id")
    empty = F.lit(hashlib.sha256().hexdigest())
    joined = faults.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", empty))
