"""Chat records of many layouts as one marked-up training format.

Data sets store conversations as prompt and response fields, as instructions
with input and output, or as lists of messages under various names.  The nested
field paths of a record are hashed to a fingerprint, which selects a declarative
mapping from its layout to canonical turns of a role and a text.

A turn is formatted as ``<turn ROLE>``, its text and ``</turn>``, each on lines
of their own.  A backslash goes before any such mark inside a text, so marks
can't be forged and the text can be read back exactly.  The loss mask says which
characters of the output a model learns to write: the assistant's texts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
_MARKS = r"(<turn |</turn>)"
_TURN = r"(?s)<turn ([^>\n]*)>\n(.*?)\n</turn>\n"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    With ``items``, the turns are the list of that name and ``fields`` gives the
    names of their role and text.  Without, each entry of ``fields`` is a role
    and the field with its text.  ``roles`` renames roles; fields in
    ``optional`` may be missing."""

    fields: tuple[tuple[str, str], ...]
    items: str | None = None
    roles: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> Iterator[str]:
        names = [name for _, name in self.fields]
        for count in range(len(self.optional) + 1):
            for missing in combinations(self.optional, count):
                held = [n for n in names if n not in missing]
                yield _hash([self.items, *(f"{self.items}[].{n}" for n in held)] if self.items else held)

    def turns(self, record: dict) -> list[dict]:
        if self.items:
            (_, role), (_, text) = self.fields
            found = [(item.get(role), item.get(text)) for item in record[self.items] or []]
        else:
            # Neighbouring fields of one role (an instruction and its input) are one turn.
            found = []
            for role, name in self.fields:
                if name in record and found and found[-1][0] == role:
                    found[-1] = (role, "\n\n".join(filter(None, (found[-1][1], _text(record[name])))))
                elif name in record:
                    found.append((role, record[name]))
        names = dict(self.roles)
        return [{"role": names.get(role, _text(role)), "text": _text(text)} for role, text in found]


def _text(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


_SHARED_ROLES = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"))
LAYOUTS = (
    Layout((("role", "role"), ("text", "content")), items="messages"),
    Layout((("role", "from"), ("text", "value")), items="conversations", roles=_SHARED_ROLES),
    Layout((("role", "role"), ("text", "text")), items="turns"),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout((("user", "question"), ("assistant", "answer"))),
    Layout((("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
)


def _hash(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _paths(value: object, prefix: str = "") -> set[str]:
    """Nested field paths of a parsed record; list elements share the path ``name[]``."""
    if isinstance(value, dict):
        return {p for name, inner in value.items() for p in ({f"{prefix}{name}"} | _paths(inner, f"{prefix}{name}."))}
    if isinstance(value, list):
        return {p for inner in value for p in _paths(inner, f"{prefix.removesuffix('.')}[].")}
    return set()


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns of a chat record given as JSON text, ``array<struct<role, text>>``.

    Fields that no layout names are ignored, so records may carry others.  Null
    texts and roles become empty.  Records that aren't JSON objects or whose
    layout has no mapping give null."""
    mappings = {fingerprint: layout for layout in layouts for fingerprint in layout.fingerprints()}
    known = {p for layout in layouts for _, n in layout.fields for p in ([layout.items, f"{layout.items}[].{n}"] if layout.items else [n])}

    def turns(records: pd.Series) -> pd.Series:
        return pd.Series([_canonical(r, mappings, known) for r in records], dtype=object)

    return F.pandas_udf(turns, TURNS)(record)


def _canonical(source: str | None, mappings: dict[str, Layout], known: set[str]) -> list[dict] | None:
    try:
        record = json.loads(source or "null")
    except ValueError:
        return None
    layout = mappings.get(_hash(list(_paths(record) & known)))
    return layout.turns(record) if layout else None


def format_turn(role: Column, text: Column) -> Column:
    """One turn with its marks, ``loss_start`` (from 0) and ``loss_length`` in characters.

    The loss mask covers the text of assistant turns and nothing of others."""
    head = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))
    body = F.regexp_replace(text, _MARKS, r"\\$1")
    return F.struct(
        F.concat(head, body, F.lit("\n</turn>\n")).alias("formatted"), F.length(head).alias("loss_start"),
        F.when(role == "assistant", F.length(body)).otherwise(0).alias("loss_length"),
    )


def unescape(text: Column) -> Column:
    """The original of a text taken from the output."""
    return F.regexp_replace(text, r"\\" + _MARKS, "$1")


def read_turns(formatted: Column) -> Column:
    """The turns in formatted text: ``array<struct<role, text>>``."""
    marked = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0))
    return F.transform(marked, lambda turn: F.struct(
        F.url_decode(F.regexp_extract(turn, _TURN, 1)).alias("role"), unescape(F.regexp_extract(turn, _TURN, 2)).alias("text"),
    ))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations stored by turn: ``conv_id, turn, role, text``.

    Returns a row per turn with ``conv_id``, ``turn``, ``part`` (its number
    within the row's record), ``formatted``, ``loss_start`` and ``loss_length``;
    the output of a conversation is its ``formatted`` texts in order.  So no row
    has to hold a whole conversation, however long.  Each row's role and text
    pass through the mapping for lists of turns, as records do."""
    record = F.to_json(F.struct(F.array(F.struct("role", "text")).alias("turns")), {"ignoreNullFields": "false"})
    turns = rows.select("conv_id", "turn", F.posexplode(canonical_turns(record)).alias("part", "said"))
    return turns.select("conv_id", "turn", "part", format_turn(F.col("said.role"), F.col("said.text")).alias("_out")).select("conv_id", "turn", "part", "_out.*")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read the output back and digest what it says.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` over role, newline, text and
    newline of each turn; ``loss_chars`` and ``loss_sha256`` of the text under the
    loss mask; ``formatted_chars``.  Turns go by number; repeated numbers go by
    their formatted text.  A digest is sequential, so one task reads the turns
    of a conversation, but as a sorted stream that it never holds."""
    formatted = format_conversations(rows)
    masked = F.expr("substring(formatted, loss_start + 1, loss_length)")
    read = formatted.select(
        "conv_id", "turn", "formatted", F.length("formatted").alias("chars"), F.explode(read_turns(F.col("formatted"))).alias("said"), unescape(masked).alias("loss")
    ).select("conv_id", "turn", "formatted", "chars", "said.role", "said.text", "loss")
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").drop("turn", "formatted")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, chars, role, text, loss in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append(finish(current, state))
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += int(chars)
            yield pd.DataFrame(done, columns=columns)
        if state is not None:
            yield pd.DataFrame([finish(current, state)], columns=columns)

    def finish(conv_id: object, state: list) -> tuple:
        return (conv_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(digest, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
