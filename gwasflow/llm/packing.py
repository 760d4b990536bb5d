"""Packing documents into training sequences of equal length.

Documents are encoded, cut into pieces of at most a sequence's length and
counted by length.  The plan is made from these counts alone: lengths are
placed longest first, each into the sequences that are emptiest so far
(shortest pack first).  Sequences filled alike share one pattern, so a step
places any number of pieces and the plan's size doesn't depend on their
number.  Pieces then find their place by their rank among those of their length.

There are only as many sequences as the tokens fill.  So where a length fits
nowhere whole, its first part fills the emptiest sequences and the rest waits as
a shorter piece.  Tokens that don't fill a whole sequence go to shorter ones
whose lengths are powers of two, so that no sequence needs padding.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gwasflow.llm.bpe import WORD_PATTERN, Vocabulary, default_vocabulary_path
from gwasflow.llm.wordhash import text_chunks
from gwasflow.sources.tables import load, store

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
CACHED_WORDS = 1_000_000
_CUT = re.compile(r"(?<=\S) ")
_TWO_BLANKS = re.compile(r"\s ")


class Placement(NamedTuple):
    """Where the pieces of one length with ranks from ``rank`` on go.

    Each puts ``tokens`` of its tokens, from ``skip`` on, at ``offset`` of a
    sequence of its own; the first one's is ``sequence``."""

    length: int
    rank: int
    pieces: int
    skip: int
    tokens: int
    sequence: int
    offset: int


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Placement]:
    """Place ``counts[length]`` pieces of each length into sequences of ``size`` tokens."""
    total = sum(length * count for length, count in counts.items())
    shapes = [(size, total // size)] + [(1 << b, total % size >> b & 1) for b in reversed(range(size.bit_length()))]
    open_packs, sequence = [], 0  # room (negative: the heap gives the smallest), first sequence, how many, filled
    for length, packs in shapes:
        if packs:
            open_packs.append((-length, sequence, packs, 0))
            sequence += packs
    waiting = defaultdict(list, {length: [(length, 0, count, 0)] for length, count in counts.items()})
    placed = []
    for length in range(max(counts, default=0), 0, -1):
        while waiting[length]:
            origin, rank, pieces, skip = waiting[length].pop()
            room, first, packs, filled = heapq.heappop(open_packs)
            taken, tokens = min(pieces, packs), min(length, -room)
            placed.append(Placement(origin, rank, taken, skip, tokens, first, filled))
            if taken < pieces:
                waiting[length].append((origin, rank + taken, pieces - taken, skip))
            if tokens < length:
                waiting[length - tokens].append((origin, rank, taken, skip + tokens))
            if taken < packs:
                heapq.heappush(open_packs, (room, first + taken, packs - taken, filled))
            if tokens < -room:
                heapq.heappush(open_packs, (room + tokens, first, taken, filled + tokens))
    return placed


class _Encoder(dict):
    """Encodes texts word by word; the ids of each word, with the blank before it, are kept as bytes.

    Neighbouring words never merge, so a text may be cut before any blank that
    follows a word.  Once full, the cache keeps what it has."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        merged = sorted((rank, token) for rank, token in vocabulary.merges.values())
        order = [t for t, word in enumerate(vocabulary.tokens) if len(word) == 1] + list(dict.fromkeys(token for _, token in merged))
        ranks = {vocabulary.tokens[token]: rank for rank, token in enumerate(order)}
        self.ids = [*order, *vocabulary.added.values()]
        added = {name: len(order) + i for i, name in enumerate(vocabulary.added)}
        self.library = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> bytes:
        first, *words = _CUT.split(text) if _TWO_BLANKS.search(text) else text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, words))

    def _encode(self, text: str) -> bytes:
        return array("I", map(self.ids.__getitem__, self.library.encode(text, allowed_special="all"))).tobytes()

    def __missing__(self, word: str) -> bytes:
        out = self._encode(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = out
        return out


class _Tables:
    """The vocabulary as it is sent to workers; each makes its own encoder and keeps it for later tasks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    @cached_property
    def encoder(self) -> _Encoder:
        return _Encoder(self.vocabulary)


def _pieces(docs: DataFrame, vocabulary: Vocabulary, size: int, end_token: int) -> DataFrame:
    """Encoded documents in pieces of ``size`` tokens and a rest.

    ``number`` counts pieces of equal length within ``part``, the task."""
    tables, end = docs.sparkSession.sparkContext.broadcast(_Tables(vocabulary)), np.uint32(end_token).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = tables.value.encoder, TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                ids = [encoder.encode(data[a:b].tobytes().decode()) + end for a, b in pairwise(offsets)]
                n_tokens = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                bounds = np.cumsum(n_tokens) - n_tokens
                count = -(-n_tokens // size)
                doc = np.repeat(np.arange(len(count)), count)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * size
                length = np.minimum(n_tokens[doc] - start, size)
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                number = np.empty(len(doc), dtype=np.int64)
                number[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=size + 1)
                edges = pa.array(np.append(bounds[doc] + start, n_tokens.sum()).astype(np.int32) * 4)  # pieces follow each other
                tokens = pa.Array.from_buffers(pa.binary(), len(doc), [None, edges.buffers()[1], pa.py_buffer(b"".join(ids))])
                columns = {"doc_tokens": n_tokens[doc], "start": start, "length": length, "part": np.full(len(doc), part), "number": number}
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(doc)), *map(pa.array, columns.values()), tokens], names=schema.names)

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("doc_tokens long, start long, length long, part long, number long, tokens binary")])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, vocabulary: Vocabulary, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Pack the tokens of all documents, each followed by ``end_token``, into sequences.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``tokens`` (its ids as 32-bit little-endian
    numbers), ``doc_tokens`` (of the whole document), ``sequence_id`` and
    ``offset`` there.  A sequence is its pieces in order of ``offset``, without
    gaps.  Every token lies in exactly one piece.  Null and empty texts hold the
    end token alone; rows with equal ids are documents of their own."""
    pieces = store(_pieces(docs, vocabulary, size, end_token), "token-pieces", compression="zstd")
    counts = store(pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")), "piece-counts")
    histogram = counts.groupBy("length").agg(F.sum("pieces")).collect()  # at most a row per length
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    places = docs.sparkSession.createDataFrame(plan(dict(map(tuple, histogram)), size), ", ".join(f"{name} long" for name in Placement._fields))
    places = places.withColumnsRenamed({"length": "of", "pieces": "places", "tokens": "taken"})
    ranked = pieces.join(ranks, ["length", "part"]).withColumn("nth", F.col("before") + F.col("number"))
    own = (F.col("length") == F.col("of")) & (F.col("nth") >= F.col("rank")) & (F.col("nth") < F.col("rank") + F.col("places"))
    return ranked.join(F.broadcast(places), own).select(  # the plan's size depends on the sequences' length alone
        "doc_id", (F.col("start") + F.col("skip")).alias("start"), F.col("taken").alias("length"),
        F.expr("substring(tokens, int(4 * skip + 1), int(4 * taken))").alias("tokens"), "doc_tokens",
        (F.col("sequence") + F.col("nth") - F.col("rank")).alias("sequence_id"), "offset",
    )


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Pack every document; the ids of each piece are given as their CRC-32 checksum."""
    packed = pack(load(spark, data_dir, "documents"), Vocabulary(vocabulary_path or default_vocabulary_path()))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
