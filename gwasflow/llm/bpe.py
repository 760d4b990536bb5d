"""Byte-level BPE encoding and decoding of document texts.

The encoder doesn't replay merges.  For each word it finds the longest token
at every position in one Aho-Corasick pass, then walks forward taking the
longest token that is compatible with the one before it, falling back to
shorter tokens and stepping back where none fits.  Two neighbouring tokens are
compatible when merging their joined bytes would give the same two tokens; a
sequence whose neighbours are all compatible is exactly the merge result.  Each
position is visited once per word, so the time is linear.

The decoder looks ids up in one offset table over the joined token bytes.

Vocabulary files are the JSON files of byte-level BPE tokenizers; their path
is a parameter.  The driver reads the file and broadcasts the tables, whose
size the vocabulary fixes.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from gwasflow.llm.wordhash import runs, text_chunks
from gwasflow.sources.tables import load

# How byte-level tokenizers cut text into words before merging.
WORD_PATTERN = r" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
CACHED_WORDS = 1_000_000
CACHED_PAIRS = 500_000
CHUNK_IDS = 500_000
_NEVER = float("inf")


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    kept = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and added tokens of one vocabulary file.

    Each Python worker keeps the tokens of up to ``cached_words`` words, at
    about 200 bytes a word: more are faster, fewer take less memory."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        self.cached_words = cached_words
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = _byte_alphabet()
        names = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*names.values(), *self.added.values()]) + 1
        self.tokens: list[bytes] = [b""] * size
        for name, token in names.items():
            if name not in self.added:
                self.tokens[token] = bytes(alphabet[c] for c in name)
        for name, token in self.added.items():
            self.tokens[token] = name.encode()
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[names[left], names[right]] = (rank, names[left + right])

    # Made where first used: each Python worker makes its own and keeps it for later tasks.
    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self)

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self)


class Encoder:
    """Encodes text; one per Python worker, with its own cache of words."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges = vocabulary.merges
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: left, right, rank of the merge that makes it
        for (left, right), (rank, token) in self.merges.items():
            self.parts.setdefault(token, (left, right, rank))
        self.tokens, self.lengths = vocabulary.tokens, [len(t) for t in vocabulary.tokens]
        # Tokens that merging can reach: single bytes and results of merges.
        self.ids = {word: t for t, word in enumerate(self.tokens) if t in self.parts or len(word) == 1}
        self.automaton = ahocorasick.Automaton()
        for word, token in self.ids.items():
            self.automaton.add_word(word.decode("latin-1"), (len(word), token))
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.compatible: dict[int, bool] = {}  # by left token * 2**32 + right token
        self.words = regex.compile(WORD_PATTERN)
        self.added = vocabulary.added
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.cache = _WordCache(self, vocabulary.cached_words)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, merges applied within each word."""
        if self.special is None or not self.special.search(text):
            return np.frombuffer(self._plain(text), dtype=np.int32)
        pieces = self.special.split(text)
        return np.frombuffer(b"".join(
            np.int32(self.added[piece]).tobytes() if i % 2 else self._plain(piece) for i, piece in enumerate(pieces)
        ), dtype=np.int32)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.cache.__getitem__, self.words.findall(text)))

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens of one word by backtracking over longest matches."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        parts, lengths, fits = self.parts, self.lengths, self.compatible
        longest: dict[int, int] = {}
        for end, (length, token) in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - length] = token  # ends ascend, so the longest token stays
        size, position, out, dead = len(word), 0, [], set()
        last, token = None, longest[0]
        while position < size:
            while token is not None:
                after = position + lengths[token]
                if after not in dead:
                    if last is None:
                        break
                    pair = last << 32 | token
                    if fits[pair] if pair in fits else self._fits(last, token):
                        break
                token = self._shorter(token)
            if token is None:
                dead.add(position)
                token = out.pop()
                position -= lengths[token]
                last = out[-1] if out else None
                token = self._shorter(token)
            else:
                out.append(token)
                position, last = after, token
                token = longest.get(position)
        return out

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self.shorter:
            word = self.tokens[token]
            found = (self.ids.get(word[:n]) for n in range(len(word) - 1, 0, -1))
            self.shorter[token] = next((t for t in found if t is not None), None)
        return self.shorter[token]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens leaves both as they are.

        The answer enters the compatibility table."""
        if len(self.compatible) > CACHED_PAIRS:
            self.compatible.clear()
        self.compatible[left << 32 | right] = out = not any(
            self._crosses(x, made_x, gone_x, y, made_y, gone_y)
            for x, made_x, gone_x in self._spine(left, 1)
            for y, made_y, gone_y in self._spine(right, 0)
        )
        return out

    def _crosses(self, x: int, made_x: float, gone_x: float, y: int, made_y: float, gone_y: float) -> bool:
        """Whether pieces x and y on both sides of the border merge.

        They must stand side by side at some time and their merge must come
        before those that absorb either.  Equal ranks merge from the left."""
        merge = self.merges.get((x, y))
        return merge is not None and made_y < gone_x and made_x <= gone_y and merge[0] < gone_x and merge[0] <= gone_y

    def _spine(self, token: int, side: int) -> Iterator[tuple[int, float, float]]:
        """The pieces at one edge of a token, with the ranks that make and absorb them."""
        gone = _NEVER
        while token in self.parts:
            yield token, self.parts[token][2], gone
            gone, token = self.parts[token][2], self.parts[token][side]
        yield token, -1, gone


class _WordCache(dict):
    """Encoded words as bytes of 32-bit ids, filled when first asked for.

    Once full it keeps what it has: frequent words come early."""

    def __init__(self, encoder: Encoder, most: int):
        super().__init__()
        self.encoder, self.most = encoder, most

    def __missing__(self, word: str) -> bytes:
        out = array("i", self.encoder.encode_word(word.encode())).tobytes()
        if len(self) < self.most:
            self[word] = out
        return out


class Decoder:
    """Turns ids back into text by one table of byte offsets."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = np.frombuffer(b"".join(vocabulary.tokens), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in vocabulary.tokens])])

    def decode(self, ids: np.ndarray) -> str:
        ids = np.asarray(ids, dtype=np.int64)
        starts, ends = self.offsets[ids], self.offsets[ids + 1]
        lengths = ends - starts
        before = np.cumsum(lengths) - lengths
        return self.data[np.repeat(starts - before, lengths) + np.arange(lengths.sum())].tobytes().decode("utf-8", "replace")


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids", keep_text: bool = True) -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``.

    Null and empty texts have no tokens.  All rows and columns stay; a column
    already called ``ids`` is replaced.  The strings of added tokens (such as
    an end-of-text mark) become these tokens, as tokenizers do by default.
    Without ``keep_text`` the texts don't travel back from Python."""
    tables = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tables.value.encoder
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, text):
                found = [encoder.encode(data[a:b].tobytes().decode()) for a, b in pairwise(offsets)]
                yield _with_lists(rows.select(kept), ids, found)

    rest = docs.drop(ids)
    kept = [c for c in rest.columns if keep_text or c != text]
    return rest.mapInArrow(encode_texts, StructType([*(rest.schema[c] for c in kept), StructField(ids, ArrayType(IntegerType()))]))


def _with_lists(rows: pa.RecordBatch, name: str, lists: list[np.ndarray]) -> pa.RecordBatch:
    bounds = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return rows.append_column(name, pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(lists))))


def decode(tokens: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "decoded", keep_ids: bool = True) -> DataFrame:
    """Add the text that each list of token ids stands for.

    Null lists give an empty text.  Bytes that aren't valid UTF-8, which only
    cut-up lists hold, become replacement characters.  Without ``keep_ids`` the
    lists don't travel back from Python."""
    tables = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = tables.value.decoder
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            for row, end in runs(np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()]), CHUNK_IDS):
                texts = [decoder.decode(x.values.to_numpy() if x.is_valid else ()) for x in lists.slice(row, end - row)]
                yield batch.slice(row, end - row).select(kept).append_column(text, pa.array(texts, pa.string()))

    rest = tokens.drop(text)
    kept = [c for c in rest.columns if keep_ids or c != ids]
    return rest.mapInArrow(decode_ids, StructType([*(rest.schema[c] for c in kept), StructField(text, StringType())]))


def default_vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; per document, the number of tokens and
    SHA-256 digests of the ids and of the decoded text."""
    vocabulary = Vocabulary(vocabulary_path or default_vocabulary_path())
    encoded = encode(load(spark, data_dir, "documents").select("doc_id", "text"), vocabulary, keep_text=False).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded = decode(encoded, vocabulary, keep_ids=False)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
