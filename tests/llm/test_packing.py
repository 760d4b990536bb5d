"""Packed documents put back together, and plans of every size."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gwasflow.llm import bpe, packing


@pytest.mark.parametrize("size", [1, 7, 64, 2048])
def test_plans_fill_sequences_without_gaps(size):
    rng = random.Random(size)
    for _ in range(50):
        counts = {rng.randint(1, size): rng.choice((1, 2, 50, 10**9)) for _ in range(rng.randint(0, 40))}
        placed = packing.plan(counts, size)
        assert sum(p.pieces * p.tokens for p in placed) == sum(length * count for length, count in counts.items())
        used = defaultdict(int)
        for p in placed:
            used[p.length, p.skip] += p.pieces
            assert p.skip + p.tokens <= p.length and p.offset + p.tokens <= size and p.rank + p.pieces <= counts[p.length]
        assert all(used[length, 0] == count for length, count in counts.items())
        assert len(placed) < 10 * size + 100


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(4)
    parts = ["word", "Ünï", "a", "\xa0", " ", "  ", "\n", "　", "\x1c", "it's", "<|endoftext|>", "7", "!?"]
    texts = [" ".join(rng.choices(parts, k=rng.choice((0, 3, 40, 900)))) for _ in range(300)] + [None, "", " ", "same", "same", "long " * 9000]
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id int, text string, start int").repartition(5)
    library = Tokenizer.from_file(bpe.default_vocabulary_path())
    expected = defaultdict(list)
    for i, text in enumerate(texts):
        expected[i // 2].append([*library.encode(text or "", add_special_tokens=False).ids, 1])
    size = 512
    pieces = packing.pack(docs, bpe.Vocabulary(bpe.default_vocabulary_path()), size).collect()
    sequences = defaultdict(list)
    found = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.tokens, dtype="<u4").tolist()
        assert len(ids) == piece.length
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        assert any(ids == doc[piece.start : piece.start + piece.length] and piece.doc_tokens == len(doc) for doc in expected[piece.doc_id])
        found[piece.doc_id] += ids
    assert {doc: sorted(ids) for doc, ids in found.items()} == {doc: sorted(sum(ids, [])) for doc, ids in expected.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    short = []
    for spans in sequences.values():
        spans.sort()
        assert [offset for offset, _ in spans] == np.cumsum([0, *(n for _, n in spans)])[:-1].tolist()
        short += [n for n in [sum(n for _, n in spans)] if n != size]
    assert len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, bpe.Vocabulary(bpe.default_vocabulary_path())).count() == 0
