"""The encoder against the tokenizers library, and exact round trips."""

import os
import random

import pytest
from tokenizers import Tokenizer

from gwasflow.llm import bpe

# Made-up pieces that are hard to cut into words or to merge.
PIECES = [
    "a", "b", " ", "  ", "\n", "\t", "é", "ß", "世", "界", "🙂", "'s", "'LL", "1", "½", "_", "-", "\x1c", "\x85", "\xa0",
    "　", "the", "ing", "aaaa", "\r", "\x0b", "\x00", "<|endoftext|>", "<|", "́", "Ⅷ", "http://", "====",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary_path())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.default_vocabulary_path())


def test_same_ids_as_the_library(library, vocabulary):
    encoder, decoder, rng = bpe.Encoder(vocabulary), bpe.Decoder(vocabulary), random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(2000)]
    texts += ["".join(rng.choices("aestinr ", k=80)) for _ in range(2000)]
    for text in texts:
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert decoder.decode(ids) == text


def test_encode_and_decode_rows(spark, vocabulary, library):
    texts = [None, "", "one two", "one two", "x" * 50_000, "word " * 30_000]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    out = bpe.decode(bpe.encode(rows, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.decoded for r in out] == [t or "" for t in texts]
    assert [r.token_ids for r in out] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert bpe.encode(rows.limit(0), vocabulary).count() == 0
    short = bpe.encode(rows, vocabulary, keep_text=False)
    assert short.columns == ["doc_id", "token_ids"]
    again = bpe.decode(short, vocabulary, keep_ids=False).orderBy("doc_id").collect()
    assert [r.asDict() for r in again] == [{"doc_id": i, "decoded": t or ""} for i, t in enumerate(texts)]


def test_digests_cover_every_document(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = bpe.token_digests(spark, folder)
    assert out.count() == spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    assert out.where("n_tokens is null or ids_sha256 is null or decoded_sha256 is null").count() == 0
