"""Repeated passages against a search over all word windows."""

import random

import pytest

from gwasflow.llm import repeated_passages as rp


def shared_words(docs: dict, min_words: int) -> set:
    """(doc, word index) of every word in a window that another document has too."""
    owners = {}
    for doc, words in docs.items():
        for i in range(len(words) - min_words + 1):
            owners.setdefault(tuple(words[i : i + min_words]), set()).add(doc)
    return {
        (doc, i + k) for doc, words in docs.items() for i in range(len(words) - min_words + 1)
        if len(owners[tuple(words[i : i + min_words])]) > 1 for k in range(min_words)
    }


@pytest.mark.parametrize("min_words", [50, 20])
def test_equals_search_over_all_windows(spark, min_words):
    rng = random.Random(min_words)
    passages = [[f"p{n}w{i}" for i in range(rng.randint(min_words - 3, 3 * min_words))] for n in range(12)]
    docs = {}
    for doc in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [f"d{doc}x{rng.randrange(10**6)}" for _ in range(rng.randint(0, 40))]
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 2)
            words += passage[cut:] if rng.random() < 0.5 else passage[: len(passage) - cut]
        docs[doc] = words
    docs[60] = docs[61] = ["again"] * 200
    docs[62] = ["alone"] * 200
    table = spark.createDataFrame([(d, rng.choice([" ", "\n", " \t"]).join(w)) for d, w in docs.items()], "doc_id long, text string")
    out = rp.repeated_passages(table, min_words).collect()
    assert {(r.doc_id, r.start_word + k) for r in out for k in range(r.n_words)} == shared_words(docs, min_words)
    assert all(r.doc_id != r.other_doc_id and (not r.first or r.doc_id < r.other_doc_id) for r in out)
    left = {r.doc_id: (r.text or "").split() for r in rp.cut_repeats(table, min_words).collect()}
    assert not shared_words(left, min_words)
    assert len(left[62]) == 200 and len(left[60]) == 200 and 61 not in left


def test_odd_rows(spark):
    passage = " ".join(f"é{i}" for i in range(60))
    rows = [(1, "begin " + passage + " end", 7, "a"), (2, passage, 7, "b"), (3, None, 7, "c"), (4, "", 7, "d"), (None, passage + " tail", 7, "e"), (2, passage, 7, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, positions string")
    out = {(r.doc_id, r.text) for r in rp.cut_repeats(docs).collect()}
    assert {(3, None), (4, ""), (None, passage + " tail")} <= out
    assert (1, "begin end") in out and len(out) == 4
    assert rp.cut_repeats(docs).columns == docs.columns
    assert rp.cut_repeats(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_or_have_none(spark):
    one, two = (" ".join(f"{p}{i}" for i in range(60)) for p in "pq")
    clean = " ".join(f"c{i}" for i in range(200))
    rows = [(1, one), (5, "a b " + one + " c"), (5, clean), (5, "short"), (None, two), (None, "x " + two + " y"), (None, clean + " z"), (7, None), (7, "seven")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {(r.doc_id, r.start_word, r.n_words, r.other_doc_id, r.first) for r in rp.repeated_passages(docs).collect()}
    assert {(1, 0, 60, 5, True), (5, 2, 60, 1, False), (None, 0, 200, 5, True), (5, 0, 200, None, False)} <= found
    assert sum(r[0] is None and r[3] is None for r in found) == 2 and len(found) == 6
    out = [(r.doc_id, r.text) for r in rp.cut_repeats(docs).collect()]
    assert {(1, one), (5, "a b c"), (5, "short"), (None, clean + " z"), (7, None), (7, "seven")} <= set(out)
    assert len({(None, two), (None, "x y"), (None, "x " + two + " y")} & set(out)) in (1, 2) and sum((t or "").count(two) for _, t in out) == 1
