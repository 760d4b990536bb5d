"""Runs of repeated words against a search of every period, on made-up words."""

import hashlib
import random

from gwasflow.llm import repetition


def every_run(words, least=24):
    """Runs found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(least, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(rng):
    words = []
    while rng.random() < 0.85:
        phrase = rng.choices("abcdefghijé"[: rng.choice((1, 2, 3, 11))], k=rng.randint(1, 30))
        times = rng.choice((1, 1, 2, 3, 4, 9))
        words += (phrase * times)[: len(phrase) * times - rng.randint(0, len(phrase) - 1)]
    return words


def test_same_runs_as_trying_all_periods(spark):
    rng = random.Random(8)
    texts = [made_up(rng) for _ in range(1500)] + [["x"] * 50_000, ["a", "b", "c"] * 8, ["a", "b", "c"] * 8 + ["a"], ["w"] * 23]
    rows = [(i, rng.choice((" ", "\n", " \t ")).join(words)) for i, words in enumerate(texts)] + [(-1, None), (-2, ""), (-3, " \n"), (0, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "runs")  # a name that clashes
    docs = docs.withColumnRenamed("runs", "doc_id").selectExpr("doc_id", "text", "'old' as runs", "1 as start")
    out = repetition.collapse_runs(docs).collect()
    assert len(out) == len(rows) and out[0].start == 1
    for row in out:
        words = (row.text or "").split()
        expected = every_run(words) if len(set(words)) > 1 else ([(0, len(words), 1)] if len(words) >= 24 else [])
        assert [tuple(run) for run in row.runs] == expected
        assert row.collapsed == without(words, expected)


def test_digests(spark):
    text = " ".join(["one"] + ["a", "b"] * 15 + ["two"] + ["c"] * 30 + ["d", "e", "f"] * 10)
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found, none = repetition.run_digests(rows).orderBy("doc_id").collect()
    assert (found.n_runs, found.start, found.length, found.period, found.exponent_milli) == (3, 32, 30, 1, 30_000)
    assert found.runs_sha256 == hashlib.sha256(b"1,30,2\n32,30,1\n62,30,3\n").hexdigest()
    assert found.collapsed_sha256 == hashlib.sha256(b"one a b two c d e f").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, empty, empty)
    assert repetition.run_digests(rows.limit(0)).count() == 0
