"""Document measures against plain Python, and host verdicts."""

import random
import re

from gwasflow.llm import host_quality


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_python(spark):
    rng = random.Random(4)
    pieces = ["a", "b", "c", "é", "#", "<x>", "🙂", " ", " ", " ", "\n", "\t", "\x0b", "\xa0", "a b c\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 120))) for _ in range(400)] + ["", " \n ", "a a a a a a", "x y z " * 3000]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)] + [(-1, None, "s", 0)], "doc_id long, text string, source string, n_words int")
    out = {r.doc_id: r for r in host_quality.measure(docs).collect()}
    for i, text in [*enumerate(texts[:-1]), (-1, "")]:
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), repr(text)
    assert out[len(texts) - 1].n_repeat_words == 9000


def test_few_failures_do_not_condemn_a_host(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [("good", good)] * 95 + [("good", bad)] * 5 + [("bad", bad)] * 95 + [("bad", good)] * 5 + [("small", bad), ("small", good), ("small", good), (None, good)]
    rows += [(f"host{i}", good) for i in range(30) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string")
    out = host_quality.judge(host_quality.measure(docs)).collect()
    assert len(out) == len(rows)
    assert {r.source for r in out if r.host_rejected} == {"bad"}
    assert all(r.kept == (r.text == good and r.source != "bad") for r in out)
    assert host_quality.judge(host_quality.measure(docs.limit(0))).count() == 0
    assert host_quality.judge(host_quality.measure(docs.limit(1))).count() == 1
