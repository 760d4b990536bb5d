"""Fingerprints and groups against plain Python versions."""

import random

import pytest
import xxhash

from gwasflow.llm import simhash
from gwasflow.llm.components import connected_components


def plain_groups(nodes, linked):
    """Smallest reachable node of each, by repeated search."""
    root = {}
    for start in sorted(nodes):
        todo = [start] if start not in root else []
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += [other for other in nodes if other not in root and linked(node, other)]
    return root


def test_connected_components(spark):
    rng = random.Random(3)
    edges = {(rng.randrange(300), rng.randrange(300)) for _ in range(140)} | {(i, i + 1) for i in range(400, 480)} | {(500, i) for i in range(501, 700)}
    both = edges | {(b, a) for a, b in edges}
    nodes = {n for a, b in edges for n in (a, b) if a != b}
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(sorted(edges), "a long, b long")).collect()}
    assert out == plain_groups(nodes, lambda a, b: (a, b) in both)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_counts_bits():
    text = "The quick\tbrown\n\nfox the QUICK brown fox é"
    words = [w.encode() for w in "the quick brown fox the quick brown fox é".split()]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Only TWO") == xxhash.xxh64_intdigest(b"only two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("largest_block", [256, 2])
def test_links_equal_brute_force(spark, monkeypatch, largest_block):
    """With and without blocks that are too large for pairs."""
    monkeypatch.setattr(simhash, "LARGEST_BLOCK", largest_block)
    rng = random.Random(11)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.add(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    signed = [p - (p >> 63 << 64) for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = plain_groups(signed, lambda a, b: (a ^ b & ((1 << 64) - 1) if a >= 0 <= b else (a ^ b) & ((1 << 64) - 1)).bit_count() <= 2)
    assert {p: found.get(p, p) for p in signed} == expected


def test_groups_and_kept_documents(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long), (3, long), (9, long + " more"), (1, None), (2, " "), (4, "something else entirely"), (4, "something else entirely"), (None, "no id here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert {(5, 3), (3, 3), (1, 1), (2, 1), (4, 4), (None, None)} <= groups
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect() if r.doc_id != 9) == ["1", "3", "4", "4", "None"]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
