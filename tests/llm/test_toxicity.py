"""Held-out accuracy of the toxicity classifier, and odd rows."""

import os
import random

from gwasflow.llm import toxicity


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = toxicity.document_toxicity(spark, folder)
    rows = scored.where("held_out").join(labels, "doc_id").select("toxic", "score", "predicted").collect()
    toxic, clean = [r for r in rows if r.toxic == 1], [r for r in rows if r.toxic == 0]
    pairs = sum(t.score > c.score for t in toxic for c in clean)
    assert pairs >= 0.95 * len(toxic) * len(clean)
    assert sum(r.predicted for r in toxic) >= 0.7 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.01 * len(clean)


def test_odd_rows(spark):
    rng = random.Random(2)  # made-up words; "grubble" marks the toxic texts
    words = ["river", "stone", "walk", "green", "under", "table"]
    rows = [(i, " ".join(rng.choices(words, k=30)) + (" you grubble" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (None, "walk under"), (902, "grubbles! " * 20_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(900, None)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept == {i for i in range(200) if i % 4} | {900, 901, None}
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0
