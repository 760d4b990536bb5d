"""The training order through stored tables, on made-up documents."""

import random

import corpus_pipeline
from gwasflow.llm import curriculum
from gwasflow.sources.tables import store


def test_positions_give_the_training_order(spark):
    rng = random.Random(3)
    rows = [(i, "en", rng.choice("abc"), " ".join(str(rng.random()) for _ in range(rng.choice((1, 5, 300))))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    due = sorted((time, r.doc_id) for r in curriculum.assign_times(docs).collect() for time in r.times)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # several files of uneven size
    try:
        mixed = store(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
        tokens = store(corpus_pipeline.encode(spark, mixed, ""), "tokens")
    finally:
        spark.conf.unset(merge)
    assert len(tokens.inputFiles()) > 3
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == [doc for _, doc in due]
    assert tokens.select("position").distinct().count() == len(due)


NAMES = ("size", "place", "target", "source_size", "times", "time", "score", "_kept", "_cuts", "_id", "_text", "_number", "row")


def test_every_stage_keeps_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(6)
    passage = " ".join(f"shared{i}" for i in range(70))
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(120)) for _ in range(42)]
    texts[40:] = [texts[0], texts[40] + " " + passage, passage + " " + texts[41], None, "", "short"]
    rows = [(i, text, "en", rng.choice("ab"), len(text or ""), *range(len(NAMES))) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} int" for n in NAMES))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    current = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        current = store(stage(spark, current, str(tmp_path)), "stage")
        assert current.columns == docs.columns
        kept[name] = {r.doc_id: r for r in current.collect()}
        assert all(tuple(r)[5:] == tuple(range(len(NAMES))) for r in kept[name].values())
    assert set(kept["toxicity"]) == set(range(46))
    assert set(kept["near duplicates"]) == set(range(46)) - {40, 44}  # a copy, and one of two texts without words
    cut = kept["repeated passages"]
    assert set(cut) == set(kept["near duplicates"])
    assert cut[41].text == texts[41] and cut[42].text == texts[42][len(passage) + 1 :] and cut[42].n_chars == len(cut[42].text)
    mixed = store(corpus_pipeline.mix_sources(spark, current, ""), "mixed")
    assert set(mixed.columns) == {*docs.columns, "position"}
    tokens = corpus_pipeline.encode(spark, mixed, "").collect()
    assert sorted(r.doc_id for r in tokens) == sorted(r.doc_id for r in mixed.collect())
    assert all(r.n_tokens == len(r.token_ids) for r in tokens)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.count() == 0
