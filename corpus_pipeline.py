"""From raw documents to token ids for training, in five stages.

Toxic documents go first, then all but one of each group of near-duplicates,
then passages that remaining documents share.  The rest is mixed from its
sources along a curriculum and encoded.  Stored tables don't keep the order of
their rows, so ``position`` says it: sort by it to read in training order.

    python -c "import corpus_pipeline as c; c.run(spark, '/data/corpus')"

The data folder holds the tables ``documents`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.llm import bpe, curriculum, repeated_passages, simhash, toxicity
from gwasflow.sources.tables import load, store


def _bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time, however long they are.

    The setting holds for the session; by default 10,000 rows go at once."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the table ``labels`` doesn't reject."""
    _bound_batches(spark)
    return toxicity.drop_toxic(docs, load(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    _bound_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one holds."""
    _bound_batches(spark)
    return repeated_passages.cut_repeats(docs, min_words=50)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target asks; ``position`` grows along
    the training order (with gaps)."""
    return curriculum.mix(docs).withColumn("position", F.monotonically_increasing_id())


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with its position in the training order."""
    _bound_batches(spark)
    vocabulary = bpe.Vocabulary(bpe.default_vocabulary_path(), cached_words=100_000)  # workers stay alive for all stages
    encoded = bpe.encode(docs.select("position", "doc_id", "lang", "source", "text"), vocabulary, keep_text=False)
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored and
    read back, so a lost machine costs no finished stage."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
