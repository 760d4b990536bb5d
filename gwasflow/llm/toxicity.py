"""Toxicity scores from a linear classifier over character n-grams.

Every n-gram's presence in a text is scaled by its naive Bayes log-count ratio
(how much more often toxic than clean texts hold it), and a logistic regression
over the scaled features gives the score.  N-grams are hashed to a fixed number
of buckets, so the model has the same size for any corpus.

The model is fitted on a bounded sample of labelled documents: at most
``rows_per_class`` of either class, chosen by a hash of the document's id.
Scoring reads whole texts of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.sources.tables import cut_lineage, load

SIZES = (5, 6)
BUCKET_BITS = 20
FEATURES = 5_000
LEAST_TEXTS = 3  # n-grams of fewer sampled texts say nothing about others
ROWS_PER_CLASS = 4_000
PASSES = 150
PENALTY = 1e-4
REJECTED_FROM = 0.7


def ngram_buckets(text: str | None) -> np.ndarray:
    """Bucket of every character n-gram of the lower-cased text, repeats included."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    found = []
    for size in SIZES:
        count = max(0, len(codes) - size + 1)
        hashes = np.full(count, size, dtype=np.uint64)
        for i in range(size):
            hashes = (hashes ^ codes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        found.append(hashes >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Weight of each bucket (ratio times regression weight) and the intercept."""

    used: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Between 0 and 1, higher for likelier toxic texts."""
        buckets = ngram_buckets(text)
        buckets = np.unique(buckets[self.used[buckets]])
        value = self.intercept + self.weights[buckets].sum() / np.sqrt(max(1, len(buckets)))
        return float(1 / (1 + np.exp(-np.clip(value, -50, 50))))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """``text, toxic`` of about ``rows_per_class`` labelled documents per class at most.

    The sampled labels are small by this bound and are broadcast, so texts
    aren't shuffled."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, rows_per_class / max(1, counts.get(1, 0))).otherwise(rows_per_class / max(1, counts.get(0, 0)))
    return docs.select("doc_id", "text").join(F.broadcast(labels.where(draw < share)), "doc_id").select("text", "toxic")


def fit(sample: DataFrame) -> Model:
    """Fit the classifier on ``text, toxic`` rows (a bounded sample).

    Without rows of both classes every score is 0."""
    size = 1 << BUCKET_BITS
    sample = cut_lineage(sample)
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Model(np.zeros(size, dtype=bool), np.zeros(size), -50.0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, size), dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic, np.unique(ngram_buckets(text))] += 1
        held = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": held, "clean": counts[0, held], "toxic": counts[1, held]})

    per_bucket = sample.mapInPandas(count, "bucket int, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    per_bucket = per_bucket.where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS).toPandas()
    clean, toxic = np.zeros(size), np.zeros(size)
    clean[per_bucket["bucket"]], toxic[per_bucket["bucket"]] = per_bucket["clean"], per_bucket["toxic"]
    ratios = np.log((toxic + 1) / (totals[1] + 2)) - np.log((clean + 1) / (totals[0] + 2))
    strength = np.abs(ratios) * np.sqrt(clean + toxic)
    used = np.zeros(size, dtype=bool)
    used[np.argsort(-strength, kind="stable")[:FEATURES]] = True
    used &= strength > 0

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = [b[used[b]] for b in map(np.unique, map(ngram_buckets, batch["text"]))]
            yield pd.DataFrame({"toxic": batch["toxic"], "buckets": buckets})

    rows = sample.mapInPandas(select, "toxic int, buckets array<int>").toPandas()
    weights, intercept = _regress(rows["buckets"], rows["toxic"].to_numpy(), ratios)
    return Model(used, weights * ratios, intercept)


def _regress(buckets: pd.Series, toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with both classes weighing the same, by adaptive gradient steps."""
    lengths = np.array([len(b) for b in buckets])
    columns, where = np.unique(np.concatenate([np.asarray(b, dtype=np.int64) for b in buckets]), return_inverse=True)
    row = np.repeat(np.arange(len(buckets)), lengths)
    values = ratios[columns][where] / np.sqrt(lengths)[row]
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    weights, moved = np.zeros(len(columns) + 1), np.full(len(columns) + 1, 1e-12)
    for _ in range(PASSES):
        margin = np.bincount(row, values * weights[:-1][where], minlength=len(buckets)) + weights[-1]
        error = share * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic)
        step = np.append(np.bincount(where, values * error[row], minlength=len(columns)) + PENALTY * weights[:-1], error.sum())
        moved += step * step
        weights -= 0.5 * step / np.sqrt(moved)
    out = np.zeros(len(ratios))
    out[columns] = weights[:-1]
    return out, float(weights[-1])


def add_scores(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Add the toxicity score of each whole text; null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score)

    return docs.withColumn(column, F.pandas_udf(score, "double")(F.coalesce(F.col("text"), F.lit(""))))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score below ``REJECTED_FROM``, by a model fitted on the labels."""
    rows = docs.select("text", F.struct("*").alias("row"))  # so names of other columns can't clash
    return add_scores(rows, fit(labelled_sample(docs, labels))).where(F.col("score") < REJECTED_FROM).select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document.

    A third of the documents, by a checksum of their id, is held out: their
    labels aren't used for fitting and can measure the scores."""
    docs, labels = load(spark, data_dir, "documents").select("doc_id", "text"), load(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(labelled_sample(docs, labels.where(~held_out)))
    return add_scores(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted")
    )
