"""Passages that repeat across documents, by a sparse distributed suffix array.

A full suffix array has one entry per word.  Here only suffixes that start at
content-selected positions stay: the minimisers, whose word group has the
smallest hash in some window of word groups.  Equal passages select equal
positions, so every repeated passage of ``min_words`` words contains a kept
suffix with at least about half the passage to its right.

The kept suffixes are range-sorted over the cluster by the hash of these words
and each is compared with its neighbours in that order.  Where neighbours agree,
the match is extended left and right: every stretch of ``min_words`` words
around the position is looked up among those of all other documents.  Stretches
that overlap are merged, which gives each passage its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasflow.llm.wordhash import Words, range_hashes, text_chunks
from gwasflow.sources.tables import load, store

GROUP_WORDS = 8
NO_ID = -(1 << 63)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest value of every run of ``width`` values, by doubling."""
    out, span = values, 1
    while 2 * span <= width:
        out, span = pick(out[:-span], out[span:]), 2 * span
    rest = width - span
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def _minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions whose word group is the smallest of some ``window`` groups in a row."""
    count = len(hashes) - GROUP_WORDS + 1
    if count < window:
        return np.empty(0, dtype=np.int64)
    starts = np.arange(count)
    groups = range_hashes(hashes, starts, starts + GROUP_WORDS)
    smallest = _sliding(groups, window, np.minimum)
    # A group is some window's smallest if the largest minimum of its windows equals it.
    edge = np.zeros(window - 1, dtype=np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, smallest, edge]), window, np.maximum) == groups)


def _window(min_words: int) -> int:
    if min_words < 2 * GROUP_WORDS + 2:
        raise ValueError(f"min_words must be at least {2 * GROUP_WORDS + 2}")
    return min_words // 2 - 1


def _kept_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """``key, id, position`` of each kept suffix; the key hashes its first words."""
    window = _window(min_words)
    length = min_words - window + 1

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                words = Words(data, offsets)
                hashes = words.hashes()
                at = _minimisers(hashes, window)
                doc = np.searchsorted(words.first, at, side="right") - 1
                fits = at + length <= words.first[doc + 1]
                at, doc = at[fits], doc[fits]
                keys = range_hashes(hashes, at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), rows.column(0).take(pa.array(doc)), pa.array((at - words.first[doc]).astype(np.int32))], names=["key", "id", "position"]
                )

    return docs.mapInArrow(select, "key long, id long, position int")


def _with_equal_neighbour(suffixes: DataFrame) -> DataFrame:
    """Suffixes, in sorted order, whose key equals that of a neighbour.

    The first and last of a partition may have their neighbour in the next
    one and always stay; the extension decides about them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                yield from emit(held, before, batch.column(0)[0].as_py())
                before = held.column(0)[-1].as_py()
            held = batch
        if held is not None:
            yield from emit(held, before, None)

    def emit(batch: pa.RecordBatch, before: int | None, after: int | None) -> Iterator[pa.RecordBatch]:
        keys = batch.column(0).to_numpy()
        equal = np.zeros(len(keys) + 1, dtype=bool)
        equal[1:-1] = keys[1:] == keys[:-1]
        equal[0] = before is None or before == keys[0]
        equal[-1] = after is None or after == keys[-1]
        yield batch.filter(pa.array(equal[1:] | equal[:-1])).select([1, 2])

    ordered = suffixes.repartitionByRange("key", "id", "position").sortWithinPartitions("key", "id", "position")
    return ordered.mapInArrow(compare, "id long, position int")


def _stretches(docs: DataFrame, positions: DataFrame, min_words: int) -> DataFrame:
    """``hash, id, start`` of each ``min_words`` words around the given suffix positions."""
    reach = _window(min_words) - 1

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                words = Words(data, offsets)
                lists = rows.column(2)
                counts = lists.value_lengths().to_numpy()
                doc = np.repeat(np.arange(len(counts)), counts)
                at = lists.flatten().to_numpy() + words.first[doc]
                # Mark every start from which a stretch still covers a position and stays in its document.
                marks = np.zeros(len(words.starts) + 1, dtype=np.int32)
                low = np.maximum(at - reach, words.first[doc])
                high = np.minimum(at, words.first[doc + 1] - min_words) + 1
                some = high > low
                np.add.at(marks, low[some], 1)
                np.add.at(marks, high[some], -1)
                starts = np.flatnonzero(np.cumsum(marks[:-1]))
                hashes = range_hashes(words.hashes(), starts, starts + min_words).view(np.int64)
                doc = np.searchsorted(words.first, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), rows.column(0).take(pa.array(doc)), pa.array((starts - words.first[doc]).astype(np.int32))], names=["hash", "id", "start"]
                )

    per_text = positions.groupBy("id").agg(F.collect_list("position").alias("positions"))
    return docs.join(per_text, "id").select("id", "text", "positions").mapInArrow(extend, "hash long, id long, start int")


def _numbers(docs: DataFrame) -> DataFrame | None:
    """``_doc_id, _hash, _number`` of each distinct id and text, numbered in the order of ids.

    None if no id (nor its absence) stands for several texts: then ids serve as numbers."""
    rows = docs.select(F.col("doc_id").alias("_doc_id"), F.xxhash64("text").alias("_hash"))
    if rows.groupBy("_doc_id").agg(F.min("_hash").alias("low"), F.max("_hash").alias("high")).where("low < high").isEmpty():
        return None
    in_order = rows.distinct().repartitionByRange("_doc_id", "_hash").sortWithinPartitions("_doc_id", "_hash")
    return store(in_order.withColumn("_number", F.monotonically_increasing_id()), "document-numbers")


def _numbered(docs: DataFrame, numbers: DataFrame | None) -> DataFrame:
    """Add ``_number``, which tells documents apart; a null id comes before all others."""
    if numbers is None:
        return docs.withColumn("_number", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(numbers, same).drop("_doc_id", "_hash")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Every passage of ``min_words`` words or more that two documents share.

    Returns one row per document and passage: ``doc_id``, ``start_word`` and
    ``n_words`` (words are counted from 0), ``other_doc_id``, a document with
    the same words, and ``first``, whether this document has the smallest
    ``doc_id`` of those that hold them.  Words compare byte by byte; the blanks
    between them don't matter.  Repeats within one document don't count.  Rows
    with the same ``doc_id`` (or none) are one document only if their texts are
    equal too.  Null, empty and short texts have no passages.
    """
    numbers = _numbers(docs)
    found = _passages(_numbered(docs, numbers), min_words)
    if numbers is None:
        own, other = (F.when(F.col(c) != NO_ID, F.col(c)).cast(docs.schema["doc_id"].dataType) for c in ("id", "other_id"))
    else:
        found = found.join(numbers.select(F.col("_number").alias("id"), F.col("_doc_id").alias("_own")), "id")
        found = found.join(numbers.select(F.col("_number").alias("other_id"), F.col("_doc_id").alias("_other")), "other_id")
        own, other = F.col("_own"), F.col("_other")
    return found.select(own.alias("doc_id"), "start_word", "n_words", other.alias("other_doc_id"), "first")


def _passages(numbered: DataFrame, min_words: int) -> DataFrame:
    """Repeated passages with numbers of documents as ``id`` and ``other_id``."""
    texts = numbered.select(F.col("_number").alias("id"), F.col("text").cast("string"))
    positions = _with_equal_neighbour(_kept_suffixes(texts, min_words))
    stretches = _stretches(texts, positions, min_words)  # computed twice from one shuffle: cheaper than keeping them
    shared = stretches.groupBy("hash").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    found = stretches.join(shared, "hash").select(
        "id", "start", (F.col("id") == F.col("first_id")).alias("first"),
        F.when(F.col("id") == F.col("first_id"), F.col("last_id")).otherwise(F.col("first_id")).alias("other_id"),
    )
    # Lists share their document's id on the way to its task.
    found = found.groupBy("id", "first").agg(F.collect_list(F.struct("start", "other_id")).alias("found")).select("id", "first", F.inline("found"))
    in_order = Window.partitionBy("id", "first").orderBy("start")
    begins = (F.col("start") > F.lag("start").over(in_order) + min_words).cast("int")
    passages = found.withColumn("passage", F.sum(F.coalesce(begins, F.lit(0))).over(in_order))
    return passages.groupBy("id", "first", "passage").agg(
        F.min("start").alias("start_word"), (F.max("start") - F.min("start") + min_words).alias("n_words"), F.min("other_id").alias("other_id")
    )


def cut_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove repeated passages from all documents but the first that holds each.

    Columns stay as they are, with ``n_chars`` (if there) set to the new
    length.  A document that consisted of repeated passages only is dropped;
    documents without repeats, empty ones included, stay untouched."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))  # so names of other columns can't clash
    numbered = _numbered(rows, _numbers(rows))
    cuts = _passages(numbered, min_words).where("not first").groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("start_word", "n_words")).alias("_cuts"))
    joined = numbered.join(cuts, F.col("_number") == F.col("_id"), "left")
    changed = F.col("_cuts").isNotNull() & F.col("text").isNotNull()
    shorter = joined.withColumn("_text", F.when(changed, _without(F.col("text"), F.col("_cuts"))))
    kept = shorter.where(~changed | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
    row = F.col("row").withField("text", F.col("_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("_text").cast(docs.schema["n_chars"].dataType))
    return kept.select(F.when(changed, row).otherwise(F.col("row")).alias("row")).select("row.*")


def _without(text: Column, spans: Column) -> Column:
    """The text without the given runs of words and the blanks after them."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    left = F.filter(words, lambda _, i: ~F.exists(spans, lambda span: (i >= span["start_word"]) & (i < span["start_word"] + span["n_words"])))
    return F.concat(F.regexp_extract(text, r"\A[\x20\x09-\x0D]*", 0), F.array_join(left, ""))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    return repeated_passages(load(spark, data_dir, "documents").select("doc_id", "text"))
