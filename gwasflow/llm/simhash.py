"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Each text gets a 64-bit fingerprint that differs little between texts sharing
most of their word shingles.  Documents whose fingerprints differ in two bits
or fewer are linked, and linked documents form groups.

Pairs come from a pivot distance table: the Hamming distances of every distinct
fingerprint to a fixed set of reference fingerprints.  By the triangle
inequality, a pair whose distances to any reference differ by more than two
can't be linked and is discarded; the rest are compared bit by bit.  Only
fingerprints that agree on one of three bit ranges are paired at all, because
two differing bits leave at least one range untouched.  A range value with
very many fingerprints would still give very many pairs; there, fingerprints
are linked through the fingerprints one bit away from both, which finds the
same links in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.llm.components import connected_components
from gwasflow.sources.tables import cut_lineage, load

MAX_BITS = 2
HASH_SEED = 42
REFERENCES = 16
LARGEST_BLOCK = 256
BIT_RANGES = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number.

    A bit is set if it is set in over half the shingle hashes.  A text with
    fewer words than a shingle is one shingle; one without words gives 0."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(compute, f"doc_id {id_type}, fingerprint long")


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect distinct fingerprints differing in two bits or fewer.

    Fingerprints within two bits of each other are always connected by these
    edges, if not always by an edge of their own."""
    references = [xxhash.xxh64_intdigest(b"reference %d" % i) for i in range(REFERENCES)]
    table = prints.select("fingerprint", *(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(r - (r >> 63 << 64)))).cast("byte").alias(f"to_{i}") for i, r in enumerate(references)
    ))
    keys = F.array(*(
        F.struct(F.lit(i).alias("range"), F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << size) - 1).alias("bits"))
        for i, (start, size) in enumerate(BIT_RANGES)
    ))
    blocked = table.select("*", F.explode(keys).alias("key")).select("*", "key.range", "key.bits").drop("key")
    sizes = blocked.groupBy("range", "bits").count().where("count > 1")
    small = blocked.join(sizes.where(F.col("count") <= LARGEST_BLOCK).drop("count"), ["range", "bits"])
    left, right = small.alias("x"), small.alias("y")
    near = [F.abs(F.col(f"x.to_{i}") - F.col(f"y.to_{i}")) <= MAX_BITS for i in range(REFERENCES)]
    same = (F.col("x.range") == F.col("y.range")) & (F.col("x.bits") == F.col("y.bits")) & (F.col("x.fingerprint") < F.col("y.fingerprint"))
    for condition in near:
        same &= condition
    same &= F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= MAX_BITS
    pairs = left.join(right, same).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))

    crowded = blocked.join(sizes.where(F.col("count") > LARGEST_BLOCK).drop("count"), ["range", "bits"]).select("fingerprint").distinct()
    return pairs.unionByName(_link_through_neighbours(crowded))


def _link_through_neighbours(prints: DataFrame) -> DataFrame:
    """Edges between fingerprints that have a common neighbour at most one bit away.

    At most 65 fingerprints share a neighbour, and any two of them differ in
    at most two bits, so tying all to the smallest loses no link."""
    masks = [0, *(1 << i if i < 63 else -(1 << 63) for i in range(64))]
    around = F.transform(F.array(*map(F.lit, masks)), lambda mask: mask.bitwiseXOR(F.col("fingerprint")))
    shared = prints.select("fingerprint", F.explode(around).alias("neighbour")).groupBy("neighbour")
    members = shared.agg(F.collect_list("fingerprint").alias("all"), F.min("fingerprint").alias("a")).where(F.size("all") > 1)
    return members.select("a", F.explode("all").alias("b")).where("a <> b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id, fingerprint, component_id`` per row of ``docs``, where
    ``component_id`` is the smallest ``doc_id`` reachable, itself included.
    Texts that are null or have no words share the fingerprint zero and so one
    group.  Rows without a ``doc_id`` are grouped too but name no group unless
    all its rows lack one.  Equal fingerprints are linked once, so the number
    of copies of a text doesn't matter."""
    prints = cut_lineage(add_fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(link_fingerprints(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Keep one document, that with the smallest ``doc_id``, of each group.

    Rows that share a ``doc_id`` are one document and stay or go together.
    Rows without one stay only in groups where no row has one."""
    groups = near_duplicate_groups(docs, shingle_words)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.alias("all").join(kept.alias("kept"), F.col("all.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and near-duplicate group of every document."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
