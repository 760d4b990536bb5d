"""Statistics rows as a stream: exactly-once distinct rows and per-study totals.

Two checkpointed streaming queries read the same file source:

* distinct rows: each row gets a content key (SHA-256 of its canonical JSON,
  so nulls compare equal and a row takes 32 bytes in the state),
  ``dropDuplicates`` on that key, and a file sink, which commits every
  micro-batch exactly once through its log;
* totals: a per-study running aggregate (rows, first and last load time)
  whose complete result is rewritten by every micro-batch.

No watermark evicts dedup state, so a repeat is recognised however late it
arrives.  The state grows with the distinct rows, so RocksDB keeps it on local
disk and in the checkpoint, not in executor memory.
A restarted job resumes from the checkpoints and reads only new files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.sources.tables import source_dir

# Distinct rows loaded later than this after a study's first row are late.
LATE_AFTER = "INTERVAL 1 DAY"
FILES_PER_BATCH = 100
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def stream_source(spark: SparkSession, folder: str, name: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A stream over the Parquet table ``name`` in ``folder``, oldest files first.

    The table is one file or a folder of files; a glob such as ``part-*.parquet``
    is allowed.  The schema is fixed from the files' own footers."""
    # Spark streams a single file only if its path is a pattern; braces make it one.
    path = os.path.join(folder, f"{{{name}}}")
    return spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", max_files).parquet(path)


def row_key(df: DataFrame) -> F.Column:
    """Content key of a whole row, 32 bytes: equal rows (nulls equal) share it.

    Timestamps count to the microsecond, and 0.0 equals -0.0."""
    exact = {"timestamp": F.unix_micros, "double": lambda c: c + F.lit(0.0), "float": lambda c: c + F.lit(0.0)}
    return F.unhex(F.sha2(F.to_json(F.struct(*[exact.get(kind, lambda c: c)(F.col(name)).alias(name) for name, kind in df.dtypes])), 256))


def continued_key(df: DataFrame, table: str) -> F.Column:
    """The ``row_key`` of ``df`` as ``table`` holds it.

    Tables begun when keys were hexadecimal text go on with text, since the
    rows seen so far can only be compared with keys of their own type."""
    key = row_key(df)
    try:
        begun = dict(df.sparkSession.read.parquet(table).dtypes)
    except AnalysisException:  # nothing written yet
        return key
    return F.lower(F.hex(key)) if begun["row_key"] == "string" else key


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of a streaming job over one source, for restarts."""
    return source_dir(spark, job, source)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries that start inside; afterwards the earlier ones hold again."""
    earlier = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in earlier.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_stats_ingest(spark: SparkSession, folder: str, name: str, base: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run both queries until the source is drained and return the result:
    per study rows, distinct rows, late distinct rows, first and last load."""
    rows = stream_source(spark, folder, name, files_per_batch)
    distinct = rows.withColumn("row_key", continued_key(rows, f"{base}/distinct")).dropDuplicates(["row_key"])
    with settings(spark, STATE_ON_DISK):
        q1 = (
            distinct.writeStream.format("parquet")
            .option("checkpointLocation", f"{base}/checkpoints/distinct")
            .trigger(availableNow=True)
            .start(f"{base}/distinct")
        )
    totals = rows.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )

    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/totals")

    q2 = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/checkpoints/totals")
        .foreachBatch(replace_totals)
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    q2.awaitTermination()
    return ingest_result(spark, base)


def ingest_result(spark: SparkSession, base: str) -> DataFrame:
    """The per-study result from the sink tables of ``run_stats_ingest``."""
    totals = spark.read.parquet(f"{base}/totals")
    distinct = spark.read.parquet(f"{base}/distinct").select("study_id", "loaded_at")
    first = totals.select("study_id", "first_loaded")
    counts = distinct.join(first, "study_id").groupBy("study_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("loaded_at") > F.col("first_loaded") + F.expr(LATE_AFTER)).alias("late_rows"),
    )
    return totals.join(counts, "study_id").select(
        "study_id", "rows", "distinct_rows", "late_rows", "first_loaded", "last_loaded"
    )


def stream_stats_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``assoc_stats`` of ``data_dir`` through the ingest queries,
    keeping state below the shared folder so a rerun resumes."""
    base = state_dir(spark, "stream_stats_ingest", os.path.join(data_dir, "assoc_stats.parquet"))
    return run_stats_ingest(spark, data_dir, "assoc_stats.parquet", base)
