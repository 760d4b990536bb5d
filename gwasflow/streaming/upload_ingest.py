"""Uploaded file lines as a stream, parsed as they arrive.

Lines may arrive in any order; a study's data lines can come before its
header line.  Each micro-batch (``foreachBatch``) parses the lines it can:
its own data lines and the lines still held from earlier batches, against
every header seen so far (earlier batches' and its own).  Lines without a
header yet are held in a ``pending`` table for the next batch -- never
dropped or quarantined for that reason.

Every table a batch writes lives in a ``batch=<id>`` folder that the batch
overwrites, so a batch replayed after a failure rewrites exactly its own
output: each line is written once across restarts.  The streaming
checkpoint records which input files each batch consumed.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasflow.sources.tables import load
from gwasflow.sources.uploads import PARSED_SCHEMA, QUARANTINE_COLUMNS, parse_lines, upload_headers
from gwasflow.streaming.stats_ingest import state_dir, stream_source

_LINE_SCHEMA = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

_HEADER_SCHEMA = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("delimiter", T.StringType()),
    T.StructField("std_header", T.ArrayType(T.StringType())),
])

_QUARANTINE_SCHEMA = T.StructType(list(_LINE_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


def _read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of the ``batch=<id>`` folders below ``path`` (ids < ``before``)."""
    try:
        df = spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.select(*[f.name for f in schema.fields])


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def process_lines(studies: DataFrame, base: str):
    """The ``foreachBatch`` function over raw upload lines."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("study_id", "line_no", "line").join(studies.select("study_id"), "study_id", "left_semi")
        new_headers = upload_headers(lines, studies).select(*[f.name for f in _HEADER_SCHEMA.fields])
        headers = _read_batches(spark, f"{base}/headers", _HEADER_SCHEMA, batch_id).unionByName(new_headers)
        previous = _read_folder(spark, f"{base}/pending/batch={batch_id - 1}", _LINE_SCHEMA)
        todo = lines.where(F.col("line_no") != 1).unionByName(previous)
        parsed = parse_lines(todo, headers)
        waiting = parsed.quarantine.where(F.col("reason") == "no header").select("study_id", "line_no", "line")
        bad = parsed.quarantine.where(F.col("reason") != "no header")
        _write_batch(new_headers, f"{base}/headers", batch_id)
        _write_batch(parsed.rows, f"{base}/parsed", batch_id)
        _write_batch(bad, f"{base}/quarantine", batch_id)
        _write_batch(waiting, f"{base}/pending", batch_id)

    return process


def _read_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of one written folder, or none if it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_upload_ingest(spark: SparkSession, folder: str, name: str, study_files: DataFrame, base: str) -> DataFrame:
    """Drain the line stream and return every parsed row so far."""
    studies = study_files.where(F.col("source") == "upload").select("study_id", "delimiter")
    lines = stream_source(spark, folder, name)
    q = (
        lines.writeStream.foreachBatch(process_lines(studies, base))
        .option("checkpointLocation", f"{base}/checkpoints/lines")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return parsed_rows(spark, base)


def parsed_rows(spark: SparkSession, base: str) -> DataFrame:
    """All rows parsed by the stream so far."""
    return _read_batches(spark, f"{base}/parsed", PARSED_SCHEMA)


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """All lines quarantined by the stream so far."""
    return _read_batches(spark, f"{base}/quarantine", _QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``upload_lines`` of ``data_dir`` through the parser, keeping
    state below the shared folder so a rerun resumes."""
    base = state_dir(spark, "stream_upload_ingest", os.path.join(data_dir, "upload_lines.parquet"))
    return run_upload_ingest(spark, data_dir, "upload_lines.parquet", load(spark, data_dir, "study_files"), base)
