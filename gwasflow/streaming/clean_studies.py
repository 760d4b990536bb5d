"""Incremental cleaning: studies are re-cleaned as their rows stream in.

Each micro-batch appends its raw rows to a store partitioned by study and
batch, then re-runs the whole cleaner for just the studies the batch touched,
over all of their stored rows, and replaces those studies' cleaned output,
even if nothing is left of it.  A late row therefore re-cleans its study,
and the cleaned table always equals a batch clean of every row seen so far.
A batch replayed after a failure overwrites its own raw partition and the
same studies' output, so restarts neither lose nor double rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.operators import cleaner, harmonise as hz
from gwasflow.sources import sumstats as ss
from gwasflow.sources.catalogue import read_studies, write_studies
from gwasflow.sources.tables import cut_lineage, load
from gwasflow.streaming.stats_ingest import FILES_PER_BATCH, state_dir, stream_source


def clean_touched(stats_store: str, cleaned_path: str, meta: DataFrame, panel: DataFrame):
    """The ``foreachBatch`` function: store rows, re-clean touched studies."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("batch", F.lit(batch_id).cast("long"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("study_id", "batch")
            .parquet(stats_store)
        )
        touched = batch.select("study_id").distinct()
        stored = spark.read.parquet(stats_store).join(touched, "study_id", "left_semi").drop("batch")
        studies = meta.join(touched, "study_id", "left_semi")
        result = hz.harmonise(ss.read_sumstats(stored), studies, panel)
        tagged = cut_lineage(cleaner.audit_rows(result.rows, studies))
        write_studies(cleaner.cleaned_rows(tagged), touched, cleaned_path)

    return process


def run_clean_studies(
    spark: SparkSession, folder: str, name: str, meta: DataFrame, panel: DataFrame, base: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Drain the statistics stream through the incremental cleaner and
    return the cleaned rows of every study seen so far."""
    rows = stream_source(spark, folder, name, files_per_batch)
    q = (
        rows.writeStream.foreachBatch(clean_touched(f"{base}/raw", f"{base}/cleaned", meta, panel))
        .option("checkpointLocation", f"{base}/checkpoints/stats")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_studies(spark, f"{base}/cleaned", cleaner.CLEANED)


def stream_clean_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``assoc_stats`` of ``data_dir`` through the incremental
    cleaner of catalog studies, keeping state below the shared folder."""
    base = state_dir(spark, "stream_clean_studies", os.path.join(data_dir, "assoc_stats.parquet"))
    meta = ss.study_meta(load(spark, data_dir, "study_files")).where(F.col("source") == "catalog")
    return run_clean_studies(spark, data_dir, "assoc_stats.parquet", meta, load(spark, data_dir, "panel_variants"), base)
