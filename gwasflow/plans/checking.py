"""Data checker jobs: header mapping, per-study metadata and column profiles,
and the parsing of uploaded results files."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.functions.names import NUMERIC_COLUMNS, standard_name
from gwasflow.operators import cleaner, harmonise as hz
from gwasflow.plans.cleaning import panel, study_meta, typed_stats
from gwasflow.sources import sumstats as ss
from gwasflow.sources.catalogue import write_studies
from gwasflow.sources.results_files import read_results_files as parse_results_files
from gwasflow.sources.tables import cut_lineage, load, output_dir, source_dir
from gwasflow.sources.uploads import parse_uploads
from gwasflow.sources.writers import tab_separated, write_partitioned


def standardise_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per study and header position: raw and standard name, and
    whether the standard name occurs more than once in that header."""
    files = load(spark, data_dir, "study_files")
    pos = files.select("study_id", F.posexplode("header").alias("pos", "raw_name"))
    std = files.select("study_id", F.transform("header", standard_name).alias("std_header"))
    return pos.join(std, "study_id").select(
        "study_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        standard_name("raw_name").alias("std_name"),
        (F.size(F.filter("std_header", lambda n: n == standard_name(F.col("raw_name")))) > 1).alias("duplicate"),
    )


def data_file_checks(study_files: DataFrame) -> DataFrame:
    """Per study file: standard header, required columns and features."""
    meta = ss.study_meta(study_files)

    def has(c):
        return F.col(f"has_{c}")

    return meta.select(
        "study_id", "trait",
        F.col("std_header").alias("standard_columns"),
        "has_position",
        has("MARKER").alias("has_locus"),
        (has("A1") & has("A2") & has("P") & (F.col("has_position") | has("MARKER") | has("SNP"))).alias("required_ok"),
        F.when(has("OR"), F.lit("OR")).when(has("BETA"), F.lit("BETA")).alias("effect"),
        has("SE").alias("has_se"),
        has("FREQ").alias("has_freq"),
        has("INFO").alias("has_info"),
        has("N").alias("has_n"),
        (has("NCAS") & has("NCON")).alias("case_control"),
    )


def check_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data checker's metadata table, one row per study file.

    The table is written to ``data_file_checks`` below the shared folder,
    replacing the previous one, and returned as written."""
    path = output_dir(spark, "data_file_checks")
    data_file_checks(load(spark, data_dir, "study_files")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def profile_sumstats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and numeric column in its header: rows, nulls, min, max.

    One partially aggregated pass over the rows computes every column's
    statistics; the result is then unpivoted to one row per column."""
    stats = typed_stats(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in NUMERIC_COLUMNS:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = stats.groupBy("study_id").agg(*aggs)
    cols = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
        )
        for c in NUMERIC_COLUMNS
    ])
    long = wide.select("study_id", "rows", F.inline(cols))
    present = study_meta(spark, data_dir).select(
        "study_id", F.explode(F.array_intersect("std_header", F.array(*[F.lit(c) for c in NUMERIC_COLUMNS]))).alias("column_name")
    )
    return long.join(present, ["study_id", "column_name"]).select(
        "study_id", "column_name", "rows",
        (F.col("rows") - F.col("n")).alias("nulls"),
        "min_value", "max_value",
    )


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded results files into standard rows.

    Parsed rows and quarantined lines are written below the shared folder
    (``uploads/parsed`` and ``uploads/quarantine``), one partition per study,
    replacing that study's earlier output: rerunning after a stop rewrites
    each study completely, so no line is lost or repeated."""
    parsed = parse_uploads(load(spark, data_dir, "upload_lines"), load(spark, data_dir, "study_files"))
    base = output_dir(spark, "uploads")
    write_partitioned(parsed.quarantine, f"{base}/quarantine", "study_id")
    write_partitioned(parsed.rows, f"{base}/parsed", "study_id")
    return parsed.rows


def read_results_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse results files by path (see ``sources.results_files``).

    Lines that don't fit their file's header are written to
    ``results_files_quarantine`` below the shared folder, replacing earlier ones."""
    parsed = parse_results_files(spark, paths)
    parsed.quarantine.write.mode("overwrite").parquet(output_dir(spark, "results_files_quarantine"))
    return parsed.rows


def clean_upload_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cleaner over parsed uploads: parse, type, harmonise, filter and
    write each study's cleaned rows as gzip-compressed tab-separated text."""
    parsed = parse_uploads(load(spark, data_dir, "upload_lines"), load(spark, data_dir, "study_files"))
    stats = ss.read_sumstats(parsed.rows.drop("line_no"))
    meta = study_meta(spark, data_dir, "upload")
    result = hz.harmonise(stats, meta, panel(spark, data_dir))
    audited = cut_lineage(cleaner.audit_rows(result.rows, meta))
    cleaned = cleaner.cleaned_rows(audited)
    root = source_dir(spark, "cleaned_uploads", os.path.join(data_dir, "upload_lines.parquet"))
    write_studies(cleaned, meta, root, "csv", **tab_separated())
    return cleaned
