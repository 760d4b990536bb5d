"""Cleaning jobs: each reads the input tables of one data folder and returns
the result as a DataFrame.

Every job processes all studies of the statistics table in one Spark plan.
Per-study decisions (which steps apply, which route and build) are small
per-study tables joined back to the rows, never Python loops over studies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.functions.alleles import complement_base, iupac_code, upper_allele
from gwasflow.operators import cleaner, harmonise as hz, qc, statistics as st
from gwasflow.sources import sumstats as ss
from gwasflow.sources.catalogue import study_outputs, write_studies
from gwasflow.sources.tables import cut_lineage, load, output_dir, source_dir
from gwasflow.sources.writers import tab_separated


# --- inputs ---------------------------------------------------------------

def typed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics rows with typed P and NaN as null."""
    return ss.read_sumstats(load(spark, data_dir, "assoc_stats"))


def study_meta(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Per-study flags from the file headers, optionally of one source."""
    meta = ss.study_meta(load(spark, data_dir, "study_files"))
    return meta if source is None else meta.where(F.col("source") == source)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "panel_variants")


def harmonised(spark: SparkSession, data_dir: str) -> hz.Harmonised:
    """Harmonised rows and route report of all catalog studies."""
    return hz.harmonise(typed_stats(spark, data_dir), study_meta(spark, data_dir, "catalog"), panel(spark, data_dir))


# --- reading and allele coding -------------------------------------------

def read_sumstats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statistics row with P parsed from text and NaN as null."""
    return typed_stats(spark, data_dir)


def read_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of chromosomes 1-22 with single-base alleles."""
    return ss.read_reference(panel(spark, data_dir))


def uppercase_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A1 and A2 upper-cased, every row kept."""
    stats = load(spark, data_dir, "assoc_stats")
    return hz.uppercase_alleles(stats.select("study_id", "SNP", "A1", "A2"))


def iupac_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """IUPAC code of each row's unordered upper-cased allele pair."""
    stats = load(spark, data_dir, "assoc_stats").select("study_id", "SNP", "A1", "A2")
    return hz.code_alleles(stats)


def complement_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased alleles with their strand complements C1, C2."""
    stats = hz.uppercase_alleles(load(spark, data_dir, "assoc_stats").select("study_id", "SNP", "A1", "A2"))
    return stats.withColumns({"C1": complement_base("A1"), "C2": complement_base("A2")})


def drop_ambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose allele pair is an unambiguous single-base pair."""
    return hz.drop_ambiguous(typed_stats(spark, data_dir)).select(
        "study_id", "SNP", "CHR", "ORIGBP", "A1", "A2", "IUPAC", "P"
    )


def split_locus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chromosome and position split out of the chr:pos MARKER."""
    return ss.split_locus(load(spark, data_dir, "assoc_stats"))


# --- keys, builds and matching ---------------------------------------------

def _coded_catalog(spark: SparkSession, data_dir: str):
    meta = study_meta(spark, data_dir, "catalog")
    coded = hz.drop_ambiguous(typed_stats(spark, data_dir).join(meta.select("study_id"), "study_id", "left_semi"))
    return coded, meta


def detect_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog study: position columns present, share of rsIDs."""
    coded, meta = _coded_catalog(spark, data_dir)
    return hz.detect_keys(coded, meta)


def build_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study with positions and build: chromosome-22 match rate."""
    coded, meta = _coded_catalog(spark, data_dir)
    return hz.build_match_rates(coded, meta, panel(spark, data_dir))


def detect_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study with positions: the latest build matching over 70%."""
    return hz.detect_build(build_match_rates(spark, data_dir))


def _routes(spark: SparkSession, data_dir: str):
    coded, meta = _coded_catalog(spark, data_dir)
    return coded, hz.plan_routes(coded, meta, panel(spark, data_dir))


_MATCH_OUT = (
    "study_id", "SNP", "CHR", "BP", "A1", "A2", "IUPAC", "REF_A1", "REF_A2", "REF_IUPAC", "REF_FREQ",
)


def match_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of studies with a build joined to the panel on position."""
    coded, routes = _routes(spark, data_dir)
    return hz.match_by_position(coded, routes, read_reference(spark, data_dir)).select(*_MATCH_OUT)


def match_by_rsid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of studies without a build joined to the panel on rsID."""
    coded, routes = _routes(spark, data_dir)
    return hz.match_by_rsid(coded, routes, read_reference(spark, data_dir)).select(*_MATCH_OUT)


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    coded, routes = _routes(spark, data_dir)
    return hz.resolve_strand(hz.matched_rows(coded, routes, panel(spark, data_dir)))


def resolve_strand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel matches with agreeing alleles, reverse-strand ones complemented."""
    return _resolved(spark, data_dir).select(
        "study_id", "SNP", "CHR", "BP", "A1", "A2", "REF_A1", "REF_FREQ", "flipped"
    )


def align_ref_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel frequency expressed for the study's effect allele."""
    return hz.align_ref_freq(_resolved(spark, data_dir)).select("study_id", "SNP", "A1", "A2", "REF_FREQ")


def strand_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: matches kept as is, complemented, dropped and swapped."""
    coded, routes = _routes(spark, data_dir)
    return hz.strand_log(hz.matched_rows(coded, routes, panel(spark, data_dir)))


def harmonise_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised statistics of every catalog study.

    Studies with nothing matched give no rows; their failure reason is
    recorded in the ``harmonise_failures`` table below the shared folder."""
    result = harmonised(spark, data_dir)
    rows = cut_lineage(result.rows)
    report = hz.route_report(result.routes, rows)
    failures = report.where(F.col("failure").isNotNull()).select("study_id", "route", "failure")
    failures.write.mode("overwrite").parquet(output_dir(spark, "harmonise_failures"))
    return rows


def harmonise_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog study: key route, build rates, build and failure reason."""
    return harmonised(spark, data_dir).report


# --- statistics ------------------------------------------------------------

def z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z from the effect (ln OR preferred) and SE."""
    return st.z_scores(typed_stats(spark, data_dir), study_meta(spark, data_dir))


def p_from_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided normal P of each row's Z."""
    return st.p_from_z(z_scores(spark, data_dir))


def z_from_p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute Z implied by each row's two-sided P."""
    return st.z_from_p(typed_stats(spark, data_dir))


def impute_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """SE from P and the effect, for studies whose file has no SE."""
    return st.impute_se(typed_stats(spark, data_dir), study_meta(spark, data_dir))


def add_maf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minor allele frequency for studies that report FREQ."""
    return st.add_maf(typed_stats(spark, data_dir), study_meta(spark, data_dir))


def add_effective_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective sample size of binary-trait studies."""
    return st.add_effective_n(typed_stats(spark, data_dir), study_meta(spark, data_dir))


def add_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square per harmonised row of studies with SE."""
    return st.add_chi2(harmonised(spark, data_dir).rows, study_meta(spark, data_dir))


# --- QC filters over harmonised rows ---------------------------------------

def filter_info(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = qc.filter_info(harmonised(spark, data_dir).rows, study_meta(spark, data_dir))
    return rows.select("study_id", "SNP", "A1", "A2", "INFO")


def filter_maf(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = qc.filter_maf(harmonised(spark, data_dir).rows, study_meta(spark, data_dir))
    return rows.select("study_id", "SNP", "A1", "A2", "FREQ")


def filter_ref_maf(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = qc.filter_ref_maf(harmonised(spark, data_dir).rows)
    return rows.select("study_id", "SNP", "A1", "A2", "REF_FREQ")


def filter_freq_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = qc.filter_freq_diff(harmonised(spark, data_dir).rows, study_meta(spark, data_dir))
    return rows.select("study_id", "SNP", "FREQ", "REF_FREQ")


def discordant_freqs(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.discordant_freqs(harmonised(spark, data_dir).rows, study_meta(spark, data_dir))


def filter_p(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.filter_p(harmonised(spark, data_dir).rows).select("study_id", "SNP", "P")


def drop_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.drop_duplicate_ids(harmonised(spark, data_dir).rows).select("study_id", "SNP", "A1", "A2")


def filter_n(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.filter_n(harmonised(spark, data_dir).rows, study_meta(spark, data_dir)).select("study_id", "SNP", "N")


def approx_n_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch median, exact SD and N-filter bounds per study."""
    return qc.approx_n_summary(harmonised(spark, data_dir).rows, study_meta(spark, data_dir))


def filter_se(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.filter_se(harmonised(spark, data_dir).rows, study_meta(spark, data_dir)).select("study_id", "SNP", "SE")


def detect_genomic_control(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = qc.filter_p(harmonised(spark, data_dir).rows)
    return qc.detect_genomic_control(rows, study_meta(spark, data_dir))


def undo_genomic_control(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = qc.filter_p(harmonised(spark, data_dir).rows)
    return qc.undo_genomic_control(rows, study_meta(spark, data_dir)).select("study_id", "SNP", "P", "replaced")


# --- the whole cleaner -----------------------------------------------------

def audited(spark: SparkSession, data_dir: str, study_ids: list[int] | None = None):
    """Harmonised rows tagged by the cleaner, the route report and meta.

    ``study_ids`` restricts the run to those catalog studies; the filter
    reaches the Parquet scan of the statistics."""
    meta = study_meta(spark, data_dir, "catalog")
    stats = typed_stats(spark, data_dir)
    if study_ids is not None:
        ids = [int(i) for i in study_ids]
        meta = meta.where(F.col("study_id").isin(ids))
        stats = stats.where(F.col("study_id").isin(ids))
    result = hz.harmonise(stats, meta, panel(spark, data_dir))
    return cut_lineage(cleaner.audit_rows(result.rows, meta)), result.report, meta


def cleaning_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and cleaning step: rows remaining and skipped steps."""
    tagged, report, meta = audited(spark, data_dir)
    return cleaner.run_log(tagged, report, meta, cleaner.input_counts(typed_stats(spark, data_dir)))


def variant_study_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel SNP: studies, binary-trait studies and traits carrying it."""
    rows = qc.drop_duplicate_ids(harmonised(spark, data_dir).rows).select("study_id", "SNP")
    meta = study_meta(spark, data_dir).select("study_id", "binary_trait", "trait")
    return rows.join(meta, "study_id").groupBy("SNP").agg(
        F.count_distinct("study_id").alias("studies"),
        F.count_distinct(F.when(F.col("binary_trait"), F.col("study_id"))).alias("binary_studies"),
        F.count_distinct("trait").alias("traits"),
    )


def approx_distinct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, a HyperLogLog++ estimate of distinct SNP ids (1% error)."""
    stats = load(spark, data_dir, "assoc_stats")
    return stats.groupBy("study_id").agg(F.approx_count_distinct("SNP", 0.01).alias("approx_snps"))


def _stats_path(data_dir: str) -> str:
    return os.path.join(data_dir, "assoc_stats.parquet")


def cleaned_root(spark: SparkSession, data_dir: str) -> str:
    """Where the catalogue of cleaned studies lies, one for each statistics table."""
    return source_dir(spark, "cleaned_studies", _stats_path(data_dir))


def clean_sumstats(spark: SparkSession, data_dir: str, study_ids: list[int] | None = None) -> DataFrame:
    """The whole cleaner for each catalog study (or only ``study_ids``):
    type, code alleles, harmonise by position or rsID, run the ordered QC
    steps, recompute P and SE, and write each study's cleaned rows as
    gzip-compressed tab-separated text (``cleaned`` below the shared folder),
    replacing only those studies' earlier output.  Returns the cleaned rows."""
    tagged, _, meta = audited(spark, data_dir, study_ids)
    rows = cleaner.cleaned_rows(tagged)
    write_studies(rows, meta, source_dir(spark, "cleaned", _stats_path(data_dir)), "csv", **tab_separated())
    return rows


def clean_all_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every catalog study in one job and write its rows as Parquet,
    replacing that study's earlier output (see ``cleaned_root``).

    Returns one row per study: route, build, harmonised and cleaned row
    counts, and the failure reason of studies with nothing matched."""
    tagged, report, meta = audited(spark, data_dir)
    write_studies(cleaner.cleaned_rows(tagged), meta, cleaned_root(spark, data_dir))
    counts = tagged.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("harmonised_rows"),
        F.count_if(F.col("dropped_at").isNull()).alias("cleaned_rows"),
    )
    return report.select("study_id", "route", "build", "failure").join(counts, "study_id", "left").select(
        "study_id", "route", "build",
        F.coalesce("harmonised_rows", F.lit(0)).alias("harmonised_rows"),
        F.coalesce("cleaned_rows", F.lit(0)).alias("cleaned_rows"),
        "failure",
    )


def clean_study_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all catalog studies, then one of them again, and list what is there.

    Returns the rows written per study and the folders that hold them.  The
    second run replaces only its own study's output: the folders of all others
    stay as they were."""
    clean_all_studies(spark, data_dir)
    root = cleaned_root(spark, data_dir)
    again = study_outputs(spark, root).agg(F.min("study_id")).first()[0]
    if again is not None:
        tagged, _, meta = audited(spark, data_dir, [again])
        write_studies(cleaner.cleaned_rows(tagged), meta, root)
    return study_outputs(spark, root)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the whole cleaner keeps, of every catalog study."""
    return cleaner.cleaned_rows(audited(spark, data_dir)[0])
