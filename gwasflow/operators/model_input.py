"""What the score models need of each study, and checks of the target genotypes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gwasflow.functions.alleles import complement_base
from gwasflow.operators.scoring import match_alleles, match_log, sd_check_summary, with_sds
from gwasflow.operators.statistics import INF, case_control_counts, effective_n
from gwasflow.sources.tables import cut_lineage


class ModelInput(NamedTuple):
    """Variants for the models, how they matched, and the SD check of each case-control study."""

    variants: DataFrame
    matches: DataFrame
    sd_checks: DataFrame


def sample_size(rows: DataFrame, meta: DataFrame, study_files: DataFrame) -> DataFrame:
    """Add ``n_eff``: 4 / (1/cases + 1/controls) for binary traits, for others N or
    the study's stated number of samples."""
    counts = ("binary_trait", "has_NCAS", "has_NCON", "n_cases", "n_controls")
    stated = study_files.select("study_id", F.col("sample_n").cast("double").alias("_stated"))
    joined = rows.join(meta.select("study_id", *counts), "study_id").join(stated, "study_id", "left")
    n = F.when(F.col("binary_trait"), effective_n(*case_control_counts())).otherwise(F.coalesce("N", "_stated"))
    return joined.withColumn("n_eff", n).drop(*counts, "_stated")


def prepare_model_input(cleaned: DataFrame, variant_map: DataFrame, meta: DataFrame, study_files: DataFrame) -> ModelInput:
    """Cleaned variants that can be scored: ``study_id, SNP, CHR, A1, A2, effect, SE, n_eff``.

    Variants of binary traits must pass the SD check on these very rows.
    Effects are per copy of the target's A1.  Variants without a finite effect, a
    positive SE and a positive sample size are left out.  ``cleaned`` is read
    several times and should be stored."""
    binary = meta.where("binary_trait")
    checked = with_sds(cleaned.join(binary.select("study_id"), "study_id", "left_semi"), binary)
    sound = checked.where(~F.col("bad")).drop("sd_ss", "sd_ref", "bad")
    candidates = cut_lineage(cleaned.join(binary.select("study_id"), "study_id", "left_anti").unionByName(sound))
    matched = match_alleles(candidates, variant_map, meta)
    sized = sample_size(matched, meta, study_files)
    usable = sized.where((F.abs("effect") < INF) & (F.col("SE") > 0) & (F.col("SE") < INF) & (F.col("n_eff") > 0))
    return ModelInput(
        usable.select("study_id", "SNP", "CHR", "A1", "A2", "effect", "SE", "n_eff"), match_log(candidates, matched), sd_check_summary(checked)
    )


def _frequency_of(target: tuple[Column, Column]) -> Column:
    """Panel frequency of the first allele; null if the panel lists another pair."""
    same = (F.col("P1") == target[0]) & (F.col("P2") == target[1])
    swapped = (F.col("P1") == target[1]) & (F.col("P2") == target[0])
    return F.when(same, F.struct(F.col("REF_FREQ"))).when(swapped, F.struct((1 - F.col("REF_FREQ")).alias("REF_FREQ")))


def check_genotypes(dosages: DataFrame, variant_map: DataFrame, reference: DataFrame) -> DataFrame:
    """Per target variant: genotype ``rows``, ``missing`` ones, allele frequency and the panel's.

    ``panel_freq`` is that of the target's A1, on either strand, from the panel
    row at the same place; it is null if there is none, or if several disagree."""
    counts = dosages.groupBy("SNP").agg(F.count("*").alias("rows"), F.count("dosage").alias("typed"), (F.avg("dosage") / 2).alias("freq"))
    panel = reference.select("SNP", "CHR", F.col("BP_GRCh37").alias("BP"), F.col("A1").alias("P1"), F.col("A2").alias("P2"), "REF_FREQ")
    own = (F.col("A1"), F.col("A2"))
    other_strand = (complement_base("A1"), complement_base("A2"))
    found = variant_map.join(panel, ["SNP", "CHR", "BP"]).withColumn("match", F.coalesce(_frequency_of(own), _frequency_of(other_strand)))
    freqs = found.where("match is not null").groupBy("SNP").agg(
        F.min("match.REF_FREQ").alias("low"), F.max("match.REF_FREQ").alias("high"), F.count_if(F.col("match.REF_FREQ").isNull()).alias("unknown")
    )
    panel_freq = F.when((F.col("low") == F.col("high")) & (F.col("unknown") == 0), F.col("low"))
    out = variant_map.select("SNP").join(counts, "SNP", "left").join(freqs, "SNP", "left").withColumn("panel_freq", panel_freq)
    return out.select(
        "SNP", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce(F.col("rows") - F.col("typed"), F.lit(0)).alias("missing"),
        "freq", "panel_freq", F.abs(F.col("freq") - F.col("panel_freq")).alias("diff"),
    )
