"""Ordered quality filters of the cleaner and the reports behind them.

Each filter takes harmonised rows (``study_id`` plus standard columns) and
``meta`` (the per-study flags).  A filter whose column the study's file
lacks is skipped for that study only; the skip is a predicate on the
broadcast study flags, so one plan serves all studies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwasflow.functions.normal import with_two_sided_p
from gwasflow.operators.quantiles import exact_median
from gwasflow.operators.statistics import effect_prefer_or, ratio, with_imputed_se

INFO_MIN = 0.6
MAF_MIN = 0.01
MAF_DIFF_MAX = 0.2
N_SD_RANGE = 3.0
GC_MEAN_DIFF = 0.01


def _with_flags(rows: DataFrame, meta: DataFrame, *names: str) -> DataFrame:
    return rows.join(meta.select("study_id", *names), "study_id")


def filter_info(rows: DataFrame, meta: DataFrame, info: float = INFO_MIN) -> DataFrame:
    """Keep INFO >= info (null dropped) for studies whose file has INFO."""
    j = _with_flags(rows, meta, "has_INFO")
    return j.where(~F.col("has_INFO") | (F.col("INFO") >= info)).drop("has_INFO")


def filter_maf(rows: DataFrame, meta: DataFrame, maf: float = MAF_MIN) -> DataFrame:
    """Keep maf <= FREQ <= 1 - maf for studies whose file has FREQ."""
    j = _with_flags(rows, meta, "has_FREQ")
    ok = (F.col("FREQ") >= maf) & (F.col("FREQ") <= 1 - maf)
    return j.where(~F.col("has_FREQ") | ok).drop("has_FREQ")


def filter_ref_maf(rows: DataFrame, maf: float = MAF_MIN) -> DataFrame:
    """Keep maf <= REF_FREQ <= 1 - maf for every study; null dropped."""
    return rows.where((F.col("REF_FREQ") >= maf) & (F.col("REF_FREQ") <= 1 - maf))


def _freq_diff():
    return F.abs(F.col("FREQ") - F.col("REF_FREQ"))


def filter_freq_diff(rows: DataFrame, meta: DataFrame, maf_diff: float = MAF_DIFF_MAX) -> DataFrame:
    """Keep |FREQ - REF_FREQ| < maf_diff for studies whose file has FREQ."""
    j = _with_flags(rows, meta, "has_FREQ")
    return j.where(~F.col("has_FREQ") | (_freq_diff() < maf_diff)).drop("has_FREQ")


def discordant_freqs(rows: DataFrame, meta: DataFrame, maf_diff: float = MAF_DIFF_MAX) -> DataFrame:
    """Rows whose frequency differs from the panel's by more than maf_diff."""
    j = _with_flags(rows, meta, "has_FREQ").where("has_FREQ")
    return j.where(_freq_diff() > maf_diff).select(
        "study_id", "SNP", "FREQ", "REF_FREQ", _freq_diff().alias("diff")
    )


def filter_p(rows: DataFrame) -> DataFrame:
    """Keep 0 < P <= 1."""
    return rows.where((F.col("P") > 0) & (F.col("P") <= 1))


def drop_duplicate_ids(rows: DataFrame) -> DataFrame:
    """Drop every row of an id that occurs more than once in its study.

    One shuffle on (study_id, SNP): the id spreads a large study over all
    partitions, so a study holding most rows does not land in one task."""
    w = Window.partitionBy("study_id", "SNP")
    return rows.withColumn("_copies", F.count(F.lit(1)).over(w)).where(F.col("_copies") == 1).drop("_copies")


def n_bounds(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Per study with N and at least two distinct N: median, SD, bounds.

    The median is exact (see ``exact_median``); the SD is the sample SD,
    a mergeable partial aggregate."""
    j = _with_flags(rows.select("study_id", "N"), meta, "has_N").where("has_N")
    spread = j.groupBy("study_id").agg(
        F.count("N").alias("n_rows"),
        F.stddev_samp("N").alias("sd"),
        F.min("N").alias("n_min"),
        F.max("N").alias("n_max"),
    ).where(F.col("n_min") < F.col("n_max"))
    med = exact_median(j.join(spread.select("study_id"), "study_id", "left_semi"), "study_id", "N")
    return spread.join(med.select("study_id", "median"), "study_id").select(
        "study_id", "n_rows", "median", "sd",
        (F.col("median") - N_SD_RANGE * F.col("sd")).alias("lower"),
        (F.col("median") + N_SD_RANGE * F.col("sd")).alias("upper"),
    )


def filter_n(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Keep median - 3 SD < N < median + 3 SD (N non-null) in studies with
    N and at least two distinct N; other studies keep all rows."""
    bounds = n_bounds(rows, meta).select("study_id", "lower", "upper")
    j = rows.join(bounds, "study_id", "left")
    keep = F.col("lower").isNull() | ((F.col("N") > F.col("lower")) & (F.col("N") < F.col("upper")))
    return j.where(keep).drop("lower", "upper")


def approx_n_summary(rows: DataFrame, meta: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per study with N and at least two distinct N: sketch median, exact SD
    and the resulting keep bounds, from one partially aggregated pass."""
    j = _with_flags(rows.select("study_id", "N"), meta, "has_N").where("has_N")
    agg = j.groupBy("study_id").agg(
        F.count("N").alias("n_rows"),
        F.percentile_approx("N", 0.5, accuracy).alias("approx_median"),
        F.stddev_samp("N").alias("sd"),
        F.min("N").alias("n_min"),
        F.max("N").alias("n_max"),
    )
    return agg.where(F.col("n_min") < F.col("n_max")).select(
        "study_id", "n_rows", "approx_median", "sd",
        (F.col("approx_median") - N_SD_RANGE * F.col("sd")).alias("lower"),
        (F.col("approx_median") + N_SD_RANGE * F.col("sd")).alias("upper"),
    )


def with_p_check(rows: DataFrame, out: str = "P_check") -> DataFrame:
    """Add ``out`` = 2 * Phi(-|Z|), Z from ln(OR) (preferred) or BETA and SE.

    An infinite Z (SE 0, non-zero effect) gives 0; an undefined one null.
    Needs ``has_OR``/``has_BETA`` on the rows."""
    z = f"_{out}_z"
    rows = rows.withColumn(z, ratio(effect_prefer_or(), F.col("SE"), allow_infinite=True))
    return with_two_sided_p(rows, F.col(z), out).drop(z)


def detect_genomic_control(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Per study with SE and an effect: are reported P deflated?

    Compares the mean reported P with the mean P recomputed from the effect
    and SE over rows where the latter exists."""
    j = _with_flags(rows, meta, "has_SE", "has_OR", "has_BETA").where(
        F.col("has_SE") & (F.col("has_OR") | F.col("has_BETA"))
    )
    j = with_p_check(j, "_pc")
    pc = F.col("_pc")
    agg = j.groupBy("study_id").agg(
        F.count(pc).alias("compared"),
        F.avg(F.when(pc.isNotNull(), F.col("P"))).alias("mean_p"),
        F.avg(pc).alias("mean_p_check"),
    )
    return agg.withColumn(
        "detected",
        F.coalesce(F.abs(F.col("mean_p") - F.col("mean_p_check")) > GC_MEAN_DIFF, F.lit(False)),
    )


def undo_genomic_control(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Replace every P of studies with detected genomic control by P_check.

    Adds ``replaced``; recomputed P may be 0 or null and is kept."""
    detected = detect_genomic_control(rows, meta).where("detected").select(
        "study_id", F.col("detected").alias("replaced")
    )
    j = _with_flags(rows, meta, "has_OR", "has_BETA").join(detected, "study_id", "left")
    replaced = F.coalesce(F.col("replaced"), F.lit(False))
    j = with_p_check(j.withColumn("replaced", replaced), "_pc")
    return (
        j.withColumn("P", F.when(F.col("replaced"), F.col("_pc")).otherwise(F.col("P")))
        .drop("has_OR", "has_BETA", "_pc")
    )


def fill_se(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """SE as reported, or imputed from P and the effect when the file has no
    SE column; ``se_known`` tells whether the study has any SE at all."""
    j = with_imputed_se(_with_flags(rows, meta, "has_SE", "has_BETA", "has_OR"), "_se_imputed")
    return (
        j.withColumn("SE", F.when(F.col("has_SE"), F.col("SE")).otherwise(F.col("_se_imputed")))
        .drop("_se_imputed")
        .withColumn("se_known", F.col("has_SE") | F.col("has_BETA") | F.col("has_OR"))
        .drop("has_SE", "has_BETA", "has_OR")
    )


def filter_se(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Keep rows with SE non-null, not NaN and not 0 (negative SE stays).

    SE is imputed first where the file has none; a study with neither SE
    nor an effect keeps all rows."""
    j = fill_se(rows, meta)
    ok = F.col("SE").isNotNull() & ~F.isnan("SE") & (F.col("SE") != 0)
    return j.where(~F.col("se_known") | ok).drop("se_known")
