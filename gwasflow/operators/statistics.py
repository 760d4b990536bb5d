"""Per-row statistics: Z, P from Z, Z from P, imputed SE, MAF, NEFF, chi2.

Which effect a study uses depends on its header (``has_BETA``, ``has_OR``
from the study metadata), so these take rows that already carry those flags
or join them from ``meta`` (a broadcast-sized table, one row per study).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gwasflow.functions.normal import with_abs_z_from_p, with_two_sided_p

INF = float("inf")


def log_odds(or_col="OR") -> Column:
    """ln(OR); null when OR is null or not positive."""
    c = F.col(or_col) if isinstance(or_col, str) else or_col
    return F.when(c > 0, F.log(c))


def ratio(num: Column, den: Column, allow_infinite: bool) -> Column:
    """num / den without ANSI errors: x/0 is +-inf (or null when not
    ``allow_infinite``), 0/0 and nulls are null; non-finite results null
    unless infinite results are allowed."""
    zero_den = den == 0
    inf_val = F.when(num > 0, F.lit(INF)).when(num < 0, F.lit(-INF))
    # try_divide keeps the plan free of ANSI division errors.
    q = F.when(zero_den, inf_val if allow_infinite else F.lit(None).cast("double")).otherwise(
        F.try_divide(num, den)
    )
    if allow_infinite:
        return q
    return F.when(~F.isnan(q) & (F.abs(q) != F.lit(INF)), q)


def effect_prefer_or() -> Column:
    """ln(OR) when the file has OR, else BETA when it has BETA."""
    return F.when(F.col("has_OR"), log_odds()).when(F.col("has_BETA"), F.col("BETA"))


def effect_prefer_beta() -> Column:
    """BETA when the file has BETA, else ln(OR) when it has OR."""
    return F.when(F.col("has_BETA"), F.col("BETA")).when(F.col("has_OR"), log_odds())


def flags(meta: DataFrame, *names: str) -> DataFrame:
    return meta.select("study_id", *names)


def z_scores(stats: DataFrame, meta: DataFrame) -> DataFrame:
    """Z = ln(OR)/SE (OR preferred) or BETA/SE; null where not finite."""
    rows = stats.join(flags(meta, "has_OR", "has_BETA"), "study_id")
    return rows.select(
        "study_id", "SNP", ratio(effect_prefer_or(), F.col("SE"), allow_infinite=False).alias("Z")
    )


def p_from_z(z_rows: DataFrame) -> DataFrame:
    """Two-sided normal P value of Z, tail computed without cancellation."""
    return with_two_sided_p(z_rows, F.col("Z"), "P_check").select("study_id", "SNP", "Z", "P_check")


def z_from_p(stats: DataFrame) -> DataFrame:
    """|Phi^-1(P/2)| for P in (0, 1]; null otherwise."""
    valid = (F.col("P") > 0) & (F.col("P") <= 1)
    rows = with_abs_z_from_p(stats.select("study_id", "SNP", "P"), F.col("P"), "_z")
    return rows.select("study_id", "SNP", "P", F.when(valid, F.col("_z")).alias("Z"))


def with_imputed_se(rows: DataFrame, out: str = "SE") -> DataFrame:
    """Add ``out``: SE from P and the effect (BETA preferred), |effect / |Phi^-1(P/2)||.

    Needs ``has_BETA``/``has_OR`` on the rows.  P = 0 gives SE 0 (infinite
    Z); P = 1 or null, null effect or non-positive OR give null."""
    zp = f"_{out}_zp"
    rows = with_abs_z_from_p(rows, F.col("P"), zp)
    z = F.col(zp)
    eff = effect_prefer_beta()
    se = F.when(z == F.lit(INF), F.when(eff.isNotNull() & ~F.isnan(eff), F.lit(0.0))).otherwise(
        F.abs(ratio(eff, z, allow_infinite=False))
    )
    return rows.withColumn(out, se).drop(zp)


def impute_se(stats: DataFrame, meta: DataFrame) -> DataFrame:
    """Rows of studies whose file has no SE but has BETA or OR, with SE
    derived from P and the effect."""
    rows = stats.join(
        flags(meta, "has_SE", "has_BETA", "has_OR").where(
            ~F.col("has_SE") & (F.col("has_BETA") | F.col("has_OR"))
        ),
        "study_id",
    )
    return with_imputed_se(rows, "SE").select("study_id", "SNP", "P", "SE")


def add_maf(stats: DataFrame, meta: DataFrame) -> DataFrame:
    """MAF = min(FREQ, 1 - FREQ) for studies that report FREQ."""
    rows = stats.join(flags(meta, "has_FREQ").where("has_FREQ"), "study_id")
    return rows.select(
        "study_id", "SNP", "FREQ", F.least(F.col("FREQ"), F.lit(1.0) - F.col("FREQ")).alias("MAF")
    )


def effective_n(ncas: Column, ncon: Column) -> Column:
    """4 / (1/NCAS + 1/NCON); null unless both counts are positive."""
    ok = (ncas > 0) & (ncon > 0)
    return F.when(ok, F.lit(4.0) / (F.lit(1.0) / ncas + F.lit(1.0) / ncon))


def case_control_counts() -> tuple[Column, Column]:
    """Row NCAS/NCON, or the study's stated counts when the file lacks them."""
    ncas = F.when(F.col("has_NCAS"), F.col("NCAS")).otherwise(F.col("n_cases"))
    ncon = F.when(F.col("has_NCON"), F.col("NCON")).otherwise(F.col("n_controls"))
    return ncas, ncon


def add_effective_n(stats: DataFrame, meta: DataFrame) -> DataFrame:
    """NCAS, NCON and NEFF per row of binary-trait studies."""
    rows = stats.join(
        flags(meta, "binary_trait", "has_NCAS", "has_NCON", "n_cases", "n_controls").where("binary_trait"),
        "study_id",
    )
    ncas, ncon = case_control_counts()
    return rows.select(
        "study_id", "SNP", ncas.alias("NCAS"), ncon.alias("NCON"), effective_n(ncas, ncon).alias("NEFF")
    )


def add_chi2(harmonised: DataFrame, meta: DataFrame) -> DataFrame:
    """CHI2 = Z^2 (BETA preferred over ln(OR)) for studies with SE."""
    rows = harmonised.join(
        flags(meta, "has_SE", "has_BETA", "has_OR").where("has_SE"), "study_id"
    )
    z = ratio(effect_prefer_beta(), F.col("SE"), allow_infinite=False)
    return rows.select("study_id", "SNP", (z * z).alias("CHI2"))


def try_ratio(num: Column, den: Column) -> Column:
    """num / den, null where the quotient is not a finite number."""
    return ratio(num, den, allow_infinite=False)
