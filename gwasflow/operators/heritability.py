"""Heritability with standard errors, by leaving out one LD block at a time.

The regression of chi-square on LD score needs five sums per study.  They are
kept per LD block, so an estimate without some block comes from the sums of all
others, and no row is read again for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwasflow.operators.statistics import try_ratio
from gwasflow.sources.tables import cut_lineage, store

_SUMS = ("w", "wx", "wy", "wxx", "wxy")


def panel_ld_scores(entries: DataFrame) -> DataFrame:
    """``SNP, ld_score, block``: the sum of r^2 over all LD entries that name the SNP,
    repeated ones once, and the smallest block that does."""
    ends = F.when(F.col("i") == F.col("j"), F.array("i")).otherwise(F.array("i", "j"))
    named = entries.select("block", "i", "j", "r").distinct().select("block", (F.col("r") * F.col("r")).alias("r2"), F.explode(ends).alias("SNP"))
    return named.groupBy("SNP").agg(F.sum("r2").alias("ld_score"), F.min("block").alias("block"))


def _line(sums: DataFrame, low: str = "low", high: str = "high") -> DataFrame:
    """Slope and height (at x = 0) of the weighted line; null if x doesn't vary."""
    w, x, y, xx, xy = (F.col(c) for c in _SUMS)
    slope = F.when(F.col(low) < F.col(high), try_ratio(w * xy - x * y, w * xx - x * x))
    return sums.withColumn("slope", slope).withColumn("height", try_ratio(y - F.col("slope") * x, w))


def _add_up(rows: DataFrame, weight: Column, keys: tuple[str, ...]) -> DataFrame:
    x, y = F.col("x"), F.col("y")
    terms = dict(zip(_SUMS, (weight, weight * x, weight * y, weight * x * x, weight * x * y)))
    return rows.groupBy(*keys).agg(*(F.sum(t).alias(c) for c, t in terms.items()), F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("variants"))


def heritability(effects: DataFrame, entries: DataFrame) -> DataFrame:
    """Per study: ``variants``, LD ``blocks``, ``h2``, ``intercept`` and their standard errors.

    ``effects`` hold ``study_id``, ``SNP``, ``b``, ``SE`` and ``n_eff``.  Fits
    (b/SE)^2 = intercept + h2 * n_eff * ld_score / M, M being the number of SNPs with
    LD entries, by least squares weighted by 1/max(ld_score, 1), then again with
    these weights divided by the square of what the first fit expects.  Errors are
    the jackknife's over LD blocks, with unchanged weights."""
    scores = cut_lineage(panel_ld_scores(entries))
    z = F.col("b") / F.col("SE")
    rows = effects.where("n_eff > 0").join(scores, "SNP").join(scores.agg(F.count("*").alias("M")), how="cross")  # one row
    rows = cut_lineage(rows.select("study_id", "block", (F.col("n_eff") * F.col("ld_score") / F.col("M")).alias("x"), (z * z).alias("y"), (1 / F.greatest("ld_score", F.lit(1.0))).alias("w0")))
    # Distances from the mean x lose no digits where x varies little.  Means and first
    # fits are stored, so that Spark sees how few they are and joins them without a shuffle.
    middle = store(rows.groupBy("study_id").agg(F.avg("x").alias("middle")), "mean-x")
    rows = rows.join(middle, "study_id").withColumn("x", F.col("x") - F.col("middle"))
    first = _line(_add_up(rows, F.col("w0"), ("study_id", "middle")))
    guess = F.least(F.greatest(F.coalesce("slope", F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    expected = 1 + F.col("guess") * (F.col("x") + F.col("middle"))
    guesses = store(first.select("study_id", guess.alias("guess")), "first-fit")
    blocks = cut_lineage(_add_up(rows.join(guesses, "study_id"), F.col("w0") / (expected * expected), ("study_id", "middle", "block")))

    totals = blocks.groupBy("study_id", "middle").agg(
        *(F.sum(c).alias(c) for c in _SUMS), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("variants").alias("variants"), F.count("*").alias("blocks")
    )
    order = Window.partitionBy("study_id").orderBy("block")  # one row per LD block
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    rest = blocks.select("study_id", "middle", *(
        (F.coalesce(F.sum(c).over(before), F.lit(0.0)) + F.coalesce(F.sum(c).over(after), F.lit(0.0))).alias(c) for c in _SUMS
    ), F.least(F.min("low").over(before), F.min("low").over(after)).alias("low"), F.greatest(F.max("high").over(before), F.max("high").over(after)).alias("high"))
    estimates = _line(rest).withColumn("height", F.col("height") - F.col("slope") * F.col("middle"))
    scale = (F.count("*") - 1) / F.count("*")
    errors = estimates.groupBy("study_id").agg(*(
        F.when(F.count(c) == F.count("*"), F.sqrt(scale * F.var_pop(c) * F.count("*"))).alias(f"{c}_se") for c in ("slope", "height")
    ))
    return _line(totals).join(errors, "study_id").select(
        "study_id", "variants", "blocks", F.col("slope").alias("h2"), F.col("slope_se").alias("h2_se"),
        (F.col("height") - F.col("slope") * F.col("middle")).alias("intercept"), F.col("height_se").alias("intercept_se"),
    )
