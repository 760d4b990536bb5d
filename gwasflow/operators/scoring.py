"""Scoring-stage operators: target variant map, allele matching, SD check,
manifest merging and per-sample scores.

Scores are sums over variants of dosage times weight.  The genotype table
(samples x variants) is by far the largest input; it is scanned once, joined
on SNP to the weights of every requested score, and summed per (score,
sample) with map-side partial aggregation, so no sample's or study's rows are
ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwasflow.functions.alleles import complement_base
from gwasflow.operators.statistics import effect_prefer_beta, effective_n, case_control_counts, try_ratio

P_THRESHOLDS = (5e-8, 1e-6, 1e-4, 0.001, 0.01, 0.05, 0.1, 0.5, 1.0)
MODELS = ("inf", "auto", "both")

# SD check thresholds: statistic-implied SD against the panel-frequency SD.
SD_LOW_FACTOR = 0.5
SD_HIGH_MARGIN = 0.1
SD_SS_MIN = 0.1
SD_REF_MIN = 0.05
SD_BIN_WIDTH = 0.05
SD_FLAG_SHARE = 0.5


def prepare_variant_map(target: DataFrame) -> DataFrame:
    """One row per target SNP listed with a single (CHR, BP, A1, A2).

    Identical repeated rows count once; ids listed with different
    coordinates or alleles are dropped entirely.  One aggregation on SNP:
    an id is kept when the least and greatest of its rows are equal."""
    row = F.struct("CHR", "BP", "A1", "A2")
    per_id = target.groupBy("SNP").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return per_id.where(F.col("lo") == F.col("hi")).select("SNP", "lo.CHR", "lo.BP", "lo.A1", "lo.A2")


def match_alleles(rows: DataFrame, variant_map: DataFrame, meta: DataFrame) -> DataFrame:
    """Deduplicated harmonised rows matched to the target map on SNP and CHR.

    The effect (BETA when the file has it, else ln(OR)) is expressed for the
    target's A1: equal pairs keep it, swapped pairs negate it, complemented
    pairs are ``flipped`` and complemented swapped pairs are both.  Other
    pairs are dropped.  Output alleles are the target's; the study's SE, N
    and case-control counts ride along for the SD check and the models."""
    tm = variant_map.select(
        "SNP", "CHR", F.col("A1").alias("T1"), F.col("A2").alias("T2")
    )
    j = rows.join(meta.select("study_id", "has_BETA", "has_OR"), "study_id").join(tm, ["SNP", "CHR"])
    c1, c2 = complement_base("A1"), complement_base("A2")
    t1, t2 = F.col("T1"), F.col("T2")
    same = (F.col("A1") == t1) & (F.col("A2") == t2)
    rev = (F.col("A2") == t1) & (F.col("A1") == t2)
    flip = (c1 == t1) & (c2 == t2)
    flip_rev = (c2 == t1) & (c1 == t2)
    kept = j.where(same | rev | flip | flip_rev)
    reversed_ = ~same & (rev | (~flip & flip_rev))
    flipped = ~same & ~rev & (flip | flip_rev)
    eff = effect_prefer_beta()
    return kept.select(
        "study_id", "SNP", "CHR", F.col("T1").alias("A1"), F.col("T2").alias("A2"),
        F.when(reversed_, -eff).otherwise(eff).alias("effect"),
        flipped.alias("flipped"), reversed_.alias("reversed"),
        "SE", "N", "NCAS", "NCON", "REF_FREQ",
    )


def match_log(candidates: DataFrame, matched: DataFrame) -> DataFrame:
    """Per study: candidate rows, matched, flipped, reversed and unmatched."""
    cand = candidates.groupBy("study_id").agg(F.count(F.lit(1)).alias("candidates"))
    got = matched.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if("flipped").alias("flipped"),
        F.count_if("reversed").alias("reversed"),
    )
    return cand.join(got, "study_id", "left").select(
        "study_id", "candidates",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("matched", "flipped", "reversed")],
    ).withColumn("unmatched", F.col("candidates") - F.col("matched"))


def weighted_scores(weights: DataFrame, dosages: DataFrame, keys: tuple[str, ...], weight: str) -> DataFrame:
    """Per ``keys`` and sample: sum of dosage * weight over SNPs with a
    non-null dosage, and how many were summed.

    ``weights`` holds ``keys``, SNP and the weight column; the join on SNP
    multiplies each dosage row by the scores that use its variant, and the
    sum is partially aggregated before the shuffle on (keys, sample).

    Genotypes take over a hundred times more memory than their Parquet files,
    so Spark, which goes by the files, would broadcast them; hence the merge join."""
    w = weights.select(*keys, "SNP", F.col(weight).alias("_w"))
    d = dosages.where(F.col("dosage").isNotNull()).select("sample_id", "SNP", "dosage")
    return (
        d.hint("merge").join(w, "SNP")
        .groupBy(*keys, "sample_id")
        .agg(F.sum(F.col("dosage") * F.col("_w")).alias("score"), F.count(F.lit(1)).alias("variants_used"))
    )


def threshold_scores(leads: DataFrame, dosages: DataFrame, thresholds: tuple[float, ...] = P_THRESHOLDS) -> DataFrame:
    """Scores of each study and sample from the leads with P up to each threshold.

    ``leads`` hold ``study_id, SNP, P, effect``.  A genotype is read once for each
    study, whatever the number of thresholds: sums are made for the leads between
    two thresholds, then added up.  Leads with a null P never count."""
    steps = F.array(*map(F.lit, sorted(thresholds)))
    banded = leads.withColumn("_band", F.array_min(F.filter(steps, lambda t: F.col("P") <= t))).where("_band is not null")
    sums = weighted_scores(banded, dosages, ("study_id", "_band"), "effect")
    reached = sums.withColumn("threshold", F.explode(F.filter(steps, lambda t: t >= F.col("_band"))))
    return reached.groupBy("study_id", "threshold", "sample_id").agg(F.sum("score").alias("score"), F.sum("variants_used").alias("variants_used"))


def upsert_manifest(requests: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge requests into the manifest: per study the latest request (by
    requested_at, then larger request_id) decides; ``remove`` deletes.

    ``current`` rows re-enter as the requests that decided them, so merging
    the same requests again changes nothing."""
    model = F.lower(F.trim(F.col("model")))
    req = requests.select(
        "study_id", "score_name",
        F.when(model.isin(*MODELS), model).otherwise(F.lit("both")).alias("model"),
        F.lower(F.trim(F.col("action"))).alias("action"),
        "request_id", "requested_at",
    )
    if current is not None:
        req = req.unionByName(
            current.select("study_id", "score_name", "model", F.lit("add").alias("action"), "request_id", "requested_at")
        )
    w = Window.partitionBy("study_id").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    last = req.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return last.where(F.col("action") != "remove").select(
        "study_id", "score_name", "model", "request_id", "requested_at"
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """Per score: samples with a score, mean, SD, range, mean variants used."""
    s = scores.where(F.col("score").isNotNull())
    return s.groupBy("score_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("score").alias("mean_score"),
        F.stddev_samp("score").alias("sd_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("variants_used").alias("mean_variants"),
    )


def correlate(pairs: DataFrame, keys: tuple[str, ...], x: str, y: str, min_pairs: int = 3) -> DataFrame:
    """Per ``keys``: number of pairs with both values and their Pearson
    correlation, null when either side is constant.

    Computed from centred sums after a first pass for the means, which stays
    exact to rounding and never divides by a zero variance."""
    both = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    means = both.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(x).alias("_mx"), F.avg(y).alias("_my")
    ).where(F.col("pairs") >= min_pairs)
    dx, dy = F.col(x) - F.col("_mx"), F.col(y) - F.col("_my")
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))  # centred sums of equal values can miss 0 by rounding
    sums = both.join(means, list(keys)).groupBy(*keys, "pairs").agg(
        varied.alias("_varied"),
        F.sum(dx * dy).alias("_sxy"), F.sum(dx * dx).alias("_sxx"), F.sum(dy * dy).alias("_syy")
    )
    corr = F.when(
        F.col("_varied") & (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")),
    )
    return sums.select(*keys, "pairs", corr.alias("corr"))


def with_sds(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Add ``sd_ss``, the SD that the statistics imply, ``sd_ref``, that from
    panel frequency, and ``bad``.

    For rows of case-control studies: sd_ss = 2 / (SE * sqrt(NEFF)), sd_ref =
    sqrt(2 f (1 - f)); ``bad`` flags unreliable variants and is null where
    either SD is unknown."""
    counts = ("has_NCAS", "has_NCON", "n_cases", "n_controls")
    j = rows.join(meta.select("study_id", *counts), "study_id")
    ncas, ncon = case_control_counts()
    neff = effective_n(ncas, ncon)
    sd_ss = try_ratio(F.lit(2.0), F.col("SE") * F.sqrt(neff))
    f = F.col("REF_FREQ")
    sd_ref = F.sqrt(F.lit(2.0) * f * (F.lit(1.0) - f))
    out = j.withColumns({"sd_ss": sd_ss, "sd_ref": sd_ref}).drop(*counts)
    ss, ref = F.col("sd_ss"), F.col("sd_ref")
    bad = (ss < SD_LOW_FACTOR * ref) | (ss > ref + SD_HIGH_MARGIN) | (ss < SD_SS_MIN) | (ref < SD_REF_MIN)
    return out.withColumn("bad", F.when(ss.isNotNull() & ref.isNotNull(), bad))


def sd_check(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """The SD check (see ``with_sds``) of deduplicated harmonised rows; only
    binary-trait studies with SE are checked."""
    return with_sds(rows, meta.where(F.col("binary_trait") & F.col("has_SE"))).select("study_id", "SNP", "sd_ss", "sd_ref", "bad")


def sd_check_summary(checked: DataFrame) -> DataFrame:
    """Per study: variants checked, failing, their share, and the flag."""
    c = checked.where(F.col("bad").isNotNull())
    return c.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if("bad").alias("bad_rows")
    ).select(
        "study_id", "checked", "bad_rows",
        (F.col("bad_rows") / F.col("checked")).alias("share_bad"),
        (F.col("bad_rows") / F.col("checked") > SD_FLAG_SHARE).alias("flagged"),
    )


def sd_check_bins(checked: DataFrame) -> DataFrame:
    """Per study and panel-SD bin of width 0.05: rows, failing rows and the
    mean statistic-implied SD -- the data behind the SD plot."""
    c = checked.where(F.col("sd_ref").isNotNull() & F.col("sd_ss").isNotNull())
    return c.groupBy("study_id", F.floor(F.col("sd_ref") / SD_BIN_WIDTH).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce("bad", F.lit(False))).alias("bad_rows"),
        F.avg("sd_ss").alias("mean_sd_ss"),
    )
