"""Scoring jobs: from cleaned statistics to per-sample polygenic scores.

The chain is: harmonised rows with duplicate ids removed -> matched to the
target variant map (effects aligned to the target's A1) -> SD check ->
LD restricted to matched variants -> heritability and model weights ->
scores, a sum of dosage times weight per (score, sample).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.operators import ld, models, qc, score_checks, scoring
from gwasflow.plans.cleaning import harmonised, study_meta
from gwasflow.plans.studies import model_variants
from gwasflow.sources.tables import cut_lineage, load, output_dir, source_dir
from gwasflow.sources.writers import read_latest_version, write_partitioned, write_version

# Heritability used by the infinitesimal model unless a caller gives one.
DEFAULT_H2 = 0.1

MANIFEST_COLUMNS = ("study_id", "score_name", "model", "request_id", "requested_at")


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised rows of every catalog study with repeated ids removed."""
    return qc.drop_duplicate_ids(harmonised(spark, data_dir).rows)


def prepare_variant_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target variant map with ids listed more than one way removed."""
    return scoring.prepare_variant_map(load(spark, data_dir, "target_variants"))


def matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated study rows matched to the target map (all columns)."""
    return scoring.match_alleles(
        deduplicated(spark, data_dir), prepare_variant_map(spark, data_dir), study_meta(spark, data_dir)
    )


def match_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and SNP: target alleles, aligned effect, flipped, reversed.

    The counts of ``match_log`` are written to ``match_log`` below the shared folder."""
    candidates, m = _matches(spark, data_dir)
    scoring.match_log(candidates, m).write.mode("overwrite").parquet(output_dir(spark, "match_log"))
    return m.select("study_id", "SNP", "A1", "A2", "effect", "flipped", "reversed")


def _matches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    candidates = cut_lineage(deduplicated(spark, data_dir).select("study_id", "SNP", "CHR", "A1", "A2", "BETA", "OR", "SE", "N", "NCAS", "NCON", "REF_FREQ"))
    return candidates, scoring.match_alleles(candidates, prepare_variant_map(spark, data_dir), study_meta(spark, data_dir))


def match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: candidates, matched, flipped, reversed and unmatched."""
    return scoring.match_log(*_matches(spark, data_dir))


def score_raw_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and sample: sum of dosage times the aligned raw effect."""
    effects = matched(spark, data_dir).select("study_id", "SNP", "effect")
    return scoring.weighted_scores(effects, load(spark, data_dir, "genotype_dosages"), ("study_id",), "effect")


# --- manifest ------------------------------------------------------------------

def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the score requests into the current manifest and store the
    result as a new version (``manifest/<source tag>`` below the shared
    folder, one manifest per requests table); readers
    always see one complete version.  Rerunning with the same requests
    gives the same manifest."""
    root = source_dir(spark, "manifest", os.path.join(data_dir, "score_requests.parquet"))
    requests = load(spark, data_dir, "score_requests")
    current = read_latest_version(spark, root, requests.select(*MANIFEST_COLUMNS).schema)
    merged = scoring.upsert_manifest(requests, current)
    path = write_version(merged, root)
    return spark.read.parquet(path)


def current_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest the requests describe (without storing a version)."""
    return scoring.upsert_manifest(load(spark, data_dir, "score_requests"))


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-effect scores of every manifest entry in one genotype pass,
    written per score_name (``scores`` below the shared folder)."""
    manifest = current_manifest(spark, data_dir).select("study_id", "score_name", "model")
    effects = (
        matched(spark, data_dir).select("study_id", "SNP", "effect")
        .join(manifest, "study_id")
    )
    scores = scoring.weighted_scores(
        effects, load(spark, data_dir, "genotype_dosages"), ("score_name", "study_id", "model"), "effect"
    ).select("score_name", "study_id", "model", "sample_id", "score", "variants_used")
    scores = cut_lineage(scores)
    write_partitioned(scores, output_dir(spark, "scores"), "score_name")
    return scores


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per created score: distribution over samples for the data checks."""
    return scoring.score_summary(score_batch(spark, data_dir))


def compare_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each new score with the previous release's score of
    the same trait, over samples scored by both."""
    new = score_batch(spark, data_dir).join(
        load(spark, data_dir, "study_files").select("study_id", "trait"), "study_id"
    )
    prior = load(spark, data_dir, "prior_scores").select(
        "sample_id", "trait", "release", F.col("score").alias("prior_score")
    )
    pairs = new.join(prior, ["sample_id", "trait"])
    corr = scoring.correlate(pairs, ("score_name", "trait", "release"), "score", "prior_score")
    return corr.select("score_name", "trait", "release", "pairs", "corr")


# --- SD check ------------------------------------------------------------------

def sd_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variant of binary-trait studies: statistic and panel SDs, bad flag."""
    return scoring.sd_check(deduplicated(spark, data_dir), study_meta(spark, data_dir))


def sd_check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.sd_check_summary(sd_check(spark, data_dir))


def sd_check_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.sd_check_bins(sd_check(spark, data_dir))


# --- LD and models --------------------------------------------------------------

def ld_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """LD entries whose two variants the study matched to the target map."""
    return ld.ld_restrict(load(spark, data_dir, "ld_entries"), matched(spark, data_dir))


def ld_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and matched SNP: LD score within the matched variants."""
    m = cut_lineage(matched(spark, data_dir).select("study_id", "SNP"))
    return ld.ld_scores(ld.ld_restrict(load(spark, data_dir, "ld_entries"), m), m)


def ld_block_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and LD block: sorted SNPs and the dense correlation matrix."""
    return ld.block_arrays(ld_restrict(spark, data_dir))


def _model_inputs(spark: SparkSession, data_dir: str):
    m = cut_lineage(matched(spark, data_dir))
    restricted = cut_lineage(ld.ld_restrict(load(spark, data_dir, "ld_entries"), m))
    return m, restricted


def ldsc_heritability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: SNP heritability and intercept from LD-score regression."""
    m, restricted = _model_inputs(spark, data_dir)
    return ld.ldsc(m, ld.ld_scores(restricted, m))


def weights_inf(spark: SparkSession, data_dir: str, h2: float = DEFAULT_H2) -> DataFrame:
    """Infinitesimal-model weights per study and variant for heritability h2."""
    m, restricted = _model_inputs(spark, data_dir)
    return ld.weights_inf(m, restricted, h2)


def score_weighted(spark: SparkSession, data_dir: str, h2: float = DEFAULT_H2) -> DataFrame:
    """Per study and sample: sum of dosage times the infinitesimal weight."""
    w = weights_inf(spark, data_dir, h2)
    return scoring.weighted_scores(w, load(spark, data_dir, "genotype_dosages"), ("study_id",), "weight")


def weights_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auto-model posterior effects per study and variant."""
    m, restricted = _model_inputs(spark, data_dir)
    return models.auto_model(m, restricted).weights


def auto_chain_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, chain and iteration: sampled heritability and causal share."""
    m, restricted = _model_inputs(spark, data_dir)
    return models.auto_model(m, restricted).trace


def auto_model_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, whether the chains of the auto model agree.

    The chains are written to ``auto_model_trace`` below the shared folder."""
    result = models.auto_model(*_model_inputs(spark, data_dir))
    result.trace.write.mode("overwrite").parquet(output_dir(spark, "auto_model_trace"))
    return result.convergence


def _per_allele(weights: DataFrame, m: DataFrame) -> DataFrame:
    """Model weights, which are per standard deviation, as effects per allele."""
    scale = m.select("study_id", "SNP", (F.col("SE") * F.sqrt("N")).alias("_scale"))
    return weights.join(scale, ["study_id", "SNP"]).withColumn("weight", F.col("weight") * F.col("_scale")).drop("_scale")


def heritability(m: DataFrame, restricted: DataFrame) -> DataFrame:
    """``study_id, h2, estimated`` for every study of ``m``.

    The LD-score estimate where it is a possible heritability; other studies,
    marked by ``estimated`` false, get ``DEFAULT_H2``."""
    fit = ld.ldsc(m, ld.ld_scores(restricted, m)).select("study_id", F.col("h2").alias("_fit"))
    usable = F.coalesce((F.col("_fit") > 0) & (F.col("_fit") <= 1), F.lit(False))
    joined = m.select("study_id").distinct().join(fit, "study_id", "left")
    return joined.select("study_id", F.when(usable, F.col("_fit")).otherwise(DEFAULT_H2).alias("h2"), usable.alias("estimated"))


def _model_scores(spark: SparkSession, data_dir: str, wanted: DataFrame | None = None, h2: float | None = None) -> DataFrame:
    """Scores of every sample under the models in ``wanted`` (``study_id, model``), or both for all studies.

    Only the models that are asked for are run.  ``estimated`` says whether an
    inf score rests on its study's own heritability estimate; it is null for
    auto scores, whose model learns its own."""
    variants = model_variants(spark, data_dir).withColumnRenamed("n_eff", "N")
    if wanted is None:
        wanted = variants.select("study_id").distinct().withColumn("model", F.explode(F.array(F.lit("inf"), F.lit("auto"))))
    wanted = cut_lineage(wanted)
    m = cut_lineage(variants.join(wanted, "study_id", "left_semi"))
    restricted = cut_lineage(ld.ld_restrict(load(spark, data_dir, "ld_entries"), m))
    given = m.select("study_id").distinct().select("study_id", F.lit(h2).cast("double").alias("h2"), F.lit(False).alias("estimated"))
    h2_table = cut_lineage(heritability(m, restricted) if h2 is None else given)

    def asked(rows: DataFrame, model: str) -> DataFrame:
        return rows.join(wanted.where(F.col("model") == model), "study_id", "left_semi")

    weights = ld.weights_inf(asked(m, "inf"), asked(restricted, "inf"), h2_table).withColumn("model", F.lit("inf"))
    if not wanted.where("model = 'auto'").isEmpty():
        auto = models.auto_model(asked(m, "auto"), asked(restricted, "auto")).weights
        weights = weights.unionByName(auto.withColumn("model", F.lit("auto")))
    weights = cut_lineage(_per_allele(weights, m))
    scores = scoring.weighted_scores(weights, load(spark, data_dir, "genotype_dosages"), ("study_id", "model"), "weight")
    marked = scores.join(h2_table.select("study_id", "estimated"), "study_id", "left")
    return marked.withColumn("estimated", F.when(F.col("model") == "inf", F.col("estimated")))


def build_polygenic_score(spark: SparkSession, data_dir: str, h2: float | None = None) -> DataFrame:
    """The whole scoring stage for every cleaned study.

    The studies' model input (see ``plans.studies``) gets infinitesimal and auto
    weights, and every sample is scored with both in one genotype pass.
    Heritability comes from the LD-score regression; ``h2`` overrides it, and
    studies without a usable estimate fall back to the default.  Returns
    ``study_id, model, sample_id, score, variants_used, estimated``."""
    return _model_scores(spark, data_dir, h2=h2).select("study_id", "model", "sample_id", "score", "variants_used", "estimated")


def _requested_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """``study_id, score_name, requested, model``: a row per score that the manifest asks for."""
    manifest = current_manifest(spark, data_dir).select("study_id", "score_name", F.col("model").alias("requested"))
    both = F.array(F.lit("inf"), F.lit("auto"))
    return manifest.withColumn("model", F.explode(F.when(F.col("requested") == "both", both).otherwise(F.array("requested"))))


def score_batch_from_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score the current manifest asks for, with the model it names
    (``both`` gives an inf and an auto score), in one genotype pass.
    ``estimated`` is as in ``build_polygenic_score``.
    Written per score_name (``model_scores`` below the shared folder)."""
    requested = _requested_models(spark, data_dir)
    scores = _model_scores(spark, data_dir, requested.select("study_id", "model")).join(requested, ["study_id", "model"])
    scores = cut_lineage(scores.select("score_name", "study_id", "model", "sample_id", "score", "variants_used", "estimated"))
    write_partitioned(scores, output_dir(spark, "model_scores"), "score_name")
    return scores


def score_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For scores made with both models, how well the two agree over samples.

    Both are written to ``compared_scores`` below the shared folder."""
    requested = _requested_models(spark, data_dir).where("requested = 'both'")
    scores = _model_scores(spark, data_dir, requested.select("study_id", "model"))
    wide = scores.groupBy("study_id", "sample_id").agg(*(F.max(F.when(F.col("model") == m, F.col("score"))).alias(m) for m in ("inf", "auto")))
    wide = cut_lineage(wide)
    wide.write.mode("overwrite").parquet(output_dir(spark, "compared_scores"))
    names = requested.select("study_id", "score_name").distinct()
    return scoring.correlate(wide, ("study_id",), "inf", "auto").join(names, "study_id").select("study_id", "score_name", F.col("pairs").alias("samples"), "corr")


# --- checks of created scores ---------------------------------------------------

def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every created score against every other, over the samples that both have."""
    scores = score_batch(spark, data_dir)
    pairs = score_checks.score_correlations(scores)
    files = load(spark, data_dir, "study_files").select("study_id", "trait")
    names = current_manifest(spark, data_dir).select("study_id", "score_name").join(files, "study_id", "left")
    for side in "ab":
        pairs = pairs.join(names.toDF(f"study_{side}", f"score_{side}", f"trait_{side}"), f"study_{side}")
    same = F.coalesce(F.col("trait_a") == F.col("trait_b"), F.lit(False))
    return pairs.select("study_a", "study_b", "score_a", "score_b", same.alias("same_trait"), "samples", "corr")


def twin_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each created score within identical and fraternal twins."""
    names = current_manifest(spark, data_dir).select("study_id", "score_name")
    checked = score_checks.twin_check(score_batch(spark, data_dir), load(spark, data_dir, "cohort_samples"))
    return checked.join(names, "study_id").select("study_id", "score_name", "mz_pairs", "dz_pairs", "mz_corr", "dz_corr", "heritability")
