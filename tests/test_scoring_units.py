"""Scoring-stage operators against brute-force computations on small rows."""

from __future__ import annotations

import math
from datetime import datetime
from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from builders import study_files
from gwasflow.operators import models, scoring
from gwasflow.plans import scoring as plans
from gwasflow.sources import sumstats as ss

MATCH_COLS = "study_id long, SNP string, CHR string, A1 string, A2 string, BETA double, OR double, " \
             "SE double, N double, NCAS double, NCON double, REF_FREQ double"


def test_variant_map_drops_ids_listed_two_ways(spark):
    target = spark.createDataFrame([
        ("rs1", "1", 10, "A", "G"), ("rs1", "1", 10, "A", "G"),
        ("rs2", "1", 20, "A", "G"), ("rs2", "1", 20, "A", "C"),
        ("rs3", "2", 30, "C", "T"),
    ], "SNP string, CHR string, BP long, A1 string, A2 string")
    got = sorted(r.SNP for r in scoring.prepare_variant_map(target).collect())
    assert got == ["rs1", "rs3"]


def test_match_alleles_cases(spark):
    meta = ss.study_meta(study_files(spark, [{"study_id": 1, "header": ["SNP", "A1", "A2", "BETA", "SE", "P"]}]))
    target = spark.createDataFrame(
        [(f"rs{i}", "1", i, "A", "G") for i in range(5)], "SNP string, CHR string, BP long, A1 string, A2 string"
    )
    rows = spark.createDataFrame([
        (1, "rs0", "1", "A", "G", 0.5, None, 0.1, 100.0, None, None, 0.3),  # same
        (1, "rs1", "1", "G", "A", 0.5, None, 0.1, 100.0, None, None, 0.3),  # reversed
        (1, "rs2", "1", "T", "C", 0.5, None, 0.1, 100.0, None, None, 0.3),  # flipped
        (1, "rs3", "1", "C", "T", 0.5, None, 0.1, 100.0, None, None, 0.3),  # flipped and reversed
        (1, "rs4", "1", "A", "C", 0.5, None, 0.1, 100.0, None, None, 0.3),  # no match
    ], MATCH_COLS)
    got = {r.SNP: (r.effect, r.flipped, r.reversed) for r in scoring.match_alleles(rows, target, meta).collect()}
    assert got == {
        "rs0": (0.5, False, False), "rs1": (-0.5, False, True),
        "rs2": (0.5, True, False), "rs3": (-0.5, True, True),
    }
    log = scoring.match_log(rows, scoring.match_alleles(rows, target, meta)).first()
    assert (log.candidates, log.matched, log.flipped, log.reversed, log.unmatched) == (5, 4, 2, 2, 1)


def test_scores_skip_missing_dosages(spark):
    weights = spark.createDataFrame([(1, "a", 0.5), (1, "b", -1.0)], "study_id long, SNP string, w double")
    dos = spark.createDataFrame([(7, "a", 2.0), (7, "b", None), (8, "a", 1.0), (8, "b", 1.0), (9, "b", None)],
                                "sample_id long, SNP string, dosage double")
    got = {r.sample_id: (r.score, r.variants_used) for r in scoring.weighted_scores(weights, dos, ("study_id",), "w").collect()}
    assert got == {7: (1.0, 1), 8: (-0.5, 2)}


def test_scores_never_broadcast_the_genotypes(spark, scratch):
    # Files this small are below Spark's limit for broadcasts, whatever they hold.
    path = f"{scratch}/dosages-{uuid4().hex}"
    variant = "concat('rs', id % 2) as SNP"
    spark.range(1000).selectExpr("id as sample_id", variant, "1.0D as dosage").write.parquet(path)
    weights = spark.range(2).selectExpr("0L as study_id", variant, "0.5D as w")
    scores = scoring.weighted_scores(weights, spark.read.parquet(path), ("study_id",), "w")
    assert {(r.score, r.variants_used) for r in scores.collect()} == {(0.5, 1)}
    assert "Broadcast" not in scores._jdf.queryExecution().executedPlan().toString()


def test_manifest_latest_request_wins_and_is_idempotent(spark):
    t = datetime(2024, 1, 1)
    req = spark.createDataFrame([
        (1, 10, "s10", " Auto ", "add", t), (2, 10, "s10", "INF", "replace", t),
        (3, 11, "s11", None, "add", t), (4, 12, "s12", "inf", "add", t), (5, 12, "s12", "inf", "remove", datetime(2024, 2, 1)),
        (6, 13, "s13", "weird", "add", t),
    ], "request_id long, study_id long, score_name string, model string, action string, requested_at timestamp")
    first = scoring.upsert_manifest(req)
    got = {r.study_id: (r.model, r.request_id) for r in first.collect()}
    assert got == {10: ("inf", 2), 11: ("both", 3), 13: ("both", 6)}
    again = {r.study_id: (r.model, r.request_id) for r in scoring.upsert_manifest(req, first).collect()}
    assert again == got


def test_correlation_matches_numpy_and_constant_gives_null(spark):
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=50), rng.normal(size=50)
    rows = [("a", float(a), float(b)) for a, b in zip(x, y)] + [("c", 1.0, float(b)) for b in y[:5]]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    got = {r.k: (r.pairs, r.corr) for r in scoring.correlate(df, ("k",), "x", "y").collect()}
    assert got["a"][0] == 50 and math.isclose(got["a"][1], np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    assert got["c"] == (5, None)


def _ld_fixture(spark):
    entries = spark.createDataFrame([
        (0, "a", "a", 1.0), (0, "a", "b", 0.5), (0, "b", "b", 1.0), (0, "b", "c", 0.2), (0, "a", "c", -0.1),
        (0, "c", "c", 1.0), (0, "c", "x", 0.9), (1, "d", "d", 1.0),
    ], "block long, i string, j string, r double")
    matched = spark.createDataFrame([
        (1, s, "A", "G", e, False, False, 0.01, 1000.0) for s, e in [("a", 0.05), ("b", -0.02), ("c", 0.01), ("d", 0.03), ("e", 0.02)]
    ], "study_id long, SNP string, A1 string, A2 string, effect double, flipped boolean, reversed boolean, SE double, N double")
    return entries, matched


def test_correlation_of_equal_values_is_null(spark):
    pairs = spark.createDataFrame([("a", 0.1, float(i)) for i in range(3)], "k string, x double, y double")
    assert scoring.correlate(pairs, ("k",), "x", "y").first()["corr"] is None


def test_convergence_of_chains(spark):
    rng = np.random.default_rng(2)
    chains = {(1, c): rng.normal(0.5, 0.1, (7, 2)) for c in (1, 2, 3)} | {(2, c): rng.normal(c, 0.1, (7, 2)) for c in (1, 2)} | {(3, c): np.full((7, 2), 0.5) for c in (1, 2)}
    rows = [(s, c, i + 1, float(h2), float(p)) for (s, c), values in chains.items() for i, (h2, p) in enumerate(values)]
    out = {r.study_id: r for r in models.convergence(spark.createDataFrame(rows, "study_id long, chain int, iteration int, h2 double, p double")).collect()}
    for study in (1, 2):
        late = np.array([values[4:] for (s, _), values in chains.items() if s == study])
        within, between = late.var(1, ddof=1).mean(0), late.mean(1).var(0, ddof=1)
        assert np.allclose([out[study].rhat_h2, out[study].rhat_p], np.sqrt((2 / 3 * within + between) / within))
        assert out[study].iterations == 7 and out[study].chains == len(late)
    assert not out[2].converged and tuple(out[3])[1:] == (2, 7, None, None, False)


def test_blocks_are_sampled_side_by_side_and_right():
    r, n, p, h2, m = 0.6, 1000.0, 0.2, 0.3, 10
    b, slab = np.array([0.08, 0.02]), h2 / (m * p)
    # Exact posterior means, from the four sets of variants that can be causal.
    ld_matrix, total, mean = np.array([[1.0, r], [r, 1.0]]), 0.0, np.zeros(2)
    for chosen in ([], [0], [1], [0, 1]):
        inner = ld_matrix[np.ix_(chosen, chosen)] * n + np.eye(len(chosen)) / slab
        effects = np.linalg.solve(inner, n * b[chosen])
        share = p ** len(chosen) * (1 - p) ** (2 - len(chosen)) / math.sqrt(slab ** len(chosen) * np.linalg.det(inner)) * math.exp(0.5 * n * b[chosen] @ effects)
        total += share
        mean[chosen] += share * effects
    count, sweeps = 3000, 100
    draws = np.random.default_rng(5).integers(-2**63, 2**63 - 1, count)
    rows = pd.DataFrame({"study_id": 1, "unit": range(count), "chain": 1, "N_med": n, "M": m, "p": p, "h2": h2, "draws": draws}).assign(
        b=[b[: 1 + i % 2] for i in range(count)], beta=[np.zeros(1 + i % 2) for i in range(count)], beta_sum=[np.zeros(1 + i % 2) for i in range(count)],
        **{c: [np.array([v]) if i % 2 else None for i in range(count)] for c, v in (("pair_a", 0), ("pair_b", 1), ("pair_r", r))})
    sampled = list(models._sweep_batches(1, 0, sweeps)(iter([rows])))
    assert len(sampled) == 1 and len(sampled[0]) == count
    pairs = np.stack(sampled[0].loc[sampled[0]["unit"] % 2 == 1, "beta_sum"]) / sweeps
    assert np.allclose(pairs.mean(0), mean / total, atol=0.001)
    alone = pd.concat(models._sweep_batches(1, 0, sweeps)(iter([rows[7:8], rows[20:30]])))
    whole = sampled[0].set_index("unit")["beta_sum"]
    assert all(np.allclose(x, whole[unit]) for unit, x in zip(alone["unit"], alone["beta_sum"]))


def test_sd_check_flags(spark):
    meta = ss.study_meta(study_files(spark, [{"study_id": 1, "binary_trait": True, "n_cases": 1000, "n_controls": 1000,
                                              "header": ["SNP", "A1", "A2", "BETA", "SE", "P"]}]))
    rows = spark.createDataFrame([
        (1, "ok", 2 / (math.sqrt(2 * 0.3 * 0.7) * math.sqrt(2000.0)), 0.3),
        (1, "low", 1.0, 0.3), (1, "rare", 0.01, 0.001), (1, "none", None, 0.3),
    ], "study_id long, SNP string, SE double, REF_FREQ double").withColumns(
        {"NCAS": F.lit(None).cast("double"), "NCON": F.lit(None).cast("double")}
    )
    got = {r.SNP: r.bad for r in scoring.sd_check(rows, meta).collect()}
    assert got == {"ok": False, "low": True, "rare": True, "none": None}


def test_scores_tell_whether_heritability_was_estimated(spark, data_root, monkeypatch):
    """Both score jobs; the auto model is replaced by fixed weights, as only the marks matter here."""
    def fixed(m, restricted):
        return SimpleNamespace(weights=m.select("study_id", "SNP", F.lit(0.1).alias("weight")))

    def half(m, restricted):
        studies = m.select("study_id").distinct()
        return studies.select("study_id", F.lit(0.1).alias("h2"), (F.col("study_id") % 2 == 0).alias("estimated"))

    monkeypatch.setattr(plans.models, "auto_model", fixed)
    monkeypatch.setattr(plans, "heritability", half)
    for job in (plans.build_polygenic_score, plans.score_batch_from_manifest):
        rows = job(spark, f"{data_root}/sf0.01").select("study_id", "model", "estimated").distinct().collect()
        assert {r.model for r in rows} == {"inf", "auto"}
        assert all(r.estimated == (None if r.model == "auto" else r.study_id % 2 == 0) for r in rows)
