"""Model input, genotype checks and heritability, worked by hand or by refitting."""

import math
import random

import numpy as np

from builders import study_files
from gwasflow.operators import heritability as hr
from gwasflow.operators import model_input
from gwasflow.operators.cleaner import CLEANED
from gwasflow.sources import sumstats as ss


def test_model_input(spark):
    header = ["SNP", "A1", "A2", "SE", "P"]
    files = study_files(spark, [
        {"study_id": 1, "header": [*header, "BETA", "N"], "sample_n": 900},
        {"study_id": 2, "binary_trait": True, "header": [*header, "OR", "N"], "sample_n": 5000, "n_cases": 1000, "n_controls": 1000},
    ])
    target = spark.createDataFrame([("rs1", "1", 5, "A", "G"), ("rs2", "1", 6, "C", "A"), ("rs3", "2", 7, "A", "G")], "SNP string, CHR string, BP long, A1 string, A2 string")

    def row(study, snp, a1, a2, beta=None, odds=None, se=0.1, n=None, freq=0.5, chrom="1"):
        given = {"study_id": study, "SNP": snp, "CHR": chrom, "A1": a1, "A2": a2, "BETA": beta, "OR": odds, "SE": se, "N": n, "REF_FREQ": freq}
        return tuple(given.get(f.name) for f in CLEANED.fields)

    good = 2 / (math.sqrt(0.5) * math.sqrt(2000))  # the SE at which both SDs agree
    cleaned = spark.createDataFrame([
        row(1, "rs1", "G", "A", 0.2, n=100.0), row(1, "rs2", "G", "T", 0.3), row(1, "rs3", "A", "G", 0.1, se=-0.1, chrom="2"), row(1, "rs9", "A", "G", 0.1),
        row(2, "rs1", "A", "G", odds=math.e, se=good, n=7.0), row(2, "rs2", "C", "A", odds=2.0, se=good / 9), row(2, "rs3", "A", "G", odds=2.0, se=good, freq=None, chrom="2"),
    ], CLEANED)
    out = model_input.prepare_model_input(cleaned, target, ss.study_meta(files), files)
    found = {(r.study_id, r.SNP): (r.A1, r.A2, round(r.effect, 9), r.n_eff) for r in out.variants.collect()}
    assert found == {(1, "rs1"): ("A", "G", -0.2, 100.0), (1, "rs2"): ("C", "A", 0.3, 900.0), (2, "rs1"): ("A", "G", 1.0, 2000.0)}
    assert {r.study_id: (r.candidates, r.matched, r.flipped, r.reversed) for r in out.matches.collect()} == {1: (4, 3, 1, 1), 2: (1, 1, 0, 0)}
    assert [(r.study_id, r.checked, r.bad_rows, r.flagged) for r in out.sd_checks.collect()] == [(2, 2, 1, False)]


def test_target_genotypes(spark):
    variants = spark.createDataFrame([(f"rs{i}", "1", i, "A", "G") for i in range(7)], "SNP string, CHR string, BP long, A1 string, A2 string")
    panel = spark.createDataFrame([
        ("rs0", "1", 0, "A", "G", 0.3), ("rs1", "1", 1, "G", "A", 0.3), ("rs2", "1", 2, "C", "T", 0.3), ("rs3", "1", 3, "A", "C", 0.3),
        ("rs4", "1", 4, "A", "G", 0.3), ("rs4", "1", 4, "G", "A", 0.3), ("rs5", "1", 99, "A", "G", 0.3), ("rs6", "1", 6, "A", "G", None), ("rs6", "1", 6, "A", "G", 0.2),
    ], "SNP string, CHR string, BP_GRCh37 long, A1 string, A2 string, REF_FREQ double")
    dosages = spark.createDataFrame([(1, "rs0", 1.0), (2, "rs0", None), (3, "rs0", 0.0), (1, "rs1", None), (1, "gone", 2.0)], "sample_id long, SNP string, dosage double")
    out = {r.SNP: tuple(r)[1:] for r in model_input.check_genotypes(dosages, variants, panel).collect()}
    assert len(out) == 7
    assert out["rs0"][:3] == (3, 1, 0.25) and math.isclose(out["rs0"][4], 0.05)
    assert out["rs1"] == (1, 1, None, 0.7, None) and out["rs2"] == (0, 0, None, 0.7, None)
    assert all(out[f"rs{i}"] == (0, 0, None, None, None) for i in (3, 4, 5, 6))


def test_heritability_equals_refitting_without_each_block(spark):
    rng = random.Random(1)
    entries = [(b, f"s{b}_{i}", f"s{b}_{j}", 1.0 if i == j else rng.uniform(-0.9, 0.9)) for b in range(6) for i in range(8) for j in range(i, 8)]
    scores = {}
    for _, i, j, r in entries:
        for snp in {i, j}:
            scores[snp] = scores.get(snp, 0.0) + r * r
    rows = [(s, snp, rng.gauss(0, 1) * math.sqrt(1 + l * 0.8), 1.0, rng.choice((80.0, 120.0))) for s in (1, 2) for snp, l in scores.items() if rng.random() < 0.9]
    rows += [(1, "s0_0", 1.0, 1.0, None), (1, "unnamed", 1.0, 1.0, 100.0), (3, "s1_1", 1.0, 1.0, 100.0)]
    ld = spark.createDataFrame(entries + entries[:5], "block long, i string, j string, r double")
    out = {r.study_id: r for r in hr.heritability(spark.createDataFrame(rows, "study_id long, SNP string, b double, SE double, n_eff double"), ld).collect()}

    def fit(x, y, w):
        a = np.stack([np.ones(len(x)), x], 1) * np.sqrt(w)[:, None]
        return np.linalg.lstsq(a, y * np.sqrt(w), rcond=None)[0]

    for study in (1, 2):
        used = [(snp, b, n) for s, snp, b, _, n in rows if s == study and n and snp in scores]
        l = np.array([scores[snp] for snp, _, _ in used])
        x, y = np.array([n for *_, n in used]) * l / len(scores), np.array([b for _, b, _ in used]) ** 2
        block = np.array([int(snp[1]) for snp, _, _ in used])
        w = 1 / np.maximum(l, 1)
        w /= (1 + np.clip(fit(x, y, w)[1], 0, 1) * x) ** 2
        intercept, h2 = fit(x, y, w)
        left = np.array([fit(x[block != b], y[block != b], w[block != b]) for b in range(6)])
        errors = np.sqrt(5 / 6 * ((left - left.mean(0)) ** 2).sum(0))
        r = out[study]
        assert (r.variants, r.blocks) == (len(used), 6)
        assert np.allclose([r.h2, r.h2_se, r.intercept, r.intercept_se], [h2, errors[1], intercept, errors[0]], rtol=1e-8)
    assert tuple(out[3]) == (3, 1, 1, None, None, None, None)


def test_heritability_joins_fits_without_shuffling_rows(spark, monkeypatch):
    plans, cut = [], hr.cut_lineage

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(hr, "cut_lineage", seen)
    entries = spark.range(400).selectExpr("id div 20 AS block", "concat('s', id) AS i", "concat('s', id div 20 * 20) AS j", "0.5D AS r")
    effects = spark.range(800).selectExpr("id div 400 AS study_id", "concat('s', id % 400) AS SNP", "id % 7 / 3D AS b", "1D AS SE", "100D + id % 3 AS n_eff")
    assert [r.variants for r in hr.heritability(effects, entries).collect()] == [400, 400]
    assert not [p for p in plans if "SortMergeJoin [study_id" in p]
