"""Loci against the one-by-one rule, and a meta-analysis worked by hand."""

import math
import random
from gwasflow.operators.loci import clump, panel_positions, shared_loci
from gwasflow.operators.scoring import threshold_scores


def one_by_one(variants, links):
    leads, out = [], {}
    for p, snp in sorted(variants, key=lambda v: (v[0] is None, v[0] or 0.0, v[1])):
        own = [lead for lead in leads if frozenset((lead[1], snp)) in links]
        if not own:
            leads.append((p, snp))
        lead = own[0] if own else (p, snp)
        out[snp] = (p, lead[1], lead[0] is not None and lead[0] < 5e-8)
    return out


def test_loci_equal_the_sequential_rule(spark):
    rng = random.Random(5)
    names = [f"rs{i}" for i in range(60)]
    entries = [(0, a, b, rng.choice((1.0, 0.9, -0.5, 0.32, 0.31, 0.01))) for a in names for b in names if rng.random() < 0.06]
    entries += [(1, b, a, r) for _, a, b, r in entries[:20]]  # named twice
    links = {frozenset((a, b)) for _, a, b, r in entries if a != b and r * r >= 0.1}
    studies = {s: [(rng.choice((None, 0.0, 1e-9, 5e-8, 0.01, rng.random())), n) for n in names if rng.random() < 0.8] for s in range(4)}
    studies[9] = [(0.5, "alone")]
    table = spark.createDataFrame([(s, snp, p) for s, vs in studies.items() for p, snp in vs], "study_id long, SNP string, P double")
    ld = spark.createDataFrame(entries, "block long, i string, j string, r double")
    found = {s: {} for s in studies}
    for r in clump(table, ld).collect():
        assert r.SNP not in found[r.study_id]
        found[r.study_id][r.SNP] = (r.P, r.lead, r.significant)
    assert found == {s: one_by_one(vs, links) for s, vs in studies.items()}
    assert {r.lead for r in clump(table, ld.limit(0)).collect()} == {snp for vs in studies.values() for _, snp in vs}


def test_shared_loci(spark):
    rows = [
        (1, "height", "rs1", "1", 1_000_000, 1e-9), (2, "Weight", "rs2", "1", 1_500_000, 1e-9), (1, "height", "rs3", "1", 2_000_000, 4e-8), (3, "height", "rs3", "1", 2_000_000, 2e-8),
        (1, "height", "rs4", "1", 2_500_001, 0.0), (4, None, "rs5", "2", 1_000_000, 1e-10), (1, "height", "rs6", "2", 1_200_000, 5e-8), (1, "height", "rs7", "2", 1_200_000, None),
    ]
    table = spark.createDataFrame(rows, "study_id long, trait string, SNP string, CHR string, BP long, P double")
    assert sorted(map(tuple, shared_loci(table).collect())) == [
        ("1", 1_000_000, 2_000_000, 3, 3, ["Weight", "height"], "rs1", 1), ("1", 2_500_001, 2_500_001, 1, 1, ["height"], "rs4", 1), ("2", 1_000_000, 1_000_000, 1, 1, [], "rs5", 4),
    ]
    assert shared_loci(table.limit(0)).count() == 0


def test_variants_are_placed_where_the_panel_has_them(spark):
    panel = spark.createDataFrame([("rs1", "1", 90, 100, 110), ("rs2", "1", 190, 200, 210)], "SNP string, CHR string, BP_GRCh36 long, BP_GRCh37 long, BP_GRCh38 long")
    rows = spark.createDataFrame([(1, "rs1", "1", 110), (2, "rs1", "1", 90), (3, "rs2", "1", 200)], "study_id long, SNP string, CHR string, BP long")
    builds = spark.createDataFrame([(1, "GRCh38"), (2, "GRCh36"), (3, None)], "study_id long, build string")
    assert {r.study_id: r.BP for r in panel_positions(rows, panel, builds).collect()} == {1: 100, 2: 100, 3: 200}


def test_scores_at_thresholds(spark):
    leads = spark.createDataFrame([(1, "rs1", 0.0, 2.0), (1, "rs2", 0.01, -1.0), (1, "rs3", None, 5.0), (2, "rs2", 0.7, 1.0)], "study_id long, SNP string, P double, effect double")
    dosages = spark.createDataFrame([(7, "rs1", 1.0), (7, "rs2", 2.0), (7, "rs3", 1.0), (8, "rs1", None), (8, "rs2", 1.0), (8, "rs2", 0.5)], "sample_id long, SNP string, dosage double")
    out = {(r.study_id, r.threshold, r.sample_id): (r.score, r.variants_used) for r in threshold_scores(leads, dosages, (1e-6, 0.01, 1.0)).collect()}
    assert out == {
        (1, 1e-6, 7): (2.0, 1), (1, 0.01, 7): (0.0, 2), (1, 1.0, 7): (0.0, 2), (1, 0.01, 8): (-1.5, 2), (1, 1.0, 8): (-1.5, 2), (2, 1.0, 7): (2.0, 1), (2, 1.0, 8): (1.5, 2),
    }
