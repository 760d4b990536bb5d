"""Allele coding, strand resolution, build choice and QC edge cases on
hand-made rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from builders import panel, stats, study_files
from gwasflow.operators import cleaner, harmonise as hz, qc, statistics as st
from gwasflow.plans import cleaning
from gwasflow.sources import sumstats as ss
from gwasflow.sources.tables import cut_lineage


def _codes(spark, pairs):
    df = stats(spark, [{"study_id": 1, "SNP": f"rs{i:02d}", "A1": a, "A2": b, "P": "0.5"} for i, (a, b) in enumerate(pairs)])
    return [r.IUPAC for r in hz.code_alleles(df).orderBy(F.col("SNP")).collect()]


def test_iupac_codes_are_unordered_and_case_blind(spark):
    pairs = [("a", "g"), ("G", "A"), ("C", "T"), ("t", "c"), ("G", "T"), ("A", "C"), ("A", "T"), ("C", "G"),
             ("A", "A"), ("AT", "G"), ("N", "A"), (None, "A")]
    got = _codes(spark, pairs)
    assert got[:8] == ["R", "R", "Y", "Y", "K", "M", "W", "S"]
    assert got[8:] == [None, None, None, None]


def test_drop_ambiguous_keeps_only_unambiguous_pairs(spark):
    df = stats(spark, [
        {"study_id": 1, "SNP": "a", "A1": "a", "A2": "g", "P": "0.1"},
        {"study_id": 1, "SNP": "b", "A1": "A", "A2": "T", "P": "0.1"},
        {"study_id": 1, "SNP": "c", "A1": "C", "A2": "G", "P": "0.1"},
        {"study_id": 1, "SNP": "d", "A1": "AT", "A2": "G", "P": "0.1"},
        {"study_id": 1, "SNP": "e", "A1": "A", "A2": "A", "P": "0.1"},
    ])
    kept = hz.drop_ambiguous(df).collect()
    assert [(r.SNP, r.A1, r.A2, r.IUPAC) for r in kept] == [("a", "A", "G", "R")]


def _harmonise_one(spark, a1, a2, freq=0.3):
    files = study_files(spark, [{"study_id": 1, "header": ["SNP", "A1", "A2", "FREQ", "P"]}])
    rows = stats(spark, [{"study_id": 1, "SNP": "rs1", "A1": a1, "A2": a2, "FREQ": freq, "P": "0.5"}])
    ref = panel(spark, [("1", "rs1", "A", "G", "R", 10, 11, 12, 0.3)])
    return hz.harmonise(ss.read_sumstats(rows), ss.study_meta(files), ref)


def test_strand_flip_is_complemented_and_swap_aligns_frequency(spark):
    flipped = _harmonise_one(spark, "T", "C").rows.first()
    assert (flipped.A1, flipped.A2, flipped.REF_FREQ) == ("A", "G", 0.3)
    swapped = _harmonise_one(spark, "G", "A").rows.first()
    assert (swapped.A1, swapped.A2) == ("G", "A")
    assert math.isclose(swapped.REF_FREQ, 0.7)


def test_discordant_alleles_are_dropped_and_reported(spark):
    result = _harmonise_one(spark, "A", "C")
    assert result.rows.count() == 0
    report = result.report.first()
    assert report.route == "rsid" and report.failure == "no match"


def test_complementing_study_alleles_leaves_output_unchanged(spark):
    for a1, a2 in [("A", "G"), ("G", "A")]:
        comp = {"A": "T", "C": "G", "G": "C", "T": "A"}
        direct = _harmonise_one(spark, a1, a2).rows.first()
        other = _harmonise_one(spark, comp[a1], comp[a2]).rows.first()
        assert (direct.A1, direct.A2, direct.REF_FREQ) == (other.A1, other.A2, other.REF_FREQ)


def _build_study(spark, matched_share_37, matched_share_38, n=10):
    """A study with n chr-22 rows, some matching GRCh37 and some GRCh38."""
    rows, ref = [], []
    for i in range(n):
        ref.append(("22", f"rs{i}", "A", "G", "R", 1000 + i, 2000 + i, 3000 + i, 0.4))
        if i < matched_share_37 * n:
            pos = 2000 + i
        elif i < (matched_share_37 + matched_share_38) * n:
            pos = 3000 + i
        else:
            pos = 9999 + i
        rows.append({"study_id": 5, "SNP": f"x{i}", "CHR": "22", "ORIGBP": pos, "A1": "A", "A2": "G", "P": "0.2"})
    files = study_files(spark, [{"study_id": 5, "header": ["SNP", "CHR", "ORIGBP", "A1", "A2", "P"]}])
    return stats(spark, rows), ss.study_meta(files), panel(spark, ref)


def test_build_rate_of_exactly_seventy_percent_does_not_qualify(spark):
    rows, meta, ref = _build_study(spark, 0.7, 0.0)
    coded = hz.drop_ambiguous(ss.read_sumstats(rows))
    rates = {r.build: r.rate for r in hz.build_match_rates(coded, meta, ref).collect()}
    assert math.isclose(rates["GRCh37"], 0.7)
    assert hz.detect_build(hz.build_match_rates(coded, meta, ref)).first().build is None


def test_latest_passing_build_wins(spark):
    # Every row matches on both GRCh37 and GRCh38 when the positions coincide.
    rows, meta, ref = _build_study(spark, 1.0, 0.0)
    ref = ref.withColumn("BP_GRCh38", F.col("BP_GRCh37"))
    coded = hz.drop_ambiguous(ss.read_sumstats(rows))
    assert hz.detect_build(hz.build_match_rates(coded, meta, ref)).first().build == "GRCh38"


def test_rsid_share_of_exactly_ninety_percent_is_not_enough(spark):
    rows = [{"study_id": 1, "SNP": ("rs%d" % i) if i < 9 else "1:5", "A1": "A", "A2": "G", "P": "0.1"} for i in range(10)]
    meta = ss.study_meta(study_files(spark, [{"study_id": 1, "header": ["SNP", "A1", "A2", "P"]}]))
    keys = hz.detect_keys(hz.drop_ambiguous(ss.read_sumstats(stats(spark, rows))), meta).first()
    assert (keys.rows, keys.rs_rows, keys.rsid_ok) == (10, 9, False)


def _qc_rows(spark, header, rows):
    files = study_files(spark, [{"study_id": 1, "header": header}])
    meta = ss.study_meta(files)
    base = {"study_id": 1, "CHR": "1", "A1": "A", "A2": "G", "P": "0.5", "FREQ": 0.3}
    typed = ss.read_sumstats(stats(spark, [{**base, **r} for r in rows]))
    harmonised = typed.withColumn("BP", F.col("ORIGBP")).withColumn("REF_FREQ", F.lit(0.3))
    return harmonised, meta


def test_info_filter_boundaries(spark):
    rows, meta = _qc_rows(spark, ["SNP", "A1", "A2", "INFO", "P"],
                          [{"SNP": "a", "INFO": 0.6}, {"SNP": "b", "INFO": 0.59}, {"SNP": "c", "INFO": None}])
    assert [r.SNP for r in qc.filter_info(rows, meta).collect()] == ["a"]


def test_p_parsing_and_filter(spark):
    rows, _ = _qc_rows(spark, ["SNP", "A1", "A2", "P"], [
        {"SNP": "a", "P": "1"}, {"SNP": "b", "P": "0"}, {"SNP": "c", "P": "abc"}, {"SNP": "d", "P": " 5E-8 "},
        {"SNP": "e", "P": "1e-400"}, {"SNP": "f", "P": "NaN"}, {"SNP": "g", "P": "."},
    ])
    parsed = {r.SNP: r.P for r in rows.collect()}
    assert parsed["d"] == 5e-8 and parsed["e"] == 0.0 and parsed["f"] is None and parsed["g"] is None
    assert sorted(r.SNP for r in qc.filter_p(rows).collect()) == ["a", "d"]


def test_every_copy_of_a_repeated_id_goes(spark):
    rows, _ = _qc_rows(spark, ["SNP", "A1", "A2", "P"], [{"SNP": "a"}, {"SNP": "a"}, {"SNP": "b"}])
    assert [r.SNP for r in qc.drop_duplicate_ids(rows).collect()] == ["b"]


def test_constant_n_skips_the_n_filter(spark):
    rows, meta = _qc_rows(spark, ["SNP", "A1", "A2", "N", "P"],
                          [{"SNP": "a", "N": 100.0}, {"SNP": "b", "N": 100.0}, {"SNP": "c", "N": None}])
    assert qc.filter_n(rows, meta).count() == 3


def test_n_filter_uses_exact_median_and_sample_sd(spark):
    ns = [100.0] * 20 + [101.0] * 20 + [10_000.0]
    rows, meta = _qc_rows(spark, ["SNP", "A1", "A2", "N", "P"], [{"SNP": f"s{i}", "N": n} for i, n in enumerate(ns)])
    bounds = qc.n_bounds(rows, meta).first()
    assert bounds.median == 101.0
    kept = qc.filter_n(rows, meta).count()
    sd = (sum((n - sum(ns) / len(ns)) ** 2 for n in ns) / (len(ns) - 1)) ** 0.5
    assert kept == sum(1 for n in ns if 101 - 3 * sd < n < 101 + 3 * sd)


def test_se_imputed_from_p_and_beta(spark):
    rows, meta = _qc_rows(spark, ["SNP", "A1", "A2", "BETA", "P"], [
        {"SNP": "a", "BETA": 0.1, "P": "0.05"}, {"SNP": "b", "BETA": 0.1, "P": "1"}, {"SNP": "c", "BETA": 0.0, "P": "0.5"},
    ])
    imputed = {r.SNP: r.SE for r in st.impute_se(rows.drop("BP", "REF_FREQ"), meta).collect()}
    assert math.isclose(imputed["a"], 0.1 / 1.959963984540054, rel_tol=1e-9)
    assert imputed["b"] is None
    assert [r.SNP for r in qc.filter_se(rows, meta).collect()] == ["a"]


def test_genomic_control_is_detected_and_undone(spark):
    # Reported P are twice the P implied by BETA/SE: a made-up deflation.
    z = [1.0, 2.0, 0.5, 3.0]
    ps = [math.erfc(v / math.sqrt(2)) for v in z]
    rows, meta = _qc_rows(spark, ["SNP", "A1", "A2", "BETA", "SE", "P"], [
        {"SNP": f"s{i}", "BETA": v * 0.01, "SE": 0.01, "P": repr(min(1.0, 2 * p))} for i, (v, p) in enumerate(zip(z, ps))
    ])
    det = qc.detect_genomic_control(rows, meta).first()
    assert det.detected and det.compared == 4
    undone = {r.SNP: r.P for r in qc.undo_genomic_control(rows, meta).collect()}
    for i, p in enumerate(ps):
        assert math.isclose(undone[f"s{i}"], p, rel_tol=1e-9)


def test_audit_counts_never_rise(spark):
    rows, meta = _qc_rows(spark, ["SNP", "A1", "A2", "INFO", "N", "BETA", "SE", "P"], [
        {"SNP": "a", "INFO": 0.9, "N": 10.0, "BETA": 0.1, "SE": 0.02},
        {"SNP": "b", "INFO": 0.1, "N": 11.0, "BETA": 0.1, "SE": 0.02},
        {"SNP": "c", "INFO": 0.9, "N": 12.0, "BETA": 0.1, "SE": 0.0},
        {"SNP": "c", "INFO": 0.9, "N": 12.0, "BETA": 0.1, "SE": 0.02},
        {"SNP": "d", "INFO": 0.9, "N": 13.0, "BETA": 0.1, "SE": 0.0},
    ])
    tagged = cleaner.audit_rows(rows.select(*hz.HARMONISED_COLUMNS), meta)
    report = meta.select("study_id", F.lit("rsid").alias("route"), F.lit(None).cast("string").alias("build"),
                         F.lit(None).cast("string").alias("failure"))
    study = meta.first().study_id
    pairs = [("A", "G"), ("c", "a"), ("A", "C"), ("G", "A"), ("T", "G"), ("A", "T"), ("A", "GG"), (None, "A")]
    stats = spark.createDataFrame([(study, *pair) for pair in pairs], "study_id long, A1 string, A2 string")
    log = cleaner.run_log(tagged, report, meta, cleaner.input_counts(stats)).orderBy("step_order").collect()
    counts = [r.rows for r in log]
    assert counts == sorted(counts, reverse=True)
    assert counts[:3] == [8, 5, 5] and counts[-1] == 1
    # Only N = 10 and 13 are left at that step, or a single N: then it is skipped.
    assert [r.skipped for r in log if r.step == "sample_size"] == [False]
    same = cleaner.audit_rows(rows.select(*hz.HARMONISED_COLUMNS).withColumn("N", F.lit(7.0)), meta)
    assert [r.skipped for r in cleaner.run_log(same, report, meta, cleaner.input_counts(stats)).where("step = 'sample_size'").collect()] == [True]
    assert [r.SNP for r in cleaner.cleaned_rows(tagged).collect()] == ["a"]


def test_rows_are_not_shuffled_for_verdicts_on_studies(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    rows, meta = cut_lineage(cleaning.harmonised(spark, data_dir).rows), cleaning.study_meta(spark, data_dir, "catalog")
    plans, cut = [], cleaner.cut_lineage

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(cleaner, "cut_lineage", seen)
    tagged = seen(cleaner.audit_rows(rows, meta))
    assert not [p for p in plans if "SortMergeJoin [study_id" in p]
    assert tagged.where("n_judged").count() > 0


def test_cleaning_one_study_equals_its_share_of_all(spark, data_root):
    import os
    from gwasflow.plans.cleaning import audited

    data_dir = os.path.join(data_root, "sf0.001")
    tagged, _, _ = audited(spark, data_dir)
    every = cleaner.cleaned_rows(tagged)
    study = every.select("study_id").first().study_id
    one_tagged, _, _ = audited(spark, data_dir, [study])
    one = cleaner.cleaned_rows(one_tagged)
    assert sorted(map(repr, one.collect())) == sorted(map(repr, every.where(F.col("study_id") == study).collect()))
