"""Allele coding, key and build detection, panel matching and strand fixes.

All studies of a statistics table are harmonised in one plan.  Per-study
decisions (has the file positions, are the ids rsIDs, which genome build do
the positions use) are small aggregates with one row per study; they are
joined back to the rows instead of being collected to the driver, so the
route each study takes is data in the plan, not a Python loop.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasflow.functions.alleles import (
    UNAMBIGUOUS_CODES,
    complement_base,
    iupac_code,
    is_strand_flip,
    upper_allele,
)
from gwasflow.sources.sumstats import read_reference
from gwasflow.sources.tables import cut_lineage

# Genome builds of the panel, oldest first; the latest qualifying one wins.
BUILDS = ("GRCh36", "GRCh37", "GRCh38")

# A build is taken when more than this share of chromosome-22 rows match.
BUILD_MATCH_RATE = 0.7

# Identifiers count as rsIDs when more than this share contain 'rs'.
RSID_SHARE = 0.9

# Chromosome used to detect the build.
BUILD_CHROMOSOME = "22"

STATS_VALUE_COLUMNS = ("FREQ", "INFO", "N", "NCAS", "NCON", "BETA", "OR", "SE", "P")

HARMONISED_COLUMNS = (
    "study_id", "SNP", "CHR", "BP", "A1", "A2",
    "FREQ", "INFO", "N", "NCAS", "NCON", "BETA", "OR", "SE", "P", "REF_FREQ",
)


def uppercase_alleles(stats: DataFrame) -> DataFrame:
    """A1 and A2 upper-cased (ASCII letters only, no trimming)."""
    return stats.withColumns({"A1": upper_allele("A1"), "A2": upper_allele("A2")})


def code_alleles(stats: DataFrame) -> DataFrame:
    """Upper-case the alleles and add the IUPAC code of the pair."""
    up = uppercase_alleles(stats)
    return up.withColumn("IUPAC", iupac_code("A1", "A2"))


def drop_ambiguous(stats: DataFrame) -> DataFrame:
    """Keep rows whose upper-cased pair is coded R, Y, K or M.

    Drops strand-ambiguous A/T and C/G pairs, indels, equal alleles and
    nulls; this is a pure filter that Spark fuses into the scan stage."""
    return code_alleles(stats).where(F.col("IUPAC").isin(*UNAMBIGUOUS_CODES))


def detect_keys(coded: DataFrame, meta: DataFrame) -> DataFrame:
    """Per study of ``meta``: position columns present, rsID share of ids.

    ``coded`` holds drop_ambiguous rows.  A study without rows gets
    ``rows = 0`` and ``rsid_ok = false``."""
    counts = coded.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("SNP").contains("rs")).alias("rs_rows"),
    )
    return (
        meta.select("study_id", "has_position")
        .join(counts, "study_id", "left")
        .select(
            "study_id", "has_position",
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("rs_rows", F.lit(0)).alias("rs_rows"),
        )
        .withColumn("rsid_ok", F.col("rs_rows") > F.lit(RSID_SHARE) * F.col("rows"))
    )


def panel_positions(panel: DataFrame) -> DataFrame:
    """Panel rows unpivoted to one row per build with a known position."""
    long = panel.select(
        "CHR", "SNP", "A1", "A2", "IUPAC", "BP_GRCh37", "REF_FREQ",
        F.explode(
            F.array(*[
                F.struct(F.lit(b).alias("build"), F.col(f"BP_{b}").alias("pos"))
                for b in BUILDS
            ])
        ).alias("bp"),
    )
    return long.select("*", "bp.build", "bp.pos").drop("bp").where(F.col("pos").isNotNull())


def build_match_rates(coded: DataFrame, meta: DataFrame, panel: DataFrame) -> DataFrame:
    """Per study with positions and build: chromosome-22 rows and matches.

    A match is a pair (study row, panel row) on chromosome 22 with the
    study's ORIGBP equal to the panel's position on that build and equal
    pair codes; every pair counts.  Both sides are pre-aggregated to
    (position, code) counts before the join, so the join input is at most
    the number of distinct chromosome-22 loci, not the raw rows."""
    studies = meta.where("has_position").select("study_id")
    chr22 = coded.where(F.col("CHR") == BUILD_CHROMOSOME).join(studies, "study_id", "left_semi")
    rows22 = chr22.groupBy("study_id").agg(F.count(F.lit(1)).alias("chr22_rows"))
    study_keys = chr22.groupBy("study_id", "ORIGBP", "IUPAC").agg(F.count(F.lit(1)).alias("n_study"))
    panel22 = panel.where(F.col("CHR") == BUILD_CHROMOSOME).withColumnRenamed("REF_FRQ", "REF_FREQ")
    panel_keys = (
        panel_positions(panel22)
        .groupBy("build", F.col("pos").alias("ORIGBP"), "IUPAC")
        .agg(F.count(F.lit(1)).alias("n_panel"))
    )
    matched = (
        study_keys.join(panel_keys, ["ORIGBP", "IUPAC"])
        .groupBy("study_id", "build")
        .agg(F.sum(F.col("n_study") * F.col("n_panel")).alias("matched"))
    )
    grid = studies.select("study_id", F.explode(F.array(*[F.lit(b) for b in BUILDS])).alias("build"))
    return (
        grid.join(rows22, "study_id", "left")
        .join(matched, ["study_id", "build"], "left")
        .select(
            "study_id", "build",
            F.coalesce("chr22_rows", F.lit(0)).alias("chr22_rows"),
            F.coalesce("matched", F.lit(0)).alias("matched"),
        )
        .withColumn(
            "rate",
            F.when(F.col("chr22_rows") > 0, F.col("matched") / F.col("chr22_rows")),
        )
    )


def detect_build(rates: DataFrame) -> DataFrame:
    """Latest build whose rate is above the threshold (not the best one)."""
    latest = F.max(F.when(F.col("rate") > F.lit(BUILD_MATCH_RATE), F.col("build")))
    # Build names sort by release, so the greatest qualifying name is the latest.
    return rates.groupBy("study_id").agg(latest.alias("build"))


def plan_routes(coded: DataFrame, meta: DataFrame, panel: DataFrame) -> DataFrame:
    """Per study: key flags, build rates, chosen build and matching route."""
    keys = detect_keys(coded, meta)
    rates = build_match_rates(coded, meta, panel)
    wide = rates.groupBy("study_id").agg(
        *[F.max(F.when(F.col("build") == b, F.col("rate"))).alias(f"rate_{b}") for b in BUILDS]
    )
    builds = detect_build(rates)
    return (
        keys.join(wide, "study_id", "left")
        .join(builds, "study_id", "left")
        .withColumn(
            "route",
            F.when(F.col("build").isNotNull(), F.lit("position"))
            .when(F.col("rsid_ok"), F.lit("rsid"))
            .otherwise(F.lit("none")),
        )
    )


_STUDY_SIDE = ("study_id", "SNP", "CHR", "ORIGBP", "A1", "A2", "IUPAC") + STATS_VALUE_COLUMNS


def _panel_side(reference: DataFrame) -> DataFrame:
    return reference.select(
        F.col("CHR").alias("REF_CHR"), F.col("SNP").alias("REF_SNP"),
        F.col("A1").alias("REF_A1"), F.col("A2").alias("REF_A2"),
        F.col("IUPAC").alias("REF_IUPAC"), F.col("BP_GRCh37").alias("REF_BP37"),
        "REF_FREQ", *[c for c in ("build", "pos") if c in reference.columns],
    )


MATCH_COLUMNS = (
    "study_id", "SNP", "CHR", "BP", "A1", "A2", "IUPAC",
    "REF_A1", "REF_A2", "REF_IUPAC", "REF_FREQ",
) + STATS_VALUE_COLUMNS


def match_by_position(coded: DataFrame, routes: DataFrame, reference: DataFrame) -> DataFrame:
    """Rows of studies with a build joined to the panel on (CHR, position).

    ``reference`` is the read_reference panel.  The panel is unpivoted to
    (CHR, build, position) so that studies on different builds share one
    equi-join; alleles are not compared here.  SNP and CHR come from the
    panel and BP is the study's own position."""
    chosen = routes.where(F.col("route") == "position").select("study_id", "build")
    rows = coded.select(*_STUDY_SIDE).join(chosen, "study_id")
    ref = _panel_side(panel_positions(reference))
    joined = rows.join(
        ref,
        (rows["CHR"] == ref["REF_CHR"]) & (rows["build"] == ref["build"]) & (rows["ORIGBP"] == ref["pos"]),
    )
    return joined.select(
        "study_id", F.col("REF_SNP").alias("SNP"), F.col("REF_CHR").alias("CHR"),
        F.col("ORIGBP").alias("BP"), "A1", "A2", "IUPAC",
        "REF_A1", "REF_A2", "REF_IUPAC", "REF_FREQ", *STATS_VALUE_COLUMNS,
    )


def match_by_rsid(coded: DataFrame, routes: DataFrame, reference: DataFrame) -> DataFrame:
    """Rows of studies routed by rsID joined to the panel on exact SNP text.

    CHR comes from the panel and BP is the panel's GRCh37 position."""
    chosen = routes.where(F.col("route") == "rsid").select("study_id")
    rows = coded.select(*_STUDY_SIDE).join(chosen, "study_id")
    ref = _panel_side(reference)
    joined = rows.join(ref, rows["SNP"] == ref["REF_SNP"])
    return joined.select(
        "study_id", F.col("REF_SNP").alias("SNP"), F.col("REF_CHR").alias("CHR"),
        F.col("REF_BP37").alias("BP"), "A1", "A2", "IUPAC",
        "REF_A1", "REF_A2", "REF_IUPAC", "REF_FREQ", *STATS_VALUE_COLUMNS,
    )


def resolve_strand(joined: DataFrame) -> DataFrame:
    """Keep matches whose codes agree; complement reverse-strand alleles.

    Equal codes are kept as they are; R/Y and K/M pairs are kept with both
    alleles complemented (``flipped``); everything else is dropped."""
    same = F.col("IUPAC") == F.col("REF_IUPAC")
    flip = is_strand_flip("IUPAC", "REF_IUPAC")
    return (
        joined.where(same | flip)
        .withColumn("flipped", ~same)
        .withColumns({
            "A1": F.when(F.col("flipped"), complement_base("A1")).otherwise(F.col("A1")),
            "A2": F.when(F.col("flipped"), complement_base("A2")).otherwise(F.col("A2")),
        })
    )


def align_ref_freq(resolved: DataFrame) -> DataFrame:
    """Panel frequency expressed for the study's effect allele A1."""
    return resolved.withColumn(
        "REF_FREQ",
        F.when(F.col("A1") != F.col("REF_A1"), F.lit(1.0) - F.col("REF_FREQ")).otherwise(
            F.col("REF_FREQ")
        ),
    )


class Harmonised(NamedTuple):
    """Harmonised rows, the per-study route report and the routes."""

    rows: DataFrame
    report: DataFrame
    routes: DataFrame


def _position_key(chrom, build, pos):
    # concat is null when any part is null, so null keys never match.
    return F.concat(F.lit("P|"), chrom, F.lit("|"), build, F.lit("|"), pos.cast("string"))


def _rsid_key(snp):
    return F.concat(F.lit("S|"), snp)


def matched_rows(coded: DataFrame, routes: DataFrame, panel: DataFrame) -> DataFrame:
    """Panel matches of both routes (before strand resolution), in one join.

    Each study row gets the key of its study's route -- (CHR, build,
    position) or the rsID -- and the panel is expanded to one row per key
    it can be matched by (a position per build, and its rsID).  One
    equi-join on that key replaces a join per route, so the statistics
    are scanned and shuffled once.  Results equal ``match_by_position``
    united with ``match_by_rsid``."""
    reference = read_reference(panel)
    chosen = routes.where(F.col("route").isin("position", "rsid")).select("study_id", "route", "build")
    rows = coded.select(*_STUDY_SIDE).join(chosen, "study_id")
    key = F.when(
        F.col("route") == "position", _position_key(F.col("CHR"), F.col("build"), F.col("ORIGBP"))
    ).otherwise(_rsid_key(F.col("SNP")))
    rows = rows.withColumn("match_key", key)
    positions = F.array(*[
        _position_key(F.col("CHR"), F.lit(b), F.col(f"BP_{b}")) for b in BUILDS
    ] + [_rsid_key(F.col("SNP"))])
    ref = reference.select(
        F.col("CHR").alias("REF_CHR"), F.col("SNP").alias("REF_SNP"),
        F.col("A1").alias("REF_A1"), F.col("A2").alias("REF_A2"),
        F.col("IUPAC").alias("REF_IUPAC"), F.col("BP_GRCh37").alias("REF_BP37"),
        "REF_FREQ", F.explode(F.array_compact(positions)).alias("match_key"),
    )
    joined = rows.join(ref, "match_key")
    bp = F.when(F.col("route") == "position", F.col("ORIGBP")).otherwise(F.col("REF_BP37"))
    return joined.select(
        "study_id", F.col("REF_SNP").alias("SNP"), F.col("REF_CHR").alias("CHR"), bp.alias("BP"),
        "A1", "A2", "IUPAC", "REF_A1", "REF_A2", "REF_IUPAC", "REF_FREQ", *STATS_VALUE_COLUMNS,
    )


def harmonise(stats: DataFrame, meta: DataFrame, panel: DataFrame) -> Harmonised:
    """Harmonise typed statistics rows of the studies in ``meta``.

    Returns the harmonised rows (panel SNP and CHR, route-defined BP,
    strand-fixed alleles, aligned REF_FREQ and the study's statistics) and
    a report with one row per study: key flags, build rates, build, route,
    matched rows and the failure reason of studies with nothing matched."""
    coded = drop_ambiguous(stats.join(meta.select("study_id"), "study_id", "left_semi"))
    # One row per study, read three times below: materialise it once.
    routes = cut_lineage(plan_routes(coded, meta, panel))
    resolved = resolve_strand(matched_rows(coded, routes, panel))
    rows = align_ref_freq(resolved).select(*HARMONISED_COLUMNS)
    return Harmonised(rows, route_report(routes, rows), routes)


def route_report(routes: DataFrame, rows: DataFrame) -> DataFrame:
    """Per study: key flags, build rates, build, route, matched rows and the
    failure reason of studies whose harmonised ``rows`` are empty."""
    counts = rows.groupBy("study_id").agg(F.count(F.lit(1)).alias("matched_rows"))
    return (
        routes.join(counts, "study_id", "left")
        .withColumn("matched_rows", F.coalesce("matched_rows", F.lit(0)))
        .withColumn(
            "failure",
            F.when(F.col("matched_rows") > 0, F.lit(None).cast("string"))
            .when(~F.col("has_position") & ~F.col("rsid_ok"), F.lit("no keys"))
            .when(F.col("build").isNull() & ~F.col("rsid_ok"), F.lit("no build"))
            .otherwise(F.lit("no match")),
        )
        .select(
            "study_id", "has_position", "rsid_ok",
            *[f"rate_{b}" for b in BUILDS], "build", "route", "matched_rows", "failure",
        )
    )


def strand_log(joined: DataFrame) -> DataFrame:
    """Per study: panel matches kept as is, complemented, dropped, swapped."""
    same = F.col("IUPAC") == F.col("REF_IUPAC")
    flip = is_strand_flip("IUPAC", "REF_IUPAC")
    resolved_a1 = F.when(flip & ~same, complement_base("A1")).otherwise(F.col("A1"))
    kept = same | flip
    return (
        joined.groupBy("study_id")
        .agg(
            F.count(F.lit(1)).alias("joined"),
            F.count_if(same).alias("same_code"),
            F.count_if(flip & ~same).alias("complemented"),
            F.count_if(kept & (resolved_a1 != F.col("REF_A1"))).alias("swapped"),
        )
        .withColumn("dropped", F.col("joined") - F.col("same_code") - F.col("complemented"))
        .select("study_id", "joined", "same_code", "complemented", "dropped", "swapped")
    )
