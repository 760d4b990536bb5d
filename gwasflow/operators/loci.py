"""Independent loci: variants grouped around the strongest ones they are linked to.

Going down a study's variants by P value, a variant that no earlier lead is
linked to becomes a lead itself.  Read as it stands, this is one long loop.  But
a variant's fate is settled as soon as no undecided neighbour of higher rank is
left, and that holds for many variants at once.  So each round settles all of
them over all studies in a few joins, and what is left shrinks quickly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwasflow.sources.tables import cut_lineage

LINKED_R2 = 0.1
SIGNIFICANT_P = 5e-8
LOCUS_GAP = 500_000  # bases between neighbours of one locus, at most


def _rank(p: Column, snp: Column) -> Column:
    """Sorts variants by P, nulls last, then by name."""
    return F.struct(p.isNull().alias("none"), F.coalesce(p, F.lit(0.0)).alias("p"), snp.alias("snp"))


def linked_pairs(entries: DataFrame, r2: float = LINKED_R2) -> DataFrame:
    """``a, b``: every two different variants that an LD entry of at least ``r2`` names, once."""
    near = entries.where((F.col("i") != F.col("j")) & (F.col("r") * F.col("r") >= r2))
    return near.select(F.least("i", "j").alias("a"), F.greatest("i", "j").alias("b")).distinct()


def clump(variants: DataFrame, entries: DataFrame, r2: float = LINKED_R2) -> DataFrame:
    """Group each study's variants into loci.

    ``variants`` hold ``study_id``, ``SNP`` and ``P``, each SNP once per study.
    Returns them with ``lead``, the strongest lead that the variant is linked to
    or the variant itself, and ``significant``, whether the lead's P is below
    5e-8.  No two leads of a study are linked."""
    variants = variants.select("study_id", "SNP", "P")
    ranked = variants.select("study_id", "SNP", _rank(F.col("P"), F.col("SNP")).alias("rank"))
    one, two = (ranked.select("study_id", F.col("SNP").alias(c), F.col("rank").alias(f"rank_{c}")) for c in "ab")
    both = linked_pairs(entries, r2).join(one, "a").join(two, ["study_id", "b"])
    first = F.col("rank_a") < F.col("rank_b")
    links = cut_lineage(both.select("study_id", F.when(first, F.col("rank_a")).otherwise(F.col("rank_b")).alias("upper"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("lower")))

    open_links, members = links.select("study_id", F.col("upper.snp").alias("upper"), "lower"), []
    while not open_links.isEmpty():
        blocked = open_links.select("study_id", F.col("lower").alias("upper")).distinct()
        members.append(cut_lineage(open_links.join(blocked, ["study_id", "upper"], "left_anti").select("study_id", "lower").distinct()))
        for end in ("upper", "lower"):
            open_links = open_links.join(members[-1].withColumnRenamed("lower", end), ["study_id", end], "left_anti")
        open_links = cut_lineage(open_links)

    if not members:
        led = variants.withColumn("lead", F.col("SNP"))
        return led.withColumn("significant", F.coalesce(F.col("P") < SIGNIFICANT_P, F.lit(False)))
    settled = members[0]
    for more in members[1:]:
        settled = settled.unionByName(more)
    to_leads = links.withColumn("SNP", F.col("upper.snp")).join(settled.withColumnRenamed("lower", "SNP"), ["study_id", "SNP"], "left_anti")
    leads = to_leads.groupBy("study_id", F.col("lower").alias("SNP")).agg(F.min("upper").alias("best"))
    led = variants.join(leads, ["study_id", "SNP"], "left")
    p = F.when(F.col("best").isNull(), F.col("P")).when(~F.col("best.none"), F.col("best.p"))
    return led.select("study_id", "SNP", "P", F.coalesce("best.snp", "SNP").alias("lead"), F.coalesce(p < SIGNIFICANT_P, F.lit(False)).alias("significant"))


def panel_positions(variants: DataFrame, reference: DataFrame, builds: DataFrame) -> DataFrame:
    """Set ``BP`` to the GRCh37 position of the panel row that each variant was matched to.

    ``builds`` has ``study_id`` and ``build``, the build that the study's own
    positions are in; variants of studies without one are on GRCh37 already."""
    places = reference.select("SNP", "CHR", F.col("BP_GRCh37").alias("_at"), F.inline(F.array(*(
        F.struct(F.lit(build).alias("build"), F.col(f"BP_{build}").alias("BP")) for build in ("GRCh36", "GRCh37", "GRCh38")
    )))).groupBy("SNP", "CHR", "build", "BP").agg(F.min("_at").alias("_at"))
    own = variants.join(builds.select("study_id", F.coalesce("build", F.lit("GRCh37")).alias("build")), "study_id")
    return own.join(places, ["SNP", "CHR", "build", "BP"]).drop("BP", "build").withColumnRenamed("_at", "BP")


def shared_loci(variants: DataFrame, gap: int = LOCUS_GAP) -> DataFrame:
    """Regions with genome-wide significant variants, and the studies and traits that share them.

    ``variants`` hold ``study_id, trait, SNP, CHR, BP, P`` of all studies on one
    build.  Neighbours at most ``gap`` bases apart belong to one locus.  Its lead
    is the variant with the smallest P, ties by name, then study.

    Loci are cut on the distinct positions of a chromosome, of which there are
    never more than the panel has, however many studies there are."""
    strong = variants.where(F.col("P") < SIGNIFICANT_P)
    along = Window.partitionBy("CHR").orderBy("BP")
    starts = F.when(F.coalesce(F.col("BP") - F.lag("BP").over(along) > gap, F.lit(True)), F.col("BP"))
    places = strong.select("CHR", "BP").distinct().withColumn("_start", starts)
    places = places.withColumn("first_bp", F.max("_start").over(along)).drop("_start")
    best = F.min(F.struct("P", "SNP", "study_id"))
    return strong.join(places, ["CHR", "BP"]).groupBy("CHR", "first_bp").agg(
        F.max("BP").alias("last_bp"), F.count_distinct("SNP").alias("variants"), F.count_distinct("study_id").alias("studies"),
        F.array_sort(F.collect_set("trait")).alias("traits"), best.alias("_lead"),
    ).select("CHR", "first_bp", "last_bp", "variants", "studies", "traits", F.col("_lead.SNP").alias("lead"), F.col("_lead.study_id").alias("lead_study"))
