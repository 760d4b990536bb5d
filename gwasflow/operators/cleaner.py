"""The ordered QC chain of the cleaner, with an audit of every step.

The cleaner applies its filters in a fixed order, and three of them
(duplicate ids, the N range, genomic control) are computed over the rows
that survived the earlier steps.  Instead of materialising a table per
step, every harmonised row is tagged with the first step that drops it
(``dropped_at``); each aggregate-driven step looks only at rows still alive
at that point.  The cleaned rows are the untagged ones, and the run log is
one grouped count over the same tagged table, so the statistics are read
once for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasflow.functions.alleles import UNAMBIGUOUS_CODES
from gwasflow.operators import qc
from gwasflow.operators.harmonise import HARMONISED_COLUMNS, code_alleles
from gwasflow.operators.statistics import with_imputed_se
from gwasflow.sources.tables import cut_lineage, store

# Steps of the cleaner after harmonisation, in the order they run, with the
# header column whose absence makes a study skip the step (None: never).
STEPS = (
    ("info", "has_INFO"),
    ("maf", "has_FREQ"),
    ("ref_maf", None),
    ("freq_diff", "has_FREQ"),
    ("p_value", None),
    ("duplicate_ids", None),
    ("sample_size", "has_N"),
    ("genomic_control", None),
    ("standard_error", None),
)

# Layout of cleaned rows.
_TYPES = {"study_id": T.LongType(), "BP": T.LongType()} | dict.fromkeys(("SNP", "CHR", "A1", "A2"), T.StringType())
CLEANED = T.StructType([T.StructField(c, _TYPES.get(c, T.DoubleType())) for c in HARMONISED_COLUMNS])

_FLAGS = ("has_INFO", "has_FREQ", "has_N", "has_SE", "has_BETA", "has_OR")


def _first_failure(checks: list[tuple[str, F.Column]]) -> F.Column:
    expr = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = (expr if expr is not None else F).when(failed, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def audit_rows(harmonised: DataFrame, meta: DataFrame) -> DataFrame:
    """Harmonised rows tagged with ``dropped_at``, the first failing step.

    P is replaced by the recomputed P for studies with detected genomic
    control and SE is imputed for studies without an SE column, so the
    untagged rows are exactly the cleaner's output."""
    rows = cut_lineage(
        harmonised.select(*HARMONISED_COLUMNS).join(
            meta.select("study_id", *_FLAGS), "study_id"
        )
    )
    freq_diff = F.abs(F.col("FREQ") - F.col("REF_FREQ"))
    row_checks = [
        ("info", ~F.col("has_INFO") | (F.col("INFO") >= qc.INFO_MIN)),
        ("maf", ~F.col("has_FREQ") | F.col("FREQ").between(qc.MAF_MIN, 1 - qc.MAF_MIN)),
        ("ref_maf", F.col("REF_FREQ").between(qc.MAF_MIN, 1 - qc.MAF_MIN)),
        ("freq_diff", ~F.col("has_FREQ") | (freq_diff < qc.MAF_DIFF_MAX)),
        ("p_value", (F.col("P") > 0) & (F.col("P") <= 1)),
    ]
    tagged = rows.withColumn("dropped_at", _first_failure(row_checks))
    alive = F.col("dropped_at").isNull()

    # Duplicate ids, counted among the rows that are still alive.
    w = Window.partitionBy("study_id", "SNP")
    copies = F.count(F.when(alive, F.lit(1))).over(w)
    tagged = tagged.withColumn(
        "dropped_at", F.when(alive & (copies != 1), F.lit("duplicate_ids")).otherwise(F.col("dropped_at"))
    )
    tagged = cut_lineage(tagged)

    # N range from the survivors of the steps above.  Verdicts have a row per
    # study: once stored, Spark knows that, and needn't shuffle all rows to join them.
    bounds = store(qc.n_bounds(tagged.where(alive), meta).select("study_id", "lower", "upper"), "n-bounds")
    tagged = tagged.join(bounds, "study_id", "left").withColumn("n_judged", F.col("lower").isNotNull())
    n_ok = F.col("lower").isNull() | ((F.col("N") > F.col("lower")) & (F.col("N") < F.col("upper")))
    tagged = tagged.withColumn(
        "dropped_at", F.when(alive & ~F.coalesce(n_ok, F.lit(False)), F.lit("sample_size")).otherwise(F.col("dropped_at"))
    ).drop("lower", "upper")
    tagged = cut_lineage(tagged)

    # Genomic control, judged on the survivors, undone for every row.
    detected = store(
        qc.detect_genomic_control(tagged.where(alive).drop(*_FLAGS, "n_judged"), meta)
        .where("detected")
        .select("study_id", F.lit(True).alias("gc_replaced")),
        "genomic-control",
    )
    tagged = qc.with_p_check(
        tagged.join(detected, "study_id", "left").withColumn("gc_replaced", F.coalesce("gc_replaced", F.lit(False))),
        "_p_check",
    )
    tagged = tagged.withColumn("P", F.when(F.col("gc_replaced"), F.col("_p_check")).otherwise(F.col("P"))).drop("_p_check")

    # SE imputed where the file has none; rows without a usable SE go.
    se_known = F.col("has_SE") | F.col("has_BETA") | F.col("has_OR")
    tagged = with_imputed_se(tagged, "_se_imputed")
    tagged = tagged.withColumn("SE", F.when(F.col("has_SE"), F.col("SE")).otherwise(F.col("_se_imputed"))).drop("_se_imputed")
    se_ok = ~se_known | (F.col("SE").isNotNull() & ~F.isnan("SE") & (F.col("SE") != 0))
    tagged = tagged.withColumn(
        "dropped_at",
        F.when(alive & ~F.coalesce(se_ok, F.lit(False)), F.lit("standard_error")).otherwise(F.col("dropped_at")),
    )
    return tagged.drop(*[f for f in _FLAGS])


def cleaned_rows(audited: DataFrame) -> DataFrame:
    """The rows the cleaner keeps, in the cleaned-statistics layout."""
    return audited.where(F.col("dropped_at").isNull()).select(*HARMONISED_COLUMNS)


def input_counts(stats: DataFrame) -> DataFrame:
    """Per study: ``rows_read``, and ``rows_coded`` with an unambiguous allele pair."""
    return code_alleles(stats).groupBy("study_id").agg(F.count("*").alias("rows_read"), F.count_if(F.col("IUPAC").isin(*UNAMBIGUOUS_CODES)).alias("rows_coded"))


def run_log(audited: DataFrame, report: DataFrame, meta: DataFrame, inputs: DataFrame) -> DataFrame:
    """Per study and step: rows remaining after the step, and whether the
    study skipped it.  The first steps are ``read``, ``allele_pairs`` (see
    ``input_counts``) and ``harmonise``.  A study whose N don't vary skips the
    N filter.

    One grouped count over the tagged rows gives every step's survivors,
    since a row dropped at step k is alive at every earlier step."""
    order = {name: i + 1 for i, (name, _) in enumerate(STEPS)}
    order_expr = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    dropped_order = F.coalesce(F.element_at(order_expr, F.col("dropped_at")), F.lit(len(STEPS) + 1))
    counts = audited.groupBy("study_id").agg(
        *[F.count_if(dropped_order > i).alias(f"after_{i}") for i in range(len(STEPS) + 1)],
        F.max(F.col("gc_replaced").cast("int")).alias("gc_replaced"),
        F.max("n_judged").alias("n_judged"),
    )
    steps = F.array(*[
        F.struct(F.lit(i).alias("step_order"), F.lit(name).alias("step"), F.col(rows).alias("rows"))
        for i, (name, rows) in enumerate([
            ("read", "rows_read"), ("allele_pairs", "rows_coded"), ("harmonise", "after_0"), *((name, f"after_{at}") for name, at in order.items()),
        ])
    ])
    flags = meta.select("study_id", *_FLAGS)
    skip = {name: flag for name, flag in STEPS}
    skipped = F.lit(False)
    for name, flag in skip.items():
        if flag is not None:
            skipped = F.when(F.col("step") == name, ~F.col(flag)).otherwise(skipped)
    se_skip = ~(F.col("has_SE") | F.col("has_BETA") | F.col("has_OR"))
    skipped = F.when(F.col("step") == "sample_size", ~F.coalesce("n_judged", F.lit(False))).otherwise(skipped)
    skipped = F.when(F.col("step") == "standard_error", se_skip).otherwise(skipped)
    base = report.select("study_id", "route", "build", "failure")
    return (
        base.join(counts, "study_id", "left")
        .join(flags, "study_id").join(inputs, "study_id", "left")
        .select("study_id", "route", "build", "failure", "gc_replaced", "n_judged", *_FLAGS, F.inline(steps))
        .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
        .withColumn("skipped", skipped)
        .withColumn(
            "note",
            F.when((F.col("step") == "genomic_control") & (F.col("gc_replaced") == 1), F.lit("P replaced by P from effect and SE"))
            .when((F.col("step") == "standard_error") & ~F.col("has_SE") & ~se_skip, F.lit("SE imputed from P and effect")),
        )
        .select("study_id", "route", "build", "failure", "step_order", "step", "rows", "skipped", "note")
    )
