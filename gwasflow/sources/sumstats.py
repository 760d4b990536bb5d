"""Typed statistics rows, per-study metadata and the reference panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasflow.functions.names import DOUBLE_COLUMNS, STANDARD_COLUMNS, standard_header

# A decimal number as written in a results file, exponent allowed.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Fixed schema of typed statistics rows: never inferred from the data.
SUMSTATS_SCHEMA = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("SNP", T.StringType()),
        T.StructField("CHR", T.StringType()),
        T.StructField("ORIGBP", T.LongType()),
        T.StructField("MARKER", T.StringType()),
        T.StructField("A1", T.StringType()),
        T.StructField("A2", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in DOUBLE_COLUMNS]
    + [
        T.StructField("P", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def parse_decimal(text) -> Column:
    """Decimal text (blanks around it removed) to double; anything else null.

    Values below the smallest positive double read as 0."""
    text = F.col(text) if isinstance(text, str) else text
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL_PATTERN), t.cast("double"))


def nan_to_null(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def read_sumstats(raw: DataFrame) -> DataFrame:
    """Type raw statistics rows: P parsed from text, NaN turned into null.

    Every input row is kept and text columns are copied unchanged; the
    output schema is ``SUMSTATS_SCHEMA`` whatever columns the input holds
    (missing columns are null)."""
    cols = []
    for field in SUMSTATS_SCHEMA.fields:
        name = field.name
        if name not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
        elif name == "P":
            p = F.col("P")
            parsed = p if isinstance(raw.schema["P"].dataType, T.NumericType) else parse_decimal(p)
            cols.append(nan_to_null(parsed.cast("double")).alias("P"))
        elif name in DOUBLE_COLUMNS:
            cols.append(nan_to_null(F.col(name).cast("double")).alias(name))
        else:
            cols.append(F.col(name).cast(field.dataType).alias(name))
    return raw.select(*cols)


def study_meta(study_files: DataFrame) -> DataFrame:
    """One row per study: trait, design and which standard columns its file has.

    ``has_<COL>`` flags come from the header after alias mapping, so the
    same plan can treat studies with different files differently.  The
    table has one row per submitted file and is small enough to be
    broadcast; Spark's size-checked broadcast threshold decides."""
    std = standard_header("header")
    flags = {f"has_{c}": F.array_contains(F.col("std_header"), c) for c in STANDARD_COLUMNS}
    return (
        study_files.select(
            "study_id", "trait", "binary_trait", "source",
            F.col("n_cases").cast("double").alias("n_cases"),
            F.col("n_controls").cast("double").alias("n_controls"),
            std.alias("std_header"),
        )
        .withColumns(flags)
        .withColumn("has_position", F.col("has_CHR") & F.col("has_ORIGBP"))
    )


def with_meta(stats: DataFrame, meta: DataFrame) -> DataFrame:
    """Attach the study flags to every statistics row (inner join on study)."""
    return stats.join(meta.drop("std_header"), "study_id")


def read_reference(panel: DataFrame) -> DataFrame:
    """Panel rows of chromosomes 1-22 with single-base alleles only.

    ``REF_FRQ`` is renamed ``REF_FREQ``; repeated SNP ids are kept."""
    autosomes = [str(i) for i in range(1, 23)]
    return panel.where(
        F.col("CHR").isin(autosomes) & (F.length("A1") == 1) & (F.length("A2") == 1)
    ).select(
        "CHR", "SNP", "A1", "A2", "IUPAC", "BP_GRCh36", "BP_GRCh37", "BP_GRCh38",
        F.col("REF_FRQ").alias("REF_FREQ"),
    )


def split_locus(stats: DataFrame) -> DataFrame:
    """Chromosome and position from a ``chr:pos`` MARKER.

    CHR is the text before the first ':'; ORIGBP the rest read as a whole
    number (null when it is not one, or beyond 64 bits); no ':' gives both null."""
    m = F.col("MARKER")
    has_colon = F.instr(m, ":") > 0
    after = F.expr("substring(MARKER, instr(MARKER, ':') + 1)")
    pos = F.when(after.rlike(r"^[+-]?[0-9]+$"), after.try_cast("long"))
    return stats.where(m.isNotNull()).select(
        "study_id", "SNP", "MARKER",
        F.when(has_colon, F.substring_index(m, ":", 1)).alias("CHR"),
        F.when(has_colon, pos).alias("ORIGBP"),
    )
