"""Small hand-made inputs in the layout of the input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

STATS_SCHEMA = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("SNP", T.StringType()),
        T.StructField("CHR", T.StringType()),
        T.StructField("ORIGBP", T.LongType()),
        T.StructField("MARKER", T.StringType()),
        T.StructField("A1", T.StringType()),
        T.StructField("A2", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in ("FREQ", "INFO", "N", "NCAS", "NCON", "BETA", "OR", "SE")]
    + [T.StructField("P", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)

FILES_SCHEMA = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("trait", T.StringType()),
    T.StructField("binary_trait", T.BooleanType()),
    T.StructField("declared_build", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("delimiter", T.StringType()),
    T.StructField("sample_n", T.LongType()),
    T.StructField("n_cases", T.LongType()),
    T.StructField("n_controls", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

PANEL_SCHEMA = T.StructType([
    T.StructField("CHR", T.StringType()),
    T.StructField("SNP", T.StringType()),
    T.StructField("A1", T.StringType()),
    T.StructField("A2", T.StringType()),
    T.StructField("IUPAC", T.StringType()),
    T.StructField("BP_GRCh36", T.LongType()),
    T.StructField("BP_GRCh37", T.LongType()),
    T.StructField("BP_GRCh38", T.LongType()),
    T.StructField("REF_FRQ", T.DoubleType()),
])

T0 = datetime(2023, 1, 1)


def stats(spark, rows):
    """Statistics rows from dicts; missing columns are null."""
    names = [f.name for f in STATS_SCHEMA.fields]
    data = [tuple(r.get(n, T0 if n == "loaded_at" else None) for n in names) for r in rows]
    return spark.createDataFrame(data, STATS_SCHEMA)


def study_files(spark, rows):
    """Study file rows from dicts (study_id, header and optional fields)."""
    names = [f.name for f in FILES_SCHEMA.fields]
    defaults = {"trait": "trait", "binary_trait": False, "delimiter": "\t", "source": "catalog", "submitted_at": T0}
    data = [tuple(r.get(n, defaults.get(n)) for n in names) for r in rows]
    return spark.createDataFrame(data, FILES_SCHEMA)


def panel(spark, rows):
    """Panel rows from tuples (CHR, SNP, A1, A2, IUPAC, bp36, bp37, bp38, freq)."""
    return spark.createDataFrame(rows, PANEL_SCHEMA)
