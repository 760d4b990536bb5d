"""Parsing uploaded results files, line by line, into standard statistics rows.

Uploaded files arrive as one row per text line (``study_id, line_no,
line``).  Line 1 of a study is its header; every later line is split on the
study's delimiter and its fields are mapped to the standard columns by the
header's position of each standard name.  All of this is column expressions
over the lines joined to one header row per study, so a study holding most
of the lines is spread over every partition of the line table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasflow.functions.names import DOUBLE_COLUMNS, standard_header
from gwasflow.sources.sumstats import parse_decimal

# Columns of a parsed upload row, in order, with their types.  P stays text
# so that the typed reader applies the same P rules to every source.
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("SNP", T.StringType()),
        T.StructField("CHR", T.StringType()),
        T.StructField("ORIGBP", T.LongType()),
        T.StructField("MARKER", T.StringType()),
        T.StructField("A1", T.StringType()),
        T.StructField("A2", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in DOUBLE_COLUMNS]
    + [T.StructField("P", T.StringType())]
)

QUARANTINE_COLUMNS = ("study_id", "line_no", "line", "reason")

_TEXT_COLUMNS = ("SNP", "CHR", "MARKER", "A1", "A2", "P")


class ParsedUploads(NamedTuple):
    """Parsed statistics rows and the quarantined lines."""

    rows: DataFrame
    quarantine: DataFrame


def trimmed_line(line="line") -> Column:
    """The line without trailing carriage returns and blanks."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, r"[\r ]+$", "")


def split_fields(text: Column, delimiter: Column) -> Column:
    """Fields of ``text`` split on the literal ``delimiter``, empty fields kept."""
    return F.split(text, F.concat(F.lit(r"\Q"), delimiter, F.lit(r"\E")), -1)


def upload_headers(lines: DataFrame, studies: DataFrame) -> DataFrame:
    """One row per study whose header line is present: delimiter and the
    standard names of the header fields, in order."""
    head = lines.where(F.col("line_no") == 1).join(studies.select("study_id", "delimiter"), "study_id")
    return head.select(
        "study_id", "delimiter",
        standard_header(split_fields(trimmed_line(), F.col("delimiter"))).alias("std_header"),
    ).dropDuplicates(["study_id"])


def _field(name: str) -> Column:
    idx = F.array_position(F.col("std_header"), name)
    raw = F.when(idx > 0, F.element_at(F.col("fields"), idx.cast("int")))
    return F.when(~raw.isin("NA", ""), raw)


def _typed(name: str, dtype: T.DataType) -> Column:
    raw = _field(name)
    if name in _TEXT_COLUMNS:
        return raw.alias(name)
    if isinstance(dtype, T.LongType):
        whole = F.trim(raw)
        return F.when(whole.rlike(r"^[+-]?[0-9]+$"), whole.try_cast("long")).alias(name)
    return parse_decimal(raw).alias(name)


def parse_lines(lines: DataFrame, headers: DataFrame, key: str = "study_id") -> ParsedUploads:
    """Parse data lines of studies whose header is known.

    ``lines`` holds ``study_id, line_no, line``; ``headers`` comes from
    ``upload_headers``, with ``key`` saying which lines a header is for.  Blank lines and ``#`` comments are skipped; lines
    whose field count differs from the header's are quarantined; data lines
    of a study without a header row go to quarantine as ``no header``."""
    data = lines.where(F.col("line_no") != 1).withColumn("text", trimmed_line())
    data = data.where((F.col("text") != "") & ~F.col("text").startswith("#"))
    joined = data.join(headers, key, "left").withColumn(
        "fields", split_fields(F.col("text"), F.col("delimiter"))
    )
    fits = F.size("fields") == F.size("std_header")
    reason = (
        F.when(F.col("std_header").isNull(), F.lit("no header"))
        .when(~fits, F.lit("field count"))
    )
    tagged = joined.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    good = tagged.where(F.col("reason").isNull())
    rows = good.select(
        "study_id", "line_no",
        *[_typed(f.name, f.dataType) for f in PARSED_SCHEMA.fields if f.name not in ("study_id", "line_no")],
    )
    return ParsedUploads(rows, quarantine)


def parse_uploads(lines: DataFrame, study_files: DataFrame) -> ParsedUploads:
    """Parse the raw lines of every study whose source is ``upload``."""
    studies = study_files.where(F.col("source") == "upload").select("study_id", "delimiter")
    lines = lines.join(studies.select("study_id"), "study_id", "left_semi")
    return parse_lines(lines, upload_headers(lines, studies))
