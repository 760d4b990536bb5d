"""Standard column names of summary statistics and their accepted aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header aliases that results files use for the standard columns.
COLUMN_ALIASES = {
    "SNPID": "SNP",
    "EA": "A1",
    "NEA": "A2",
    "REF": "A2",
    "EAF": "FREQ",
    "chr:pos": "MARKER",
}

# Numeric statistics columns, in the order of a standard results file.
NUMERIC_COLUMNS = ("ORIGBP", "FREQ", "INFO", "N", "NCAS", "NCON", "BETA", "OR", "SE", "P")

# Double-typed statistics columns (P is parsed from text separately).
DOUBLE_COLUMNS = ("FREQ", "INFO", "N", "NCAS", "NCON", "BETA", "OR", "SE")

# The standard statistics row, as read and as written.
STANDARD_COLUMNS = (
    "SNP", "CHR", "ORIGBP", "MARKER", "A1", "A2",
    "FREQ", "INFO", "N", "NCAS", "NCON", "BETA", "OR", "SE", "P",
)


def standard_name(raw) -> Column:
    """Standard name of one header entry; exact match, unknown names kept."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    expr = None
    for alias, std in COLUMN_ALIASES.items():
        expr = (expr if expr is not None else F).when(raw == alias, F.lit(std))
    return expr.otherwise(raw)


def standard_header(header) -> Column:
    """Array of standard names for an array of raw header names."""
    header = F.col(header) if isinstance(header, str) else header
    return F.transform(header, standard_name)
