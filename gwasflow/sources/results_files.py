"""Reading delimited results files by path, each by its own separator and header.

All files are read together as lines, in parallel, and each line's file is
looked up among the headers, which are the first lines.  So thousands of small
files take one job, and a large plain file is read in many parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.functions.names import standard_header
from gwasflow.sources.tables import cut_lineage
from gwasflow.sources.uploads import ParsedUploads, parse_lines, split_fields, trimmed_line

# The last number in a path.
STUDY_ID = r"(\d+)[^/\d]*(?:/[^/]*)?$"


def read_results_files(spark: SparkSession, paths: Sequence[str], study_id: str = STUDY_ID) -> ParsedUploads:
    """Standard statistics rows of the files at ``paths`` (files or folders).

    Files may be plain or gzip-compressed.  Their separator is the first of tab,
    comma and blank that the first line, the header, holds.  ``study_id`` is a
    pattern whose first group finds the study's number in a file's path.  Lines
    are treated as those of uploads, but without numbers."""
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(list(paths))
    lines = files.select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place")
    )
    lines = cut_lineage(lines)  # fixes the places, which tell first lines
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("line", "place").alias("header"), F.min("place").alias("place"))
    text = trimmed_line("header")
    separator = F.when(text.contains("\t"), "\t").when(text.contains(","), ",").when(text.contains(" "), " ").otherwise("\t")
    headers = first.select("file", separator.alias("delimiter"), standard_header(split_fields(text, separator)).alias("std_header"))
    data = lines.join(first.select("file", "place"), ["file", "place"], "left_anti").select(
        "file", F.regexp_extract("file", study_id, 1).try_cast("long").alias("study_id"), "line", F.lit(0).cast("long").alias("line_no")
    )
    parsed = parse_lines(data, headers, "file")
    return ParsedUploads(parsed.rows.drop("line_no"), parsed.quarantine.drop("line_no"))
