"""Upload parsing rules, writer round trips and replacement semantics."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from builders import study_files
from gwasflow.sources import sumstats as ss
from gwasflow.sources.uploads import parse_uploads

LINE_SCHEMA = "study_id long, line_no long, line string"


def _uploads(spark):
    files = study_files(spark, [
        {"study_id": 1, "header": ["SNPID", "EA", "NEA", "EAF", "P"], "delimiter": "\t", "source": "upload"},
        {"study_id": 2, "header": ["SNP", "A1", "A2", "N", "P"], "delimiter": ",", "source": "upload"},
        {"study_id": 3, "header": ["SNP", "A1", "A2", "P"], "delimiter": " ", "source": "catalog"},
    ])
    lines = spark.createDataFrame([
        (1, 1, "SNPID\tEA\tNEA\tEAF\tP\r"),
        (1, 2, "rs1\ta\tg\t0.25\t0.01\r"),
        (1, 3, "rs2\tC\tT\tNA\t5e-8  "),
        (1, 4, ""),
        (1, 5, "# a comment"),
        (1, 6, "rs3\tA\tG\t0.1"),
        (1, 7, "rs4\tA\tG\tabc\t\t"),
        (1, 8, "rs1\ta\tg\t0.25\t0.01\r"),
        (2, 1, "SNP,A1,A2,N,P"),
        (2, 2, "rs9,A,C,1000,0.5"),
        (3, 1, "SNP A1 A2 P"),
        (3, 2, "rs5 A G 0.1"),
    ], LINE_SCHEMA)
    return lines, files


def test_parse_rules(spark):
    lines, files = _uploads(spark)
    parsed = parse_uploads(lines, files)
    rows = {(r.study_id, r.line_no): r for r in parsed.rows.collect()}
    assert sorted(rows) == [(1, 2), (1, 3), (1, 8), (2, 2)]
    r = rows[(1, 2)]
    assert (r.SNP, r.A1, r.A2, r.FREQ, r.P) == ("rs1", "a", "g", 0.25, "0.01")
    assert rows[(1, 3)].FREQ is None and rows[(1, 3)].P == "5e-8"
    assert rows[(2, 2)].N == 1000.0 and rows[(2, 2)].FREQ is None
    bad = sorted((q.study_id, q.line_no) for q in parsed.quarantine.collect())
    assert bad == [(1, 6), (1, 7)]


def test_locus_beyond_64_bits_is_null(spark):
    rows = spark.createDataFrame([(1, "a", "1:99999999999999999999"), (1, "b", "X:12")], "study_id long, SNP string, MARKER string")
    assert {(r.SNP, r.CHR, r.ORIGBP) for r in ss.split_locus(rows).collect()} == {("a", "1", None), ("b", "X", 12)}
