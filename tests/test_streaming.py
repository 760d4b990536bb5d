"""Streaming jobs: results equal the batch computation, across restarts
and in any arrival order."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import duck
from gwasflow.sources.uploads import parse_uploads
from gwasflow.sources import sumstats as ss
from gwasflow.sources.tables import load
from gwasflow.streaming import stats_ingest
from gwasflow.streaming.clean_studies import run_clean_studies, stream_clean_studies
from gwasflow.streaming.stats_ingest import ingest_result, row_key, run_stats_ingest, stream_stats_ingest
from gwasflow.streaming.upload_ingest import run_upload_ingest, stream_upload_ingest

BATCH_TOTALS = """
WITH d AS (SELECT DISTINCT * FROM assoc_stats),
f AS (SELECT study_id, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, count(*) AS rows
      FROM assoc_stats GROUP BY study_id)
SELECT f.study_id, f.rows, count(*) AS distinct_rows,
  count(*) FILTER (WHERE d.loaded_at > f.first_loaded + INTERVAL 1 DAY) AS late_rows,
  f.first_loaded, f.last_loaded
FROM f JOIN d USING (study_id) GROUP BY ALL
"""


def _split(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder each."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(src_paths, dest, upto):
    """Make the first ``upto`` parts visible in the stream folder."""
    os.makedirs(dest, exist_ok=True)
    for i, path in enumerate(src_paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(dest, f"part-{i:03d}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def test_stats_ingest_survives_a_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    parts = _split(spark, load(spark, data_dir, "assoc_stats"), os.path.join(work, "src"), 4, "loaded_at")
    stream_dir = os.path.join(work, "in")
    base = os.path.join(work, "state")
    _stage(parts, stream_dir, 2)
    run_stats_ingest(spark, stream_dir, "part-*.parquet", base)
    _stage(parts, stream_dir, 4)
    got = run_stats_ingest(spark, stream_dir, "part-*.parquet", base)
    want = duck(data_dir).execute(BATCH_TOTALS).df()
    got_rows = {r.study_id: (r.rows, r.distinct_rows, r.late_rows) for r in got.collect()}
    want_rows = {r.study_id: (r.rows, r.distinct_rows, r.late_rows) for r in want.itertuples()}
    assert got_rows == want_rows
    distinct = spark.read.parquet(os.path.join(base, "distinct"))
    assert distinct.count() == distinct.select("row_key").distinct().count()
    assert ingest_result(spark, base).count() == len(want_rows)


def test_row_keys_take_32_bytes(spark):
    rows = spark.createDataFrame([(1, "rs1"), (1, None), (None, None)], "study_id long, SNP string")
    assert [r.bytes for r in rows.select(F.octet_length(row_key(rows)).alias("bytes")).collect()] == [32, 32, 32]


def test_stats_ingest_goes_on_with_text_keys(spark, data_root, scratch, monkeypatch):
    data_dir = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    # Every row comes once in each file.
    rows = load(spark, data_dir, "assoc_stats").coalesce(1)
    parts = [os.path.join(work, "src", part) for part in ("a", "b")]
    for path in parts:
        rows.write.parquet(path)
    stream_dir, base = os.path.join(work, "in"), os.path.join(work, "state")
    _stage(parts, stream_dir, 1)
    with monkeypatch.context() as earlier:
        earlier.setattr(stats_ingest, "continued_key", lambda df, table: F.lower(F.hex(row_key(df))))
        first = {r.study_id: r.distinct_rows for r in run_stats_ingest(spark, stream_dir, "part-*.parquet", base).collect()}
    _stage(parts, stream_dir, 2)
    got = run_stats_ingest(spark, stream_dir, "part-*.parquet", base)
    assert {r.study_id: r.distinct_rows for r in got.collect()} == first
    assert sum(r.rows for r in got.collect()) == 2 * rows.count()


def test_upload_stream_equals_batch_parse_in_reverse_order(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    lines = load(spark, data_dir, "upload_lines")
    # Newest lines first, so data lines arrive before their header.
    parts = _split(spark, lines, os.path.join(work, "src"), 3, F.col("line_no").desc())
    stream_dir = os.path.join(work, "in")
    base = os.path.join(work, "state")
    files = load(spark, data_dir, "study_files")
    _stage(parts, stream_dir, 1)
    run_upload_ingest(spark, stream_dir, "part-*.parquet", files, base)
    _stage(parts, stream_dir, 3)
    got = run_upload_ingest(spark, stream_dir, "part-*.parquet", files, base)
    want = parse_uploads(lines, files).rows
    cols = want.columns
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.collect()))


def test_incremental_cleaning_equals_batch_clean(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    parts = _split(spark, load(spark, data_dir, "assoc_stats"), os.path.join(work, "src"), 2, "loaded_at")
    stream_dir = os.path.join(work, "in")
    meta = ss.study_meta(load(spark, data_dir, "study_files")).where(F.col("source") == "catalog")
    panel = load(spark, data_dir, "panel_variants")
    _stage(parts, stream_dir, 1)
    run_clean_studies(spark, stream_dir, "part-*.parquet", meta, panel, os.path.join(work, "state"))
    _stage(parts, stream_dir, 2)
    got = run_clean_studies(spark, stream_dir, "part-*.parquet", meta, panel, os.path.join(work, "state"))
    from gwasflow.plans.cleaning import audited
    from gwasflow.operators import cleaner

    tagged, _, _ = audited(spark, data_dir)
    want = cleaner.cleaned_rows(tagged)
    cols = want.columns
    assert sorted(map(repr, map(tuple, got.select(*cols).collect()))) == sorted(map(repr, map(tuple, want.collect())))


def test_rows_a_microsecond_apart_are_different(spark):
    times = ["2024-01-01 00:00:00.000001", "2024-01-01 00:00:00.000002", "2024-01-01 00:00:00.000002"]
    rows = spark.createDataFrame([(t, x) for t, x in zip(times, [0.0, 0.0, -0.0])], "t string, x double").selectExpr("cast(t as timestamp) t", "x")
    assert rows.select(row_key(rows)).distinct().count() == 2


def _in_folders(spark, scratch, source, *names):
    """A data folder in which each table is a folder of two files."""
    folder = tempfile.mkdtemp(prefix="tables-", dir=scratch)
    for name in names:
        load(spark, source, name).repartition(2).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stats_ingest_reads_a_table_of_several_files(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    got = stream_stats_ingest(spark, _in_folders(spark, scratch, source, "assoc_stats"))
    assert sorted(got.collect()) == sorted(stream_stats_ingest(spark, source).collect())


def test_upload_ingest_reads_a_table_of_several_files(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    folder = _in_folders(spark, scratch, source, "upload_lines", "study_files")
    want = parse_uploads(load(spark, source, "upload_lines"), load(spark, source, "study_files")).rows
    got = stream_upload_ingest(spark, folder).select(*want.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_incremental_cleaning_reads_a_table_of_several_files(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    folder = _in_folders(spark, scratch, source, "assoc_stats", "study_files", "panel_variants")
    got, want = (stream_clean_studies(spark, place) for place in (folder, source))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*got.columns).collect()))


def test_seen_rows_are_kept_on_disk(spark, scratch):
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    spark.range(5).selectExpr("id % 2 AS study_id", "timestamp_seconds(id % 2) AS loaded_at").coalesce(1).write.parquet(os.path.join(work, "in", "rows"))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    got = run_stats_ingest(spark, os.path.join(work, "in"), "rows", os.path.join(work, "state"))
    assert sorted((r.study_id, r.rows, r.distinct_rows) for r in got.collect()) == [(0, 3, 1), (1, 2, 1)]
    with open(os.path.join(work, "state", "checkpoints", "distinct", "offsets", "0")) as log:
        assert "RocksDBStateStoreProvider" in log.read()
    assert spark.conf.get(provider) == before
