"""Outputs of studies are replaced study by study."""

import os
import tempfile

from gwasflow.plans import cleaning


def _files(paths):
    return {os.path.join(path, name): os.stat(os.path.join(path, name)).st_mtime_ns for path in paths for name in os.listdir(path)}


def test_paths_hold_the_counted_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    out = cleaning.clean_study_outputs(spark, data_dir).collect()
    catalog = spark.read.parquet(os.path.join(data_dir, "study_files.parquet")).where("source = 'catalog'")
    assert sorted(r.study_id for r in out) == sorted(r.study_id for r in catalog.collect())
    assert any(r.rows_written for r in out) and not all(r.rows_written for r in out)
    for r in out:
        assert r.rows_written == (spark.read.parquet(*r.paths).count() if r.paths else 0)
