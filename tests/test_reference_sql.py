"""Every job that has reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import os

import pytest

from compare import differences, duck
from gwasflow.plans import checking, cleaning, reference_sql, scoring, storage

JOB_MODULES = (cleaning, checking, scoring, storage)


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    diffs = differences(job(name)(spark, data_dir), con, reference_sql.QUERIES[name])
    assert not diffs, "\n".join(diffs)


def test_distinct_variant_estimate_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = dict(duck(data_dir).execute(reference_sql.EXACT_DISTINCT_VARIANTS).fetchall())
    got = {r.study_id: r.approx_snps for r in cleaning.approx_distinct_variants(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for study, n in exact.items():
        assert abs(got[study] - n) <= 0.05 * n
