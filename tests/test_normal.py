"""Normal tails and quantiles against Python's exact implementations."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import functions as F

from gwasflow.functions.normal import abs_z_from_p, normal_quantile, two_sided_p

Z_VALUES = [0.0, 1e-8, 0.3, 1.0, 1.959963984540054, 1.99, 2.0, 2.01, 3.5, 5.0, 8.0, 12.0, 20.0, 37.0, -4.2]


def test_two_sided_p_matches_erfc(spark):
    df = spark.createDataFrame([(z,) for z in Z_VALUES], "z double")
    got = df.select("z", two_sided_p("z").alias("p")).collect()
    for row in got:
        want = math.erfc(abs(row.z) / math.sqrt(2))
        assert math.isclose(row.p, want, rel_tol=1e-11), (row.z, row.p, want)


def test_two_sided_p_edges(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (0.0,)], "z double")
    got = [r.p for r in df.select(two_sided_p("z").alias("p")).collect()]
    assert got[0] is None and got[1] is None
    assert got[2] == 0.0 and got[3] == 1.0


def test_quantile_matches_inverse_cdf(spark):
    ps = [1e-300, 1e-100, 1e-20, 1e-8, 0.001, 0.02, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    for row in df.select("p", normal_quantile("p").alias("q")).collect():
        if row.p >= 1e-15:
            want = NormalDist().inv_cdf(row.p)
            assert math.isclose(row.q, want, rel_tol=1e-12, abs_tol=1e-12), (row.p, row.q, want)
        else:
            # Far tail: check through the tail function instead.
            assert math.isclose(0.5 * math.erfc(-row.q / math.sqrt(2)), row.p, rel_tol=1e-9)


def test_z_from_p_round_trip(spark):
    ps = [1.0, 0.5, 0.05, 1e-5, 5e-8, 1e-50, 1e-300]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    z = df.select("p", abs_z_from_p("p").alias("z"))
    back = z.select("p", "z", two_sided_p(F.col("z")).alias("p2")).collect()
    for row in back:
        assert math.isclose(row.p2, row.p, rel_tol=1e-9), row
    zero = spark.createDataFrame([(0.0,)], "p double").select(abs_z_from_p("p").alias("z")).first().z
    assert zero == float("inf")
