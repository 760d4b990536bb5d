"""Exact per-group median without collecting a whole group into one task.

Spark's exact ``median`` keeps every distinct value of a group in one
aggregation buffer, which breaks when one study holds a third of all rows.
Here a mergeable quantile sketch (``percentile_approx``, partially
aggregated on the map side) first brackets the median of each group between
two values whose ranks provably straddle the middle rank.  Only the values
inside the bracket -- a few in ten thousand of the group -- are counted
exactly, grouped by value, and ranked.  A group whose bracket check fails
(which the sketch's error bound rules out) is ranked over all its values,
so the result is exact in every case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwasflow.sources.tables import cut_lineage

# Rank accuracy of the bracketing sketch: rank error at most n / accuracy.
SKETCH_ACCURACY = 100_000


def exact_median(df: DataFrame, key: str, value: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per ``key``: ``n`` non-null values and their exact ``median``.

    For an even count the median is the mean of the two middle values."""
    # Three passes read the values: materialise the two columns once.
    vals = cut_lineage(df.select(key, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull()))
    margin = 2.0 / accuracy
    sketch = vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("br"),
    )
    sketch = sketch.select(
        key, "n",
        F.col("br")[0].alias("lo"), F.col("br")[1].alias("hi"),
        ((F.col("n") + 1) / 2).cast("long").alias("k1"),
        (F.floor(F.col("n") / 2) + 1).cast("long").alias("k2"),
    )
    tagged = vals.join(sketch, key)
    inside = (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
    check = tagged.groupBy(key).agg(
        F.count_if(F.col("v") < F.col("lo")).alias("below"),
        F.count_if(inside).alias("inside"),
    )
    bounds = sketch.join(check, key).withColumn(
        "ok",
        (F.col("below") < F.col("k1")) & (F.col("below") + F.col("inside") >= F.col("k2")),
    )
    # Groups whose bracket failed rank all their values from rank 0.
    bounds = bounds.select(
        key, "n", "k1", "k2",
        F.when(F.col("ok"), F.col("lo")).alias("lo"),
        F.when(F.col("ok"), F.col("hi")).alias("hi"),
        F.when(F.col("ok"), F.col("below")).otherwise(F.lit(0)).alias("below"),
    )
    cand = vals.join(bounds, key).where(
        F.col("lo").isNull() | ((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
    )
    counts = cand.groupBy(key, "v", "k1", "k2", "below").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(key).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("cum", F.col("below") + F.sum("c").over(w)).withColumn(
        "first", F.col("cum") - F.col("c") + 1
    )
    picked = ranked.groupBy(key).agg(
        F.max(F.when((F.col("first") <= F.col("k1")) & (F.col("cum") >= F.col("k1")), F.col("v"))).alias("m1"),
        F.max(F.when((F.col("first") <= F.col("k2")) & (F.col("cum") >= F.col("k2")), F.col("v"))).alias("m2"),
    )
    return bounds.select(key, "n").join(picked, key).select(
        key, "n", ((F.col("m1") + F.col("m2")) / 2).alias("median")
    )
