"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight schedule: its share of the mix as a function of
training time, from 0 (start) to 1 (end).  The integral of the schedule is the
source's cumulative demand for words.  The documents of a source stand in a
fixed shuffled order; the words before a document say how much demand must have
built up before it is due, and inverting the integral gives its training time.
Sorting all documents by this time gives the training order.

Running totals never gather a source in one task: each source's order is cut
into ranges, whose sums are added up first, and only documents of one range
meet in a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasflow.sources.tables import load

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2
RANGE_BITS = 12
# Relative weight at the start, middle and end of training, for sources in turn: steady, early, late.
SCHEDULES = ((1.0, 1.0, 1.0), (1.5, 1.0, 0.5), (0.5, 1.0, 1.5))


def add_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words; null texts have none."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_passes: int = MOST_PASSES) -> DataFrame:
    """``source, source_size, place, target``: the words to take from each source.

    Sources are ordered by code point, null last, and take the given weights in
    turn.  Together they get ``share`` times all words, by weight; no target
    exceeds ``most_passes`` times its source's size, and what that leaves over
    goes to the others by weight.  The result has one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    placed = totals.withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    # Sources reach their limit in the order of limit per weight.  The level at which the rest share
    # what full sources leave is right from the first source on whose limit lies above it.
    limit = (F.col("source_size") * most_passes).cast("double")
    filling = Window.orderBy(limit / F.col("weight"), "place")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = placed.withColumn("wanted", F.sum("source_size").over(everything) * share).withColumn("level", (F.col("wanted") - full) / open_weight)
    level = F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct((limit / F.col("weight")).alias("at"), "place", "level"))).over(everything)["level"]
    target = F.least(limit, F.coalesce(level * F.col("weight"), limit))
    return levels.select("source", "source_size", "place", target.alias("target"))


def training_time(demand: Column, schedule: Column) -> Column:
    """Time at which a share ``demand`` (0 to 1) of all words of a source is due.

    ``schedule`` holds the weights at evenly spaced times, with straight lines
    between them.  Its integral is a chain of parabolas; the one that contains
    the demand is solved for the time."""
    count = F.size(schedule) - 1
    pieces = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
        i.alias("i"), F.get(schedule, i).alias("low"), F.get(schedule, i + 1).alias("high"),
        F.aggregate(F.slice(schedule, 1, i + 1), F.lit(0.0), lambda a, w: a + w).alias("_sum"),
    ))
    # Area before piece i, by the trapezoid rule: all weights up to i, less half of the first and the last.
    area = lambda p: p["_sum"] - (F.get(schedule, F.lit(0)) + p["low"]) / 2
    whole = F.aggregate(schedule, F.lit(0.0), lambda a, w: a + w) - (F.get(schedule, F.lit(0)) + F.get(schedule, count)) / 2
    due = demand * whole
    piece = F.element_at(F.filter(pieces, lambda p: (area(p) <= due) | (p["i"] == 0)), -1)
    slope, rest = piece["high"] - piece["low"], F.greatest(due - area(piece), F.lit(0.0))
    root = F.sqrt(F.greatest(piece["low"] * piece["low"] + 2 * slope * rest, F.lit(0.0)))
    inside = F.coalesce(F.try_divide(2 * rest, piece["low"] + root), F.lit(0.0))  # stable where the slope is 0
    return (piece["i"] + F.least(inside, F.lit(1.0))) / count


def assign_times(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """Add ``size, source_size, target`` and ``times``, when each document is due.

    ``times`` has one training time for each pass in which the mix takes the
    document, so none for those that it leaves out.  A document is taken if its
    middle lies before the end of its source's target, so a source's taken
    words miss the target by half a document at most.  Documents of no words
    are due when their place comes.  The order within a source comes from a hash
    of ``doc_id`` and text, so reruns agree.
    """
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("none"))  # never null, to join and group on
    order = F.xxhash64("doc_id", "text")
    sized = add_sizes(docs).drop("source_size", "place", "target").withColumns(
        {"_source": source_key, "_order": order, "_range": F.shiftright(order, 64 - RANGE_BITS)}
    )
    targets = source_targets(sized, weights, share).withColumn("_source", source_key).drop("source")
    before = F.sum("_sum").over(Window.partitionBy("_source").orderBy("_range")) - F.col("_sum")
    ranges = sized.groupBy("_source", "_range").agg(F.sum("size").alias("_sum")).withColumn("_before", before).drop("_sum").join(targets, "_source")
    in_range = Window.partitionBy("_source", "_range").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = sized.withColumn("_within", F.sum("size").over(in_range) - F.col("size")).join(ranges, ["_source", "_range"])
    start = F.col("_before") + F.col("_within")
    schedule = F.element_at(F.array(*(F.array(*map(F.lit, s)) for s in schedules)), (F.col("place") % len(schedules) + 1).cast("int"))
    passes = F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), lambda n: n * F.col("source_size") + F.col("_start"))
    taken = F.filter(passes, lambda at: at + F.col("size") / 2 < F.col("target"))
    timed = joined.withColumn("_start", start).withColumn("times", F.transform(taken, lambda at: training_time(at / F.col("target"), schedule)))
    return timed.select(*(c for c in docs.columns if c not in ("size", "source_size", "target", "times")), "size", "source_size", "target", "times")


def mix(docs: DataFrame) -> DataFrame:
    """The documents in training order, each as often as the mix takes it.

    Columns stay as they are; rows are range-sorted by training time."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))  # so names of other columns can't clash
    due = assign_times(rows).select("doc_id", "row", F.explode("times").alias("time"))
    return due.repartitionByRange("time", "doc_id").sortWithinPartitions("time", "doc_id").select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its size, its source's size and target, how many of its
    words the mix takes and when it is first due, sorted by that time."""
    timed = assign_times(load(spark, data_dir, "documents").select("doc_id", "text", "source"))
    out = timed.select(
        "doc_id", "size", "source_size", "target", (F.size("times") * F.col("size")).alias("taken"), F.get("times", F.lit(0)).alias("first_time")
    )
    return out.repartitionByRange("first_time", "doc_id").sortWithinPartitions("first_time", "doc_id")
