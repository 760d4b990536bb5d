"""Targets, taken words and training times of the mixer."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gwasflow.llm import curriculum


def fill(sizes, weights, wanted):
    """Share ``wanted`` by weight, again and again, with limits of twice the size."""
    target, free = dict.fromkeys(sizes, 0.0), set(sizes)
    while free and wanted > 1e-9:
        total, given = sum(weights[s] for s in free), 0.0
        for s in list(free):
            part = min(wanted * weights[s] / total, 2 * sizes[s] - target[s])
            target[s] += part
            given += part
            if target[s] >= 2 * sizes[s] - 1e-9:
                free.discard(s)
        wanted -= given
    return target


@pytest.mark.parametrize("seed", range(3))
def test_mix_of_uneven_sources(spark, seed):
    rng = random.Random(seed)
    names = ["a", "B", "é", "b", "", None, "zz"]
    rows = [(i, "w " * rng.randint(0, 40), names[min(int(rng.expovariate(0.7)), 6)]) for i in range(900)] + [(5000, None, "a"), (None, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = curriculum.assign_times(docs).collect()
    assert len(out) == len(rows)
    sizes = {}
    for r in out:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    expected = fill(sizes, weights, 1.5 * sum(sizes.values()))
    for source in sizes:
        own = [r for r in out if r.source == source]
        assert own[0].source_size == sizes[source]
        assert own[0].target == pytest.approx(expected[source])
        assert abs(sum(len(r.times) * r.size for r in own) - own[0].target) <= 20
    assert all(len(r.times) <= 2 and all(0 <= t <= 1 for t in r.times) for r in out)
    mixed = curriculum.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.times) for r in out)


@pytest.mark.parametrize("schedule", [(1.0, 1.0), (1.5, 1.0, 0.5), (0.0, 2.0), (2.0, 0.0, 1.0, 1.0)])
def test_training_time_inverts_the_integral(spark, schedule):
    grid = np.linspace(0, 1, 200_001)
    weight = np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
    area = np.concatenate([[0], np.cumsum((weight[1:] + weight[:-1]) / 2)])
    demand = [0.0, 0.1, 0.25, 0.5, 0.7, 0.99, 1.0]
    rows = spark.createDataFrame([(d,) for d in demand], "d double")
    out = rows.select("d", curriculum.training_time(F.col("d"), F.array(*map(F.lit, schedule))).alias("t")).collect()
    for r in out:
        assert np.interp(r.t, grid, area / area[-1]) == pytest.approx(r.d, abs=1e-6)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert curriculum.mix(docs).count() == 0
