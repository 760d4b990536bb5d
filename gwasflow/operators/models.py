"""The auto model: a spike-and-slab Gibbs sampler over LD blocks that learns
the heritability h2 and the causal share p of each study.

Effects are standardised (b = effect / (SE sqrt(N))).  A variant is causal
with probability p, and then its effect has variance h2 / (M p).  One
round updates every (study, LD block, chain) in parallel with several Gibbs
sweeps at the current (p, h2) of its study and chain, in a ``mapInPandas``
task per batch of blocks; the new effects and per-block sufficient
statistics are checkpointed, and a small per-(study, chain) aggregate then
draws the next p and h2.  Chains start at causal shares a factor of ten apart,
so that the trace shows whether they have come together.

Every few rounds each study's chains are compared: where they vary no more from
each other than each does by itself, the study is done and leaves the loop.  The
others go on up to a limit of rounds.  The driver loop schedules jobs only and
never touches the data.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasflow.functions import ship_by_value

from gwasflow.operators.ld import MOST_CELLS, block_matrices, block_rows, located_effects
from gwasflow.sources.tables import store

CHAINS = 3
BURN_IN = 5
ITERATIONS = 20
COMPARED_EVERY = 10
MOST_RHAT = 1.1
SWEEPS = 10
# LD blocks of at most so many variants of a study are sampled as one, in units of about that size.
SMALL_BLOCK = 32
P_INIT = 0.3
H2_INIT = 0.1
P_BOUNDS = (1e-5, 1.0)
H2_BOUNDS = (1e-4, 1.0)


class AutoResult(NamedTuple):
    """Posterior mean weights, the per-iteration chain trace, and whether each study's chains agree."""

    weights: DataFrame
    trace: DataFrame
    convergence: DataFrame


def _rng(*keys: int) -> np.random.Generator:
    return np.random.default_rng(np.array([int(k) & 0xFFFFFFFF for k in keys], dtype=np.uint32))


def _keep(df: DataFrame) -> DataFrame:
    """Store a step's result.

    Spark then knows its true size.  Checkpoints keep an estimate, the product of
    all joined tables, whose number of digits doubles with each round."""
    return store(df, "auto-model")


_STATE_SCHEMA = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("unit", T.LongType()),
    T.StructField("chain", T.IntegerType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("beta_sum", T.ArrayType(T.DoubleType())),
    T.StructField("n_causal", T.LongType()),
    T.StructField("h2_part", T.DoubleType()),
])


def _uniforms(start: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1: place ``step`` of the SplitMix64 stream that begins at ``start``."""
    x = start + (step + 1) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((x ^ (x >> 31)) >> 11) + 0.5) * 2.0**-53


def _sweep_blocks(blocks: pd.DataFrame, sweeps: int, counted: bool) -> pd.DataFrame:
    """Gibbs sweeps over many blocks side by side: each step updates one variant of every block.

    ``blocks`` are in order of size, so those that have a j-th variant are the last ones."""
    sizes = blocks["b"].map(len).to_numpy()
    width = int(sizes[-1])
    there = np.arange(width) < sizes[:, None]
    b, beta, total = np.zeros((3, len(blocks), width))
    for table, name in ((b, "b"), (beta, "beta"), (total, "beta_sum")):
        table[there] = np.concatenate(blocks[name].to_list())
    r = block_matrices(blocks, width)
    fitted = np.einsum("nij,nj->ni", r, beta)
    n, p, h2, m = (blocks[c].to_numpy(float) for c in ("N_med", "p", "h2", "M"))
    start = blocks["draws"].to_numpy(np.int64).view(np.uint64)
    slab = n * h2 / (m * p)
    shrink = 1.0 / (1.0 + 1.0 / slab)
    sd = np.sqrt(shrink / n)
    odds = (1.0 - p) / p * np.sqrt(1.0 + slab)
    firsts = np.searchsorted(sizes, np.arange(width), side="right")
    for sweep in range(sweeps):
        for j, first in enumerate(firsts):
            old = beta[first:, j]
            res = b[first:, j] - (fitted[first:, j] - old)
            expo = np.minimum(0.5 * res * res * n[first:] * shrink[first:], 700.0)
            step = (3 * (sweep * sizes[first:] + j)).astype(np.uint64)
            causal = np.flatnonzero(_uniforms(start[first:], step) < 1.0 / (1.0 + odds[first:] * np.exp(-expo)))
            u, v = (_uniforms(start[first + causal], step[causal] + np.uint64(k)) for k in (1, 2))
            new = np.zeros(len(old))
            new[causal] = shrink[first + causal] * res[causal] + sd[first + causal] * np.sqrt(-2.0 * np.log(u)) * np.cos(2.0 * np.pi * v)
            change = new - old
            moved = np.flatnonzero(change)  # most variants stay at 0, which changes nothing for the others
            fitted[first + moved] += change[moved, None] * r[first + moved, j]
            beta[first:, j] = new
        if counted:
            total += beta
    ends = np.cumsum(sizes)[:-1]
    return pd.DataFrame({
        "study_id": blocks["study_id"].to_numpy(), "unit": blocks["unit"].to_numpy(), "chain": blocks["chain"].to_numpy(),
        "beta": np.split(beta[there], ends), "beta_sum": np.split(total[there], ends),
        "n_causal": np.count_nonzero(beta, axis=1), "h2_part": np.einsum("ni,nij,nj->n", beta, r, beta, optimize=True),
    })


def _sweep_batches(iteration: int, burn_in: int, sweeps: int):
    def sweep(batches):
        for pdf in batches:
            sizes = pdf["b"].map(len).to_numpy()
            order = np.argsort(sizes, kind="stable")
            begin = 0
            while begin < len(order):  # as many blocks as their matrices leave room for, one at least
                cells = np.arange(1, len(order) - begin + 1) * sizes[order[begin:]] ** 2
                end = begin + max(1, int(np.searchsorted(cells, MOST_CELLS, side="right")))
                yield _sweep_blocks(pdf.iloc[order[begin:end]], sweeps, iteration >= burn_in)
                begin = end
    return sweep


def _draw_params(iteration: int, seed: int):
    def draw(batches):
        for pdf in batches:
            ps, hs = [], []
            for row in pdf.itertuples(index=False):
                rng = _rng(seed, row.study_id, row.chain, iteration, 7)
                p = rng.beta(1.0 + row.n_causal, 1.0 + row.M - row.n_causal)
                ps.append(float(np.clip(p, *P_BOUNDS)))
                hs.append(float(np.clip(row.h2_sum, *H2_BOUNDS)))
            yield pd.DataFrame({
                "study_id": pdf["study_id"], "chain": pdf["chain"], "iteration": iteration,
                "p": ps, "h2": hs,
            })
    return draw


_PARAM_SCHEMA = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("chain", T.IntegerType()),
    T.StructField("iteration", T.IntegerType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("h2", T.DoubleType()),
])


def convergence(trace: DataFrame) -> DataFrame:
    """Per study: ``chains``, ``iterations`` of each, ``rhat_h2``, ``rhat_p`` and ``converged``.

    The first half of each chain, rounded up, is left out.  With the mean
    variance within chains W, that between their means V and n iterations left,
    rhat is sqrt(((n - 1)/n * W + V) / W): 1 if all chains tell the same, null if
    they don't move.  A study has converged if both are at most 1.1."""
    length = F.max("iteration").over(Window.partitionBy("study_id", "chain"))
    late = trace.withColumn("length", length).where(F.col("iteration") > F.ceil(F.col("length") / 2))
    chains = late.groupBy("study_id", "chain").agg(
        F.max("length").alias("length"), F.count("*").alias("n"), *(f(c).alias(f"{c}_{name}") for c in ("h2", "p") for name, f in (("var", F.var_samp), ("mean", F.avg)))
    )
    rhat = {}
    for c in ("h2", "p"):
        within, between, n = F.avg(f"{c}_var"), F.var_samp(f"{c}_mean"), F.max("n")
        rhat[f"rhat_{c}"] = F.when(within > 0, F.sqrt(((n - 1) / n * within + between) / F.when(within > 0, within)))
    studies = chains.groupBy("study_id").agg(F.count("*").alias("chains"), F.max("length").cast("long").alias("iterations"), *(v.alias(c) for c, v in rhat.items()))
    return studies.withColumn("converged", F.coalesce((F.col("rhat_h2") <= MOST_RHAT) & (F.col("rhat_p") <= MOST_RHAT), F.lit(False)))


def auto_model(
    matched: DataFrame,
    restricted: DataFrame,
    chains: int = CHAINS,
    burn_in: int = BURN_IN,
    iterations: int = ITERATIONS,
    sweeps: int = SWEEPS,
    seed: int = 42,
) -> AutoResult:
    """Run the auto model for every study of ``matched`` over its LD blocks.

    Variants without LD entries are blocks of their own.  Small blocks share a
    row, since most of a row's time goes into passing it on.  Returns posterior
    mean effects (averaged over chains and the iterations after burn-in), the
    (study, chain, iteration, h2, p) trace and the result of ``convergence``.
    Each iteration makes ``sweeps`` Gibbs sweeps before it draws h2 and p.  A
    study runs until its chains agree, ``iterations`` at most."""
    located, entries = located_effects(matched, restricted)
    # Variants in no block get one of their own (negative ids).
    tagged = located.withColumn("block", F.coalesce(F.col("block"), -F.abs(F.xxhash64("SNP")) - 1))
    size = F.count("*").over(Window.partitionBy("study_id", "block"))
    shared = -F.pmod(F.xxhash64("block"), F.ceil(F.col("M") / SMALL_BLOCK)) - 1
    tagged = tagged.withColumn("unit", F.when(size <= SMALL_BLOCK, shared).otherwise(F.col("block")))
    block_table = _keep(block_rows(tagged, entries, "M", "N_med"))

    chain_ids = F.explode(F.sequence(F.lit(1), F.lit(chains))).alias("chain")
    zeros = F.transform("b", lambda x: F.lit(0.0))
    state = _keep(block_table.select(
        "study_id", "unit", chain_ids, zeros.alias("beta"), zeros.alias("beta_sum"),
    ))
    studies = block_table.select("study_id", "M").distinct()
    params = _keep(studies.select(
        "study_id", chain_ids, F.lit(0).alias("iteration"), F.lit(H2_INIT).alias("h2")
    ).withColumn("p", F.greatest(P_INIT / F.pow(F.lit(10.0), F.col("chain") - 1), F.lit(P_BOUNDS[0]))))
    # Blocks are small but take long to sample: Spark, which goes by size, would put them all into one task.
    tasks = 2 * matched.sparkSession.sparkContext.defaultParallelism
    trace, finished, outcomes = None, [], []
    for it in range(1, iterations + 1):
        joined = block_table.drop("snps").join(state, ["study_id", "unit"]).join(
            params.select("study_id", "chain", "p", "h2"), ["study_id", "chain"]
        ).repartition(tasks, "study_id", "unit", "chain")
        # Each block draws from a stream of its own, whatever other blocks its task gets.
        drawn = joined.withColumn("draws", F.xxhash64(F.lit(seed), "study_id", "unit", "chain", F.lit(it)))
        state = _keep(drawn.mapInPandas(_sweep_batches(it, burn_in, sweeps), _STATE_SCHEMA))
        stats = state.groupBy("study_id", "chain").agg(
            F.sum("n_causal").alias("n_causal"), F.sum("h2_part").alias("h2_sum")
        ).join(studies, "study_id")
        params = _keep(stats.mapInPandas(_draw_params(it, seed), _PARAM_SCHEMA))
        trace = params if trace is None else trace.unionByName(params)
        state = state.select("study_id", "unit", "chain", "beta", "beta_sum")
        if it < iterations and (it % COMPARED_EVERY or it <= burn_in):
            continue
        running = trace.join(params.select("study_id").distinct(), "study_id", "left_semi")
        compared = _keep(convergence(running))
        done = compared if it == iterations else compared.where("converged")
        outcomes.append(done)
        kept = F.lit(float(max(1, it - burn_in + 1) * sweeps))
        finished.append(state.join(done.select("study_id"), "study_id", "left_semi").withColumn("kept", kept))
        params = _keep(params.join(done, "study_id", "left_anti"))
        if params.isEmpty():
            break
        trace = _keep(trace)
    state, outcome = reduce(DataFrame.unionByName, finished), reduce(DataFrame.unionByName, outcomes)
    weights = (
        state.join(block_table.select("study_id", "unit", "snps"), ["study_id", "unit"])
        .select("study_id", "kept", F.explode(F.arrays_zip("snps", "beta_sum")).alias("e"))
        .groupBy("study_id", F.col("e.snps").alias("SNP"))
        .agg(F.avg(F.col("e.beta_sum") / F.col("kept")).alias("weight"))
    )
    return AutoResult(weights, trace.select("study_id", "chain", "iteration", "h2", "p"), outcome)


ship_by_value(__name__)
