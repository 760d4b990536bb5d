"""Words that repeat over and over in a row within a document.

A run is a stretch of words that repeats itself with some period at least
``MIN_REPEATS`` times.  Texts are compressed first, by Re-Pair: the pair of
neighbouring symbols that occurs most often becomes a new symbol, again and
again, until no pair occurs twice.  What is left is paired up as well, so each
document ends as one symbol, the root of a binary tree.

Every run lies inside some symbol and crosses the border between its two parts.
So runs are looked for only at the border of each distinct symbol, once however
often it occurs, and then moved to all places where it does.  Symbols further
down see only a part of such a run; the longest interval of each period stays.

All documents of a batch are compressed together, in numpy, with words told
apart by document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gwasflow.llm.wordhash import Words, mix, text_chunks

MIN_WORDS = 24
MIN_REPEATS = 3
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_PRIME = (1 << 31) - 1
_BASES = (1_000_003, 777_767_777)


class Runs(NamedTuple):
    """Runs as parallel arrays, in order of start and period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class _Symbols(NamedTuple):
    """Occurrences of symbols that stand for many words: which symbol, and the
    words at which its first part, its second part and what follows it begin."""

    symbol: np.ndarray
    start: np.ndarray
    border: np.ndarray
    end: np.ndarray


def _repeated_pairs(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each neighbour in a document, a number that equal pairs share, and how often the pair occurs."""
    pairs = symbols[joined] * (symbols.max() + 1) + symbols[joined + 1]
    order = np.argsort(pairs)
    ordered = pairs[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    counts = np.diff(np.append(begins, len(order)))
    number, often = np.empty(len(order), dtype=np.int64), np.empty(len(order), dtype=np.int64)
    number[order] = np.repeat(np.arange(len(begins)), counts)
    often[order] = np.repeat(counts, counts)
    return number, often


def _heaviest(weight: np.ndarray) -> np.ndarray:
    """Left positions of pairs that weigh more than those they overlap.

    Stretches of equal weight hold one pair over and over, such as ``a a a a``,
    or what no rule orders: there every second pair is taken.  ``weight`` is 0
    before the first pair, after the last one and between documents."""
    edges = np.flatnonzero(weight[1:] != weight[:-1]) + 1
    here, left, right = weight[edges[:-1]], weight[edges[:-1] - 1], weight[edges[1:]]
    wins = (here > left) & (here > right)
    starts, lengths = edges[:-1][wins], (np.diff(edges)[wins] + 1) // 2
    return np.repeat(starts - 2 * (np.cumsum(lengths) - lengths), lengths) + 2 * np.arange(lengths.sum()) - 1


def _compress(words: np.ndarray, first: np.ndarray, least: int) -> _Symbols:
    """Merge each document's words into one symbol; return all symbols of ``least`` words or more.

    ``first`` holds the index of each document's first word, and the end."""
    symbols, starts = words.copy(), np.arange(len(words))
    ends = starts + 1
    last = np.isin(ends, first)
    found, size, repeats = [], int(words.max(initial=0)) + 1, True
    while not last.all():
        joined = np.flatnonzero(~last[:-1])
        weight = np.zeros(len(symbols) + 1, dtype=np.int64)
        weight[joined + 1] = 1
        if repeats:
            number, often = _repeated_pairs(symbols, joined)
            repeats = often.max() > 1
        if repeats:
            weight[joined + 1] = np.where(often > 1, often * len(joined) + number, 0)
            names = np.zeros(len(symbols), dtype=np.int64)
            names[joined] = size + number
            size += len(joined)
        left = _heaviest(weight)
        if repeats:
            symbols[left] = names[left]
        else:  # pairs that are alone make symbols that are alone
            symbols[left] = size + np.arange(len(left))
            size += len(left)
        long = ends[left + 1] - starts[left] >= least
        found.append((symbols[left][long], starts[left][long], starts[left + 1][long], ends[left + 1][long]))
        ends[left], last[left] = ends[left + 1], last[left + 1]
        stays = np.ones(len(symbols), dtype=bool)
        stays[left + 1] = False
        symbols, starts, ends, last = symbols[stays], starts[stays], ends[stays], last[stays]
    return _Symbols(*(np.concatenate([part[i] for part in found]) if found else np.empty(0, dtype=np.int64) for i in range(4)))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo the prime."""
    out = np.ones(1, dtype=np.int64)
    while len(out) < size:
        out = np.concatenate([out, out * (int(out[-1]) * base % _PRIME) % _PRIME])
    return out


class _Text:
    """Compares stretches of words by two hashes modulo a prime."""

    def __init__(self, words: np.ndarray):
        size = 1 << int(len(words) + 1).bit_length()
        self.hashes = []
        for base in _BASES:
            powers = _powers(base, size)
            self.hashes.append((powers, np.concatenate([[0], np.cumsum((words + 1) % _PRIME * powers[: len(words)] % _PRIME)])))

    def same(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` equal those ``shift`` further on."""
        equal = np.ones(len(at), dtype=bool)
        for powers, sums in self.hashes:
            here = (sums[at + length] - sums[at]) % _PRIME * powers[shift] % _PRIME
            equal &= here == (sums[at + shift + length] - sums[at + shift]) % _PRIME
        return equal

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words on from ``at``, or back from it, equal those ``shift`` further on."""
        found = np.zeros(len(at), dtype=np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            longer = found + step
            fits = np.flatnonzero(longer <= most)
            begin = at[fits] - longer[fits] if back else at[fits]
            fits = fits[self.same(begin, shift[fits], longer[fits])]
            found[fits] = longer[fits]
        return found


def _runs_at_borders(words: np.ndarray, symbols: _Symbols, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs across the border of each symbol: its index, the run's start and end, and the period."""
    most = (symbols.end - symbols.start) // MIN_REPEATS
    of = np.repeat(np.arange(len(most)), most)
    period = np.arange(len(of)) - np.repeat(np.cumsum(most) - most, most) + 1
    # Words one period apart are equal from the run's start to a period before its end.  With two
    # periods or more that stretch holds one of two positions: a period before the border, or the last word before it.
    kept = []
    for back in (period, 1):
        at = symbols.border[of] - back
        inside = np.flatnonzero((at >= symbols.start[of]) & (at + period < symbols.end[of]))
        inside = inside[words[at[inside]] == words[at[inside] + period[inside]]]
        kept.append((of[inside], at[inside], period[inside]))
    of, at, period = (np.concatenate(x) for x in zip(*kept))
    text = _Text(words) if len(of) else None
    if text is None:
        return of, at, at, period
    start = at - text.reach(at, period, at - symbols.start[of], back=True)
    end = at + text.reach(at, period, symbols.end[of] - period - at, back=False) + period
    long = end - start >= np.maximum(min_words, MIN_REPEATS * period)
    of, start, end, period = of[long], start[long], end[long], period[long]
    # Multiples of a period give the same interval: the smallest is the period.
    order = np.lexsort((period, end, start, of))
    of, start, end, period = of[order], start[order], end[order], period[order]
    new = np.ones(len(of), dtype=bool)
    new[1:] = (of[1:] != of[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return of[new], start[new], end[new], period[new]


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> Runs:
    """Maximal runs among the words of documents.

    ``words`` are numbers that differ between documents, ``first`` holds the
    index of each document's first word, and the end."""
    occurrences = _compress(words, first, min_words)
    _, one, name = np.unique(occurrences.symbol, return_index=True, return_inverse=True)
    distinct = _Symbols(*(part[one] for part in occurrences))
    of, start, end, period = _runs_at_borders(words, distinct, min_words)
    # Move the runs of each symbol to all of its occurrences.
    low, high = np.searchsorted(of, name, side="left"), np.searchsorted(of, name, side="right")
    count = high - low
    run = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    shift = np.repeat(occurrences.start - distinct.start[name], count)
    start, end, period = start[run] + shift, end[run] + shift, period[run]
    # Of each period, intervals inside another one are parts of its run.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reached = np.maximum.accumulate(end + period * (len(words) + 1))
    whole = np.ones(len(end), dtype=bool)
    whole[1:] = reached[1:] > reached[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return Runs(start[order], (end - start)[order], period[order])


def _collapsed(words: Words, runs: Runs) -> list[bytes]:
    """Each document's words joined by one blank, with one period of every run."""
    marks = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(marks, runs.start + runs.period, 1)
    np.add.at(marks, runs.start + runs.length, -1)
    keep = np.flatnonzero(np.cumsum(marks[:-1]) == 0)
    bounds = np.searchsorted(keep, words.first)
    final = np.zeros(len(keep), dtype=bool)
    final[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    # A word that another one follows has a blank behind it.
    stops = words.ends[keep] + ~final
    inside = np.zeros(len(words.data) + 2, dtype=np.int8)
    inside[words.starts[keep]] += 1
    inside[stops] -= 1
    data = words.data.copy()
    data[words.ends[keep[~final]]] = 0x20
    taken = np.cumsum(inside[:-2], dtype=np.int8).astype(bool)
    out = data[taken].tobytes()
    sizes = np.concatenate([[0], np.cumsum(stops - words.starts[keep])])[bounds]
    return [out[a:b] for a, b in zip(sizes[:-1], sizes[1:])]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, keep_text: bool = True) -> DataFrame:
    """Add the runs of each text, and the text without their repetitions.

    ``runs`` lists start (words count from 0), length and period of every
    stretch of ``min_words`` words or more that repeats at least three times
    and that no word beside it continues; ``collapsed`` joins the words that
    are left by single blanks once every run is cut to its first period.  With
    ``keep_text`` false its SHA-256 digest, ``collapsed_sha256``, stands in
    its place, and the text isn't sent back from Python either.

    Null, empty and short texts have no runs.  All rows stay, repeated ones
    too; columns with the names of the new ones are replaced."""
    result = "collapsed" if keep_text else "collapsed_sha256"
    rest = docs.drop("runs", result)
    kept = [c for c in rest.columns if keep_text or c != "text"]
    run_type = pa.struct([(name, pa.int64()) for name in Runs._fields])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                words = Words(data, offsets)
                owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(words.first))
                numbers = np.unique(words.hashes() ^ mix(owner + np.uint64(1)), return_inverse=True)[1]
                runs = find_runs(numbers, words.first, min_words)
                texts = _collapsed(words, runs)
                bounds = np.searchsorted(runs.start, words.first)
                begins = runs.start - np.repeat(words.first[:-1], np.diff(bounds))
                items = pa.StructArray.from_arrays([pa.array(x) for x in (begins, runs.length, runs.period)], fields=list(run_type))
                out = rows.select(kept).append_column("runs", pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items))
                values = [t.decode() for t in texts] if keep_text else [hashlib.sha256(t).hexdigest() for t in texts]
                yield out.append_column(result, pa.array(values, pa.string()))

    schema = StructType([*(rest.schema[c] for c in kept), *StructType.fromDDL(f"runs {RUNS}"), StructField(result, StringType())])
    return rest.mapInArrow(collapse, schema)


def strongest_run(runs: Column) -> Column:
    """The run with most repetitions; of equal ones the first, then the one with the smallest period."""
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r.alias("run")))
    return F.array_max(ranked)["run"]


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of its runs, the strongest one, and digests of
    all runs (a line ``start,length,period`` each) and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"), keep_text=False).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), "collapsed_sha256",
    )
