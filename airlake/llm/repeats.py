"""Periodic runs of words in texts, such as looping model output, and texts without the repeated part.

A run is a longest possible stretch of words in which words `period` apart are equal, for the smallest
such period, and which holds the period at least twice.

1. A word of a run has an equal one a period away, so within half the run. Words without an equal one within
   half of their segment are in no run: they split it, and the parts are split again until nothing changes.
2. The segments that are left are scanned at each lag. Equal stretches of the least length for a lag hold one
   of its evenly spaced places, so only those are tried, and hashes of the words before and after them give
   the ends of the stretch. A segment of s words costs about s log s steps, not s squared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.text import EXACT_CASE, span_hashes, text_runs, tokens

#: Prime moduli and bases of the two hashes that are compared together; products stay below 2 ** 63.
_HASHES = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 741_103_597))
#: Splitting only saves scanning, so it may stop early on texts that lose a word or two each time.
_MOST_SPLITS = 64
_PLACES_AT_ONCE = 1 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Runs(NamedTuple):
    """Runs by start and period; words count through all texts."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _expanded(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... for each i, as many as sizes[i]."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _segments(words: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments that can hold runs of at least `least` words."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    far = 2 * len(words) + 1
    before, after = np.full(len(words), -far), np.full(len(words), far)
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    starts, ends, done = bounds[:-1], bounds[1:], []
    for _ in range(_MOST_SPLITS):
        wide = ends - starts >= least
        starts, ends = starts[wide], ends[wide]
        if not len(starts):
            break
        sizes = ends - starts
        at, half = _expanded(starts, sizes), np.repeat(sizes // 2, sizes)
        alone = (at - before[at] > np.minimum(half, at - np.repeat(starts, sizes))) & (after[at] - at > np.minimum(half, np.repeat(ends, sizes) - 1 - at))
        changed = np.add.reduceat(alone, np.cumsum(sizes) - sizes) > 0
        done.append((starts[~changed], ends[~changed]))
        starts, ends = np.sort(np.append(starts[changed], at[alone] + 1)), np.sort(np.append(ends[changed], at[alone]))
    done.append((starts, ends))
    starts, ends = (np.concatenate(x) for x in zip(*done, strict=True))
    wide = ends - starts >= least
    return starts[wide], ends[wide]


class _Stretches:
    """Compares stretches of words by two hashes."""

    def __init__(self, words: np.ndarray):
        self.tables = []
        for prime, base in _HASHES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
            values = (words % np.uint64(prime)).astype(np.int64)
            sums = np.append(0, np.cumsum(values * powers[:len(words)] % prime)) % prime
            self.tables.append((prime, powers, sums))

    def equal(self, at: np.ndarray, lag: np.ndarray, size: int) -> np.ndarray:
        """Whether the `size` words from each place equal those `lag` words later."""
        same = np.ones(len(at), bool)
        for prime, powers, sums in self.tables:
            one, other = sums[at + size] - sums[at], sums[at + lag + size] - sums[at + lag]
            same &= (one % prime * powers[lag] - other) % prime == 0
        return same

    def reach(self, at: np.ndarray, lag: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words in a row, up to `most`, equal those `lag` later: from each place on, or before it."""
        out = np.zeros(len(at), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            size = 1 << bit
            fits = np.flatnonzero(out + size <= most)
            place = at[fits] - out[fits] - size if back else at[fits] + out[fits]
            out[fits[self.equal(place, lag[fits], size)]] += size
        return out


def periodic_runs(words: np.ndarray, bounds: np.ndarray, least: int = 12) -> Runs:
    """All runs of at least `least` words in texts given as hashes of their words; text i has words bounds[i]:bounds[i + 1]."""
    starts, ends = _segments(words, bounds, least)
    # Only the segments' words are looked at from here on.
    sizes = ends - starts
    at = _expanded(starts, sizes)
    own, moved = words[at], starts - np.cumsum(sizes) + sizes
    starts, ends = starts - moved, ends - moved
    stretches = _Stretches(own)
    lags = _expanded(np.ones(len(sizes), np.int64), sizes // 2)
    segment = np.repeat(np.arange(len(sizes)), sizes // 2)
    needed = np.maximum(least - lags, lags)
    places = np.maximum(-(-(sizes[segment] - lags) // needed), 0)
    total, found = np.cumsum(places), []
    cuts = np.unique(np.append(np.searchsorted(total, np.arange(0, total.max(initial=0), _PLACES_AT_ONCE)), len(total)))
    for a, b in zip(cuts, cuts[1:], strict=False):
        which = np.repeat(np.arange(a, b), places[a:b])
        lag, in_segment = lags[which], segment[which]
        place = starts[in_segment] + _expanded(np.zeros(b - a, np.int64), places[a:b]) * needed[which]
        hit = own[place] == own[place + lag]
        place, lag, in_segment, which = place[hit], lag[hit], in_segment[hit], which[hit]
        on = stretches.reach(place, lag, ends[in_segment] - lag - place, back=False)
        back = stretches.reach(place, lag, place - starts[in_segment], back=True)
        full = on + back >= needed[which]
        found.append(np.stack([(place - back + moved[in_segment])[full], (on + back + lag)[full], lag[full]]))
    start, length, lag = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
    # A stretch is found at many places, and also at multiples of its period: the smallest counts.
    order = np.lexsort((lag, length, start))
    start, length, lag = start[order], length[order], lag[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, lag = start[first], length[first], lag[first]
    order = np.lexsort((lag, start))
    return Runs(start[order], length[order], lag[order])


def _collapsed(text: bytes, words: int, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """The text's words joined by single spaces, each run's words after its first period left out."""
    parts = text.split()
    if len(start):
        edges = np.zeros(words + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, start + length, -1)
        parts = [parts[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(parts)


def find_runs(column: pa.Array, least: int = 12) -> pa.StructArray:
    """Runs and collapsed form of each text."""
    runs, counts, texts = [], [], []
    for first, last, data, offsets in text_runs(column):
        found = tokens(data, offsets)
        words = span_hashes(data, found.starts, found.ends, codes=EXACT_CASE)[0]
        own = periodic_runs(words, found.bounds, least)
        row = np.searchsorted(found.bounds, own.start, "right") - 1
        start = own.start - found.bounds[row]
        runs.append(np.stack([start, own.length, own.period]))
        cuts = np.searchsorted(row, np.arange(last - first + 1))
        counts.append(np.diff(cuts))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            text = data[offsets[i]:offsets[i + 1]].tobytes()
            texts.append(_collapsed(text, found.bounds[i + 1] - found.bounds[i], start[a:b], own.length[a:b], own.period[a:b]))
    values = np.concatenate(runs, 1) if runs else np.zeros((3, 0), np.int64)
    ends = np.append(0, np.cumsum(np.concatenate(counts) if counts else [])).astype(np.int32)
    each = pa.StructArray.from_arrays([pa.array(v) for v in values], ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), each), pa.array(texts, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def runs_of(text: str | Column, least: int = 12) -> Column:
    """A text's runs (start and length in words, and period; by start and period) and its collapsed form, as a struct."""
    return F.arrow_udf(lambda column: find_runs(column, least), f"runs {RUNS}, collapsed string")(text)


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find the periodic runs of each document: doc_id, runs and collapsed.

    Words are separated by white space and compared exactly. `collapsed` holds the words joined by single spaces,
    without those that a run repeats after its first period. Null, empty and blank texts have no runs and an
    empty collapsed form. There is a row for each row of `docs`, repeated ids included.
    """
    return docs.select("doc_id", runs_of("text", least).alias("found")).select("doc_id", "found.*")


def run_report(docs: DataFrame, least: int = 12) -> DataFrame:
    """The number of runs of each document, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the one that starts first counts, then the one with the smallest period; without runs its
    columns are null. `exponent_milli` says how often the period fits in the run, in thousandths.
    """
    top = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return collapse_runs(docs, least).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.concat(lines, F.when(F.size("runs") > 0, "\n").otherwise("")).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
