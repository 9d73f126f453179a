"""Finding and collapsing periodic runs: stretches in which the same words repeat over and over.

The words of a batch of texts are compressed with Re-Pair. In rounds, every pair
of neighbouring symbols that is more frequent than the pairs it overlaps becomes
a new symbol, until each text is one symbol. A run lies whole in some symbol and
crosses the boundary between its two halves in the smallest such symbol. So each
distinct symbol is searched once, at its boundary only, and what is found there
holds at every place where the symbol stands. Intervals that lie in longer ones
of the same period are merged into them.

Texts are independent of each other, so Spark spreads them without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.llm.words import mix, text_slices
from gagetrail.session import ship_package

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Periods up to this many words are tried on all symbols of a batch at once.
SHORT = 64
RUNS = "array<struct<start: long, length: long, period: long>>"


def compress(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The symbols that Re-Pair makes of the texts ``ids[first[i]:first[i + 1]]``.

    Returns the length of each symbol's left half and its whole length, and, for
    every place where a symbol stands, the symbol and its first word.
    """
    symbol, at = ids.astype(np.int64), np.arange(len(ids))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    sizes = [np.ones(int(ids.max(initial=-1)) + 1, np.int64)]
    halves, symbols, places = [np.zeros_like(sizes[0])], [], []
    known = len(sizes[0])
    while len(symbol):
        inside = np.append(text[1:] == text[:-1], False)
        alone = ~inside & ~np.append(False, inside[:-1])
        symbol, at, text, inside = symbol[~alone], at[~alone], text[~alone], inside[~alone]
        i = np.flatnonzero(inside)
        if not len(i):
            break
        pairs, which, counts = np.unique(symbol[i] * known + symbol[i + 1], return_inverse=True, return_counts=True)
        # More frequent pairs go first; among equals any order will do that is the same everywhere.
        class_of = np.frexp(counts.astype(float))[1].astype(np.uint64)
        rank = (class_of << np.uint64(56)) | (mix(pairs.view(np.uint64)) >> np.uint64(8))
        priority = np.zeros(len(symbol) + 1, np.uint64)
        priority[i] = rank[which]
        before = np.append(np.uint64(0), priority[:-2])
        here, after = priority[:-1], priority[1:]
        # In a row of equal pairs, such as a word repeated, every other one is taken.
        starts = np.flatnonzero(here != before)
        offset = np.arange(len(here)) - np.repeat(starts, np.diff(np.append(starts, len(here)))) if len(starts) else np.arange(len(here))
        taken = np.flatnonzero(inside & (here >= before) & (here >= after) & (offset % 2 == 0))
        own = np.zeros(len(symbol), np.int64)
        own[i] = which
        made, name = np.unique(own[taken], return_inverse=True)
        size = np.concatenate(sizes) if len(sizes) > 1 else sizes[0]
        sizes = [size, size[pairs[made] // known] + size[pairs[made] % known]]
        halves.append(size[pairs[made] // known])
        symbol[taken] = known + name
        known += len(made)
        symbols.append(symbol[taken])
        places.append(at[taken])
        keep = np.ones(len(symbol), bool)
        keep[taken + 1] = False
        symbol, at, text = symbol[keep], at[keep], text[keep]
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return join(halves), join(sizes), join(symbols), join(places)


def extent(ids: np.ndarray, low: int, high: int, at: int, period: int) -> tuple[int, int]:
    """The stretch around ``at`` within ``low`` to ``high`` whose words equal those one period later, with that period."""
    end = at
    step = 64
    while end < high - period:
        to = min(end + step, high - period)
        differ = np.flatnonzero(ids[end:to] != ids[end + period:to + period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = to, step * 4
    start, step = at, 64
    while start > low:
        to = max(start - step, low)
        differ = np.flatnonzero(ids[to:start] != ids[to + period:start + period])
        if len(differ):
            start = to + int(differ[-1]) + 1
            break
        start, step = to, step * 4
    return start, end + period


def likely(ids: np.ndarray, low, middle, high, period) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers from which to look for runs of a period at a symbol's boundary, and whether one can be there.

    Takes many symbols and one period, or one symbol and many periods. A run that
    crosses the boundary has two periods on one side of it at least, and its words
    equal those one period later on most of its length.
    """
    far = np.maximum((np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period - 1) // 2, 1)

    def equal(i):
        inside = (i >= low) & (i + period < high)
        i = np.where(inside, i, low)
        return inside & (ids[i] == ids[np.minimum(i + period, high - 1)])

    for i in (middle + 0 * period, middle - 1 - period):
        yield i, equal(i) & (equal(i + far) | equal(i - far))


def boundary_runs(ids: np.ndarray, half: np.ndarray, size: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(symbol, start, end, period) of the runs at each symbol's boundary, counted from the symbol's first word.

    ``at`` is one place where each symbol stands. Short periods are tried on all
    symbols at once, and all longer ones on one long symbol after the other.
    """
    found = []

    def look(symbol: int, i: int, period: int) -> bool:
        """Note the run around word ``i``; true if all of the symbol has this period, so that no other run fits in it."""
        low, high = int(at[symbol]), int(at[symbol] + size[symbol])
        start, end = extent(ids, low, high, i, period)
        if end - start < max(LEAST_WORDS, LEAST_PERIODS * period):
            return False
        found.append((symbol, start - low, end - low, period))
        return end - start == high - low

    order = np.argsort(-size, kind="stable")
    for period in range(1, SHORT + 1):
        order = order[: np.searchsorted(-size[order], -max(LEAST_WORDS, LEAST_PERIODS * period), "right")]
        if not len(order):
            break
        low = at[order]
        covered = np.zeros(len(order), bool)
        for i, here in likely(ids, low, low + half[order], low + size[order], period):
            for k in np.flatnonzero(here & ~covered):
                covered[k] = look(int(order[k]), int(i[k]), period)
        order = order[~covered]
    for symbol in order[size[order] >= LEAST_PERIODS * (SHORT + 1)].tolist():
        low, periods = at[symbol], np.arange(SHORT + 1, size[symbol] // LEAST_PERIODS + 1)
        both = [(periods[here], i[here]) for i, here in likely(ids, low, low + half[symbol], low + size[symbol], periods)]
        for period, i in sorted(zip(*(np.concatenate(x).tolist() for x in zip(*both)))):
            if look(symbol, i, period):
                break
    return found


def runs_of(ids: np.ndarray, first: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text that has any, in order."""
    half, size, symbols, places = compress(ids, first)
    at = np.zeros(len(size), np.int64)
    at[symbols] = places
    found = boundary_runs(ids, half, size, at)
    if not found:
        return {}
    found = np.array(sorted(found))
    order = np.argsort(symbols, kind="stable")
    begin, end = (np.searchsorted(symbols[order], found[:, 0], side) for side in ("left", "right"))
    which = np.repeat(np.arange(len(found)), end - begin)
    own = np.arange(len(which)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[which]
    place = places[order][own]
    start, stop, period = place + found[which, 1], place + found[which, 2], found[which, 3]
    text = np.searchsorted(first, start, "right") - 1
    order = np.lexsort((-stop, start, period, text))
    smallest: dict[tuple[int, int, int], int] = {}
    last = None
    for t, p, s, e in zip(*(x[order].tolist() for x in (text, period, start, stop))):
        if last is None or last[:2] != (t, p) or e > last[2]:  # not inside the one before
            last = (t, p, e)
            smallest.setdefault((t, s, e), p)  # a multiple of the period gives the same interval later
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for (t, s, e), p in sorted(smallest.items(), key=lambda x: (x[0][0], x[0][1], x[1])):
        runs.setdefault(t, []).append((s - int(first[t]), e - s, p))
    return runs


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its periodic ``runs``, and its ``text`` with one period left of each.

    A run is a stretch of words with a smallest period q (words q apart are
    equal) of at least six words and four periods that no neighbouring word
    extends. ``runs`` has the number of its first word (from 0), its length and
    its period, by start, then period. A word goes if any run holds it after that
    run's first period; the words left are joined by one space. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. Words are separated by ASCII
    white space. A null, empty or blank text has no words and no runs; rows that
    repeat a ``doc_id``, or have none, are judged like all others.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = [x.split() if x else [] for x in part.column("text").cast(pa.binary()).to_pylist()]
            first = np.append(0, np.cumsum([len(x) for x in words]))
            ids = pa.array(chain.from_iterable(words), pa.large_binary()).dictionary_encode().indices.to_numpy()
            found = runs_of(ids, first)
            for i, runs in found.items():
                keep = np.ones(len(words[i]), bool)
                for start, length, period in runs:
                    keep[start + period: start + length] = False
                words[i] = [words[i][k] for k in np.flatnonzero(keep)]
            spans = [[{"start": s, "length": n, "period": p} for s, n, p in found.get(i, ())] for i in range(len(part))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)),
                 pa.array(spans, pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))),
                 pa.array([b" ".join(x) for x in words], pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, runs {RUNS}, text string")
