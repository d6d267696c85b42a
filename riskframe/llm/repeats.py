"""Stretches of a text in which the same words come round again and again.

A run is found by its blocks. Blocks of a power of two of words, each half a
block after the one before, are looked up in the suffix array of their text: a
wavelet tree over it gives a block's next occurrence. Occurrences that close
together lie in a progression, whose step is a candidate period. Neighbouring
blocks with the same step are one run, which then grows word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The smallest block serves all periods up to its length.
SMALLEST = 4
#: Texts are searched together until they hold so many words.
TOGETHER = 200_000


class WaveletTree:
    """Numbers from 0 on, bit by bit: where each bit sends the numbers before a place."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers in places ``low`` to ``high`` (without it) are smaller than ``limit``."""
        top = 1 << (self.levels[0][0] + 1 if self.levels else 0)
        count = np.where(limit >= top, high - low, 0)
        for bit, zeros in self.levels:
            one, at, to = (limit >> bit) & 1 == 1, zeros[low], zeros[high]
            count += np.where(one & (limit < top), to - at, 0)
            low, high = np.where(one, zeros[-1] + low - at, at), np.where(one, zeros[-1] + high - to, to)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number in those places that ``k`` others precede in order of size."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            at, to = zeros[low], zeros[high]
            one = k >= to - at
            value += np.where(one, 1 << bit, 0)
            k = np.where(one, k - (to - at), k)
            low, high = np.where(one, zeros[-1] + low - at, at), np.where(one, zeros[-1] + high - to, to)
        return value


def _blocks(words: np.ndarray, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated blocks, and the part of the suffix array that decides where they occur next.

    Sorts all places by ever longer stretches of words from there on. Returns
    one row per block (start, length, and from where to where the array has its
    occurrences), the array's repeated places, and where in the array those are.
    """
    n, ends, lengths = len(words), starts[1:][text], np.diff(starts)
    keys = text * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(keys, kind="stable")
    rank, open_, keys, length = np.empty(n, np.int64), np.arange(n), keys[order], 1
    found, repeated = [np.zeros((0, 4), np.int64)], None
    while True:
        new = np.ones(len(open_), bool)
        new[1:] = keys[1:] != keys[:-1]
        group, sizes = np.cumsum(new) - 1, np.diff(np.append(np.flatnonzero(new), len(open_)))
        first, sizes = open_[new][group], sizes[group]
        places = order[open_]
        rank[places] = first
        # blocks longer than the smallest serve periods over half their length, and a run has four of these
        several = (sizes > 1) & (lengths[text[places]] > (2 * length if length > SMALLEST else SMALLEST))
        open_, places, first, sizes = open_[several], places[several], first[several], sizes[several]
        if length == SMALLEST:
            repeated = open_
        if length >= SMALLEST:
            at = ((places - starts[text[places]]) % (length // 2) == 0) & (places + length <= ends[places])
            found.append(np.stack([places[at], np.full(at.sum(), length), first[at], (first + sizes)[at]], 1))
        if not len(open_):
            break
        after = places + length
        keys = first * (n + 1) + np.where(after < ends[places], rank[np.minimum(after, n - 1)] + 1, 0)
        sort = np.argsort(keys, kind="stable")
        order[open_], keys, length = places[sort], keys[sort], 2 * length
    repeated = np.zeros(0, np.int64) if repeated is None else repeated
    return np.concatenate(found), order[repeated], repeated


def _equal(words: np.ndarray, place: np.ndarray, other: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``place`` on equal those from ``other`` on, going by ``step``; at most ``room``."""
    count, live, width = np.zeros(len(place), np.int64), np.arange(len(place)), 4
    while len(live):
        ahead = count[live, None] + np.arange(width)
        inside = ahead < room[live, None]
        ahead = np.where(inside, ahead, 0) * step
        last = len(words) - 1
        same = inside & (words[np.clip(place[live, None] + ahead, 0, last)] == words[np.clip(other[live, None] + ahead, 0, last)])
        more = same.all(1)
        count[live] += np.where(more, width, same.argmin(1))
        live, width = live[more], 2 * width
    return count


def find_runs(words: np.ndarray, starts: np.ndarray, least: int = 6, times: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in several texts, in order of start, then period.

    ``words`` holds one number per word, text after text; text i begins at
    ``starts[i]`` and ends at ``starts[i + 1]``. A run is a stretch with a
    smallest period, as long as can be, of at least ``least`` words and ``times``
    periods (4 or more).
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    blocks, repeated, places = _blocks(words, text, starts)
    begin, length, low, high = blocks.T
    tree = WaveletTree(repeated - starts[text[repeated]])
    low, high, at = np.searchsorted(places, low), np.searchsorted(places, high), begin - starts[text[begin]]
    before = tree.below(low, high, at + 1)
    others = before < high - low
    begin, length, at = begin[others], length[others], at[others]
    period = tree.smallest(low[others], high[others], before[others]) - at
    near = (period <= length) & ((length == SMALLEST) | (2 * period > length))
    begin, length, period = begin[near], length[near], period[near]

    order = np.lexsort((begin, period))
    begin, length, period = begin[order], length[order], period[order]
    new = np.ones(len(begin), bool)
    new[1:] = (period[1:] != period[:-1]) | (text[begin[1:]] != text[begin[:-1]]) | (begin[1:] > begin[:-1] + length[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(begin) - 1) if len(begin) else np.zeros(0, np.int64)
    start, stop, period = begin[new], begin[last] + length[last] + period[last], period[new]
    top, end = starts[text[start]], starts[text[start] + 1]
    stop = stop + _equal(words, stop, stop - period, end - stop, 1)
    start = start - _equal(words, start - 1, start - 1 + period, start - top, -1)
    enough = stop - start >= np.maximum(least, times * period)
    start, stop, period = start[enough], stop[enough], period[enough]
    order = np.lexsort((period, start))
    return start[order], (stop - start)[order], period[order]


def _searched(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    numbers: defaultdict[bytes, int] = defaultdict(lambda: len(numbers))
    starts = np.cumsum([0] + [len(t) for t in texts])
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, starts[-1])
    start, length, period = find_runs(words, starts)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    dropped, cuts = np.cumsum(change[:-1]) > 0, np.searchsorted(start, starts)
    kept = []
    for i, text in enumerate(texts):
        if cuts[i] < cuts[i + 1]:
            text = [w for w, gone in zip(text, dropped[starts[i] : starts[i + 1]].tolist()) if not gone]
        kept.append(b" ".join(text))
    local = start - np.repeat(starts[:-1], np.diff(cuts))
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (local, length, period)], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(kept, pa.binary()).cast(pa.string())],
        ["doc_id", "runs", "collapsed"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row's whole text.

    Words end at ASCII white space. ``runs`` lists the ``start`` (word number
    from 0), ``length`` and ``period`` of every stretch of at least six words in
    which the same words come round four times or more. ``collapsed`` is the text
    with only the first round of each, its words joined by one space. Texts that
    are null or without words have no runs and collapse to an empty text.
    Repeated rows and null ids each keep a row of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                ids.append(doc_id)
                texts.append(text.as_py().split())
                held += len(texts[-1])
                if held > TOGETHER:
                    yield _searched(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield _searched(ids, texts)

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
