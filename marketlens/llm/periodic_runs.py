"""Find stretches of text that repeat a word sequence again and again, and collapse them.

A run is a longest stretch in which words ``period`` apart are equal. Words are
appended one by one. Whenever a block of 1, 2, 4, ... words is complete, a
catcher for it waits for the block to come again. With each appended word, the
last words are compared with the blocks that lie two to four block lengths
back, so a word costs two comparisons for each power of two. A block that comes
again at a distance of ``period`` belongs to a square (a sequence said twice)
or to a part of one. Squares with the same period that touch merge into a run,
which is then extended to its exact ends.

The comparisons of one block length need nothing from each other, so they are
made for all appended words of many texts at once, on hashes of the last words.
Time grows as n log n in a text's words, however repetitive it is, and memory
follows the longest text.

Defined results: words are separated by ASCII white space and compared as they
are. A null text has no words. Runs of different periods may overlap. Rows are
judged one by one, so repeated rows and null ids need no rule, and columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import flat_text, text_slices
from marketlens.llm.words import WHITE_SPACE, WordHasher, mix

RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs as word positions over all texts of a block, sorted by start and period."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray


class _Words(NamedTuple):
    """Words of the texts that are long enough for a block length: hashes, positions and each one's text bounds."""

    last: np.ndarray  # hash of the last ``block`` words up to each
    at: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def only(self, keep: np.ndarray) -> _Words:
        return self if keep.all() else _Words(*(column[keep] for column in self))


def _caught(words: _Words, block: int, back: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches over which complete blocks came again one after another: first word, end, period.

    ``back``: how many whole blocks lie between a block's end and the last words.
    """
    after = words.at - words.begin + 1
    over = after % block
    period = over + back * block
    index = np.arange(len(after))
    found = np.flatnonzero(after >= period + block)
    found = found[words.last[found] == words.last[index[found] - period[found]]]
    found = found[np.lexsort((found, period[found]))]
    new = np.ones(len(found) + 1, dtype=bool)
    new[1:-1] = (np.diff(found) != block) | (np.diff(period[found]) != 0) | (np.diff(words.begin[found]) != 0)
    first, last = found[new[:-1]], found[new[1:]]
    return words.at[first] - period[first] - block + 1, words.at[last] + 1, period[first]


def find_runs(hashes: np.ndarray, first: np.ndarray, least_exponent: int, least_length: int) -> Runs:
    """``hashes``: the words of all texts end to end; text r has the words first[r]..first[r + 1]."""
    sizes = np.diff(first)
    words = _Words(hashes, np.arange(len(hashes)), np.repeat(first[:-1], sizes), np.repeat(first[1:], sizes))
    known: dict[tuple[int, int], int] = {}
    cover = np.full(len(hashes), -1)  # the latest run found at each word
    runs: list[tuple[int, int, int]] = []

    def extend(low: int, high: int, period: int, begin: int, end: int, most: int) -> tuple[int, int]:
        """Ends of the run around low..high: it can't go on for a whole block, which would have been caught."""
        a = max(begin, low - most)
        differ = np.flatnonzero(hashes[a:low] != hashes[a + period:low + period])
        start = a + int(differ[-1]) + 1 if len(differ) else a
        b = min(end, high + most)
        differ = np.flatnonzero(hashes[high:b] != hashes[high - period:b - period])
        return start, high + int(differ[0]) if len(differ) else b

    block = 1
    while True:
        words = words.only(words.end - words.begin >= max(least_length, least_exponent * (2 * block if block > 1 else 1)))
        if not len(words.at):
            break
        made = len(runs)
        for back in (2, 3) if block > 1 else (1, 2, 3):
            low, high, period = _caught(words, block, back)
            # A run as long as asked for brings back this many blocks in a row.
            keep = (high - low - period) // block >= ((least_exponent - 1) * period - block) // block
            if made:  # multiples of a known period say nothing new
                start, stop, unit = np.array(runs[:made]).T
                of = cover[low]
                keep &= (of < 0) | (start[of] > low) | (stop[of] < high) | (period % unit[of] != 0)
            text = np.searchsorted(first, low[keep], side="right")
            for a, b, q, begin, end in zip(*(c.tolist() for c in (low[keep], high[keep], period[keep], first[text - 1], first[text]))):
                a, b = extend(a, b, q, begin, end, block)
                if b - a >= max(least_length, least_exponent * q) and q < known.get((a, b), q + 1):
                    known[a, b] = q
                    runs.append((a, b, q))
        for k in range(made, len(runs)):
            cover[runs[k][0]:runs[k][1]] = k
        longer = np.zeros_like(words.last)
        longer[block:] = mix(words.last[:-block] * _STEP + words.last[block:])
        words, block = words._replace(last=longer), 2 * block
    found = np.array(sorted((a, q, b) for (a, b), q in known.items()), dtype=np.int64).reshape(-1, 3)
    return Runs(found[:, 0], found[:, 2], found[:, 1])


def _collapsed(least_exponent: int, least_length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE, fold_case=False)
        for batch in text_slices(batches):
            words = hasher.words(*flat_text(batch["text"]))
            runs = find_runs(words.hashes, words.first, least_exponent, least_length)
            edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(edges, runs.start + runs.period, 1)
            np.add.at(edges, runs.stop, -1)
            stays = np.cumsum(edges[:-1]) == 0
            cuts = np.searchsorted(runs.start, words.first)
            texts = []
            for text, a, b, some in zip(batch["text"].to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist(), np.diff(cuts).tolist()):
                parts = (text or "").encode().split()  # splits at ASCII white space only
                texts.append(b" ".join([parts[i] for i in np.flatnonzero(stays[a:b]).tolist()] if some else parts))
            starts = runs.start - np.repeat(words.first[:-1], np.diff(cuts))
            found = pa.StructArray.from_arrays(
                [pa.array(c) for c in (starts, runs.stop - runs.start, runs.period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), found),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])
    return run


def collapse_runs(docs: DataFrame, least_exponent: int = 4, least_length: int = 6) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its ``runs``, and ``text`` with one period left of each.

    Runs have at least ``least_length`` words and say their smallest period
    ``least_exponent`` times or more (2 finds all squares). They are sorted by
    start and period; ``start`` counts words from 0. A word that any run holds
    after its first period is dropped; the kept words are joined by blanks.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_collapsed(least_exponent, least_length), RUN_SCHEMA)
