"""Column builders and Arrow helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import materialize


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case.

    ``lower`` does exactly that on pure ASCII and is much faster than
    ``translate``, which the rest of the texts go through.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_key(text: str = "text") -> Column:
    """Tells apart rows that share a document id but not their text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores added as no column of ``df`` has."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def mark_among(rows: DataFrame, key: str, keys: DataFrame, bits: int = 1 << 28) -> DataFrame:
    """``rows`` with the column ``among``: true where ``key`` (long) is in the same column of ``keys``, and for a few others.

    Every task gets the keys as a table of at most ``bits`` bits, so ``rows``
    stay where they are. More keys than that mark more of the others.
    """
    slot = F.pmod(F.col(key), F.lit(bits))
    cell, place = F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    cells = materialize(keys.groupBy(cell.alias("_cell")).agg(F.bit_or(one).alias("_bits")))
    return (rows.join(F.broadcast(cells), cell == F.col("_cell"), "left")
            .select(*rows.columns, F.coalesce(F.getbit("_bits", place) == 1, F.lit(False)).alias("among")))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of text.

    Working arrays take several times the text's size, so their memory follows
    this bound and the longest single document, not the batch size.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            limit = (ends[start - 1] if start else 0) + max_bytes
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Counts:
    """How often each of some numbers was counted, from many parts."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = self.distinct = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Parts wait until they hold half as many numbers as were found so far, so memory follows the distinct ones."""
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > max(self.distinct // 2, 1 << 19):
            self.parts = [self.total()]
            self.waiting, self.distinct = 0, len(self.parts[0][0])

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and the rows' bounds in them."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    flat = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]]
    return flat, bounds - bounds[0]


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows with equal keys, from rows sorted by them; keys are integers without nulls."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        if held and not np.array_equal(values[:, 0], last):
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for cut in cuts.tolist():
            yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
            held, start = [], cut
        held.append(batch.slice(start))
        last = values[:, -1]
    if held:
        yield pa.Table.from_batches(held)
