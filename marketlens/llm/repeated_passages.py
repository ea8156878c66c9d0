"""Remove passages that already stand in an earlier document or earlier in the same one.

A window is ``window`` consecutive words. Every word of a window that also
starts earlier (in a document with a smaller id, or before it in the same
document) is removed. Windows are judged on the texts as given.

Each window has a seed: the least hash among its shorter word runs. Equal
windows share a seed wherever they stand, and neighbouring windows mostly share
one too, so there are few seeds to count. Only windows whose seed occurs more
than once can be repeats. These meet by their own 64-bit hash, and the first
place of each stays.

Each task first settles the repeats among its own documents, and passes on
only the first of them. A passage that a third of all documents share thus
gives one row for each task, not one for each document. The windows at its
edges share its seeds but differ, so they spread over all tasks.

Defined results: words are separated by ASCII white space; a null text has
none. A null document id counts below all others. Rows that repeat a document
id are the same document: windows that start at the same word in them do not
remove each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import flat_text, mark_among, text_key, text_slices
from marketlens.llm.words import WHITE_SPACE, WordHasher, mix, ngram_hashes

LEAST_ID = np.iinfo(np.int64).min
SPOT_SCHEMA = "seed long, doc_id long, text_key long, start int, length int, settled boolean, keys array<long>"


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _later(keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows repeat an earlier one, if sorted by document and start."""
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    source = first[inverse]
    return (doc[source] != doc) | (start[source] != start)


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs over which all columns stay equal."""
    if not len(columns[0]):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    change = np.zeros(len(columns[0]) - 1, dtype=bool)
    for c in columns:
        change |= c[1:] != c[:-1]
    starts = np.concatenate([[0], np.flatnonzero(change) + 1])
    return starts, np.append(starts[1:], len(columns[0]))


def _seeds(window: int, seed_words: int) -> Callable:
    """Count the places of each seed; neighbouring windows with one seed are one place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE, fold_case=False)
        for batch in text_slices(batches):
            words = hasher.words(*flat_text(batch["text"]))
            if len(words.hashes) < window:
                continue
            row = np.repeat(np.arange(len(batch)), np.diff(words.first))
            whole = row[:len(row) - window + 1] == row[window - 1:]
            seeds = _rolling_min(ngram_hashes(words.hashes, seed_words), window - seed_words + 1)[whole]
            found, n = np.unique(seeds[_runs(row[:len(whole)][whole], seeds)[0]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["seed", "n"])
    return run


def _block_spots(docs: list[tuple[int, int, np.ndarray]], window: int, seed_words: int) -> pa.RecordBatch:
    """Seeds with the hashes of the windows around them, and repeats within the block, which are settled."""
    docs.sort(key=lambda d: d[:2])
    lengths = np.array([len(d[2]) for d in docs])
    hashes = np.concatenate([d[2] for d in docs])
    begin = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(docs)), lengths - window + 1)
    start = np.arange(len(row)) - np.repeat(np.cumsum(lengths - window + 1) - (lengths - window + 1), lengths - window + 1)
    at = begin[row] + start
    seeds = _rolling_min(ngram_hashes(hashes, seed_words), window - seed_words + 1)[at]
    keys = ngram_hashes(hashes, window)[at]
    ids, texts = (np.array([d[k] for d in docs], dtype=np.int64) for k in (0, 1))
    repeated = _later(keys, ids[row], start)

    low, high = _runs(row, repeated, np.where(repeated, np.uint64(0), seeds))
    settled = repeated[low]
    # Settled repeats need no meeting; one hash of their own place spreads them over the tasks.
    first = np.zeros(len(row), dtype=bool)
    first[low] = True
    spread = mix(ids[row].astype(np.uint64) + start.astype(np.uint64))
    sent = np.where(repeated, spread, keys)[first | ~repeated].view(np.int64)
    ends = np.concatenate([[0], np.cumsum(np.where(settled, 1, high - low))]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(seeds[low].view(np.int64)), pa.array(ids[row[low]]), pa.array(texts[row[low]]), pa.array(start[low].astype(np.int32)),
         pa.array(np.where(settled, high - low, 1).astype(np.int32)), pa.array(settled), pa.ListArray.from_arrays(pa.array(ends), pa.array(sent))],
        ["seed", "doc_id", "text_key", "start", "length", "settled", "keys"])


def _spots(window: int, seed_words: int, block_words: int = 1 << 20) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, docs, held = WordHasher(WHITE_SPACE, fold_case=False), [], 0
        for batch in text_slices(batches):
            words = hasher.words(*flat_text(batch["text"]))
            for i, (doc, key) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist())):
                own = words.hashes[words.first[i]:words.first[i + 1]]
                if len(own) >= window:
                    docs.append((LEAST_ID if doc is None else doc, key, own))
                    held += len(own)
            if held >= block_words:
                yield _block_spots(docs, window, seed_words)
                docs, held = [], 0
        if docs:
            yield _block_spots(docs, window, seed_words)
    return run


def meeting_windows(docs: DataFrame, window: int, seed_words: int) -> DataFrame:
    """Windows that may be repeats, by ``key``, and runs of ``length`` windows that are ``settled`` repeats."""
    seeds = docs.select("text").mapInArrow(_seeds(window, seed_words), "seed long, n long")
    shared = seeds.groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1")
    spots = (docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
             .mapInArrow(_spots(window, seed_words), SPOT_SCHEMA))
    return (mark_among(spots, "seed", shared).where("settled or among")
            .select("doc_id", "text_key", "start", "length", "settled", F.posexplode("keys").alias("at", "key"))
            .select("key", "doc_id", "text_key", (F.col("start") + F.col("at")).alias("start"), "length", "settled"))


def repeated_spans(docs: DataFrame, window: int = 20, seed_words: int = 10) -> DataFrame:
    """Per document with repeats: ``spans`` (start, length), runs of windows that also start earlier."""
    # Rows of the same place share a rank, so they do not remove each other.
    place = F.rank().over(Window.partitionBy("key", "settled").orderBy("doc_id", "start"))
    return (meeting_windows(docs, window, seed_words).withColumn("place", place).where("settled or place > 1")
            .groupBy(F.when(F.col("doc_id") != LEAST_ID, F.col("doc_id")).alias("doc_id"), "text_key")
            .agg(F.collect_list(F.struct("start", "length")).alias("spans")))


def _cut(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 23):
            texts, words_in, words_out = [], [], []
            spans = batch["spans"].flatten()
            starts, lengths = (pc.struct_field(spans, name).to_numpy() for name in ("start", "length"))
            stops = np.cumsum(pc.fill_null(pc.list_value_length(batch["spans"]), 0).to_numpy(zero_copy_only=False)).tolist()
            for text, a, b in zip(batch["text"].to_pylist(), [0, *stops], stops):
                words = (text or "").encode().split()  # splits at ASCII white space only
                words_in.append(len(words))
                if a < b:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, starts[a:b], 1)
                    np.add.at(edges, starts[a:b] + lengths[a:b] + window - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                words_out.append(len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words_in, pa.int64()), pa.array([a - b for a, b in zip(words_in, words_out)], pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])
    return run


def drop_repeated_passages(docs: DataFrame, window: int = 20, seed_words: int = 10) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_words``, ``n_removed`` and ``text``, the kept words joined by spaces."""
    spans = repeated_spans(docs, window, seed_words).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key")), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, text string"))
