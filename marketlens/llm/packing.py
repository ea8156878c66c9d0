"""Pack tokenised documents into sequences of fixed capacity, wasting as little as possible.

Lengths are whole numbers up to the capacity, so how many pieces there are of
each length says all that packing needs to know. This table has at most
``capacity`` rows whatever the size of the corpus. Bin completion works on it:
take the largest length left, enumerate the undominated fillings of the room
beside it, and use the one that wastes least for as many sequences as the
counts allow. This best-fit descent, or one that takes the largest lengths
first if it needs fewer sequences, is the incumbent. Further descents branch
at other fillings, and stop once their waste rules out a saving.

The plan says which ranks of a length go where. Pieces get their rank within
their length from distributed counts, so no task ever sees all of them.

Defined results: a null text is empty and still gives the end token. Repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import text_slices
from marketlens.session import materialize

MAX_CACHED = 600_000


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers.

    For tokenizers that drop white space, split letters from other characters,
    ignore the case of A-Z and close each word with an end-of-word suffix.
    Each stretch between blanks is encoded once and remembered. Most are a word
    of letters, perhaps with a comma or stop after it; such words are encoded
    many at a time, as one text that is cut where words end.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        suffix = model.get("end_of_word_suffix") or None
        self.ends_word = np.zeros(max(model["vocab"].values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in model["vocab"].items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _encode_each(self, pieces: list[str]) -> list[bytes]:
        return [np.array(found.ids, dtype="<u4").tobytes() for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        cuts = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(cuts) != len(words):  # some letters come apart when normalised
            return self._encode_each(words)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]

    def _learn(self, new: list[str]) -> None:
        split, others = [], []
        for piece in new:
            word, tail = (piece[:-1], piece[-1]) if piece[-1:] in (",", ".") else (piece, "")
            # A mark that comes off the last letter belongs with the comma, so such words aren't split.
            if word.isalpha() and (not tail or unicodedata.normalize("NFC", word.lower())[-1].isalpha()):
                split.append((piece, word.lower() if word.isascii() else word, tail))
            else:
                others.append(piece)
        words = list({word for _, word, _ in split} - self.words.keys())
        for encode, some, known in ((self._encode_words, words, self.words), (self._encode_each, others, self.known)):
            for start in range(0, len(some), 10_000):
                part = some[start:start + 10_000]
                known.update(zip(part, encode(part)))
        tails = dict(zip(("", ",", "."), self._encode_each(["", ",", "."])))
        self.known.update((piece, self.words[word] + tails[tail]) for piece, word, tail in split)

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > MAX_CACHED:
            self.known.clear()
            self.words.clear()
        self._learn(list(set().union(*split) - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """One encoder for each Python worker, which serves many tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]


PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids_crc32 long"


def _pieces(definition: str, capacity: int, end_id: int, with_ids: bool) -> Callable:
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in text_slices(batches, max_bytes=1 << 22):
            rows: list[tuple] = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encode([t or "" for t in batch["text"].to_pylist()])):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece), piece if with_ids else None))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            width = len(names) if with_ids else len(names) - 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in list(zip(zip(*rows), kinds))[:width]], names[:width])
    return run


def fillings(available: np.ndarray, room: int, most: int = 8, nodes: int = 400) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with the lengths in ``available`` (counts by length), least waste first.

    A filling is dominated if larger pieces would do for some of its own, so
    larger ones are tried first and every filling is taken until nothing fits.
    """
    exact = [(room,)] if room < len(available) and available[room] else []
    if exact or room <= 0:
        return exact or [()]
    lengths = np.flatnonzero(available[:room + 1])[::-1]
    if not len(lengths):
        return [()]
    rest = room - lengths
    pair = lengths[(rest > 0) & (rest <= lengths) & (available[np.minimum(rest, lengths)] > np.where(rest == lengths, 1, 0))]
    if len(pair):
        return [(int(a), int(room - a)) for a in pair[:most]]
    found: list[tuple[int, tuple[int, ...]]] = []
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
    best = room + 1
    while stack and nodes and best:
        nodes -= 1
        at, left, taken = stack.pop()
        at = max(at, int(np.searchsorted(-lengths, -left)))
        if at == len(lengths):
            if not _dominated(taken, left, lengths, available):
                found.append((left, taken))
                best = min(best, left)
            continue
        length = int(lengths[at])
        times = min(left // length, int(available[length]))
        # As many as fit are tried first; one less makes room for shorter lengths.
        stack += [(at + 1, left - k * length, taken + (length,) * k) for k in ((times - 1, times) if times else (0,))]
    return [taken for _, taken in sorted(found, key=lambda f: (f[0], len(f[1])))[:most]] or largest_first(available, room)


def _dominated(taken: tuple[int, ...], left: int, lengths: np.ndarray, available: np.ndarray) -> bool:
    """Whether a larger piece that is still there could take the place of one of ``taken``."""
    for length in set(taken) if left else ():
        larger = lengths[(lengths > length) & (lengths <= length + left)]
        if any(available[n] > taken.count(int(n)) for n in larger):
            return True
    return False


def largest_first(available: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """The filling that takes the largest length that fits, again and again."""
    taken, left = [], available.copy()
    while room > 0 and len(lengths := np.flatnonzero(left[:room + 1])):
        times = min(int(left[lengths[-1]]), room // int(lengths[-1]))
        taken += [int(lengths[-1])] * times
        left[lengths[-1]] = 0
        room -= times * int(lengths[-1])
    return [tuple(taken)]


class Plan(NamedTuple):
    """Runs of equally filled sequences: (pieces' lengths, number of sequences)."""

    runs: list[tuple[tuple[int, ...], int]]
    sequences: int


def _descend(counts: np.ndarray, capacity: int, spare: int, branch_at: int,
             ways: Callable = fillings) -> tuple[Plan | None, int]:
    """One descent; None once it wastes more than ``spare``. Takes the second filling at the ``branch_at``-th choice."""
    counts, runs, total, waste, choices = counts.copy(), [], 0, 0, 0
    largest = capacity
    while True:
        while largest and not counts[largest]:
            largest -= 1
        if not largest:
            return Plan(runs, total), choices
        counts[largest] -= 1
        options = ways(counts, capacity - largest)
        counts[largest] += 1
        choices += len(options) > 1
        taken = options[1] if len(options) > 1 and choices == branch_at else options[0]
        pieces = (largest, *taken)
        kinds, times = np.unique(pieces, return_counts=True)
        repeat = int((counts[kinds] // times).min())
        counts[kinds] -= repeat * times
        runs.append((pieces, repeat))
        total += repeat
        waste += repeat * (capacity - sum(pieces))
        if counts.any() and waste > spare:
            return None, choices


def plan_packing(counts: np.ndarray, capacity: int, descents: int = 12) -> Plan:
    """``counts[n]``: pieces of length n, up to ``capacity``. Few sequences, often the least possible."""
    counts = counts.astype(np.int64)
    tokens = int((counts * np.arange(len(counts))).sum())
    least = -(-tokens // capacity)
    any_waste = (len(counts) + tokens) * capacity
    best, choices = _descend(counts, capacity, any_waste, 0)
    if best.sequences > least:
        best = min(best, _descend(counts, capacity, any_waste, 0, largest_first)[0], key=lambda p: p.sequences)
    for k in range(1, descents):
        if best.sequences <= least or not choices:
            break
        spare = (best.sequences - 1) * capacity - tokens  # more waste can't save a sequence
        other, _ = _descend(counts, capacity, spare, 1 + (k - 1) * max(1, choices // descents))
        if other and other.sequences < best.sequences:
            best = other
    return best


def plan_slots(plan: Plan) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces of each length go by rank."""
    taken: dict[int, int] = {}
    slots, sequence = [], 0
    for pieces, repeat in plan.runs:
        offset = 0
        for length in pieces:
            slots.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + repeat
            offset += length
        sequence += repeat
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)


def _placed(slots: np.ndarray) -> Callable:
    rank_bits = np.int64(45)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (slots[:, 0] << rank_bits) + slots[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << rank_bits) + rank, side="right") - 1
            columns = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(slots[at, 2] + rank - slots[at, 1]), pa.array(slots[at, 3])],
                [*columns, "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   with_ids: bool = False, bucket_rows: int = 50_000) -> DataFrame:
    """Pieces of the documents with their place: sequence_id and offset.

    A document is its token ids and then ``end_id``. Only documents longer
    than ``capacity`` are cut. ``with_ids`` adds the ids of each piece as
    little-endian 32-bit integers. ``tokenizer_path`` is read where the
    program starts, not by the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    schema = PIECE_SCHEMA + (", ids binary" if with_ids else "")
    pieces = materialize(docs.select(F.col("doc_id").cast("long"), "text")
                         .mapInArrow(_pieces(definition, capacity, end_id, with_ids), schema))
    buckets = max(1, -(-pieces.count() // bucket_rows))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    counts = materialize(pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("pieces")))

    by_length = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).toLocalIterator():
        by_length[row["length"]] = row["pieces"]
    slots = plan_slots(plan_packing(by_length, capacity))

    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "bucket", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.join(offsets, ["length", "bucket"])
              .withColumn("rank", F.col("before") + F.row_number().over(own) - 1)
              .select(*[c.split()[0] for c in schema.split(", ")], "rank"))
    return ranked.mapInArrow(_placed(slots), schema + ", sequence_id long, offset long")
