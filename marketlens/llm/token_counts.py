"""Count the tokens that a byte-level BPE tokenizer gives for each text.

Texts are cut before each blank that starts a word, where no token can cross,
and the count of every such stretch is remembered. New stretches are split
into pre-tokens, which lie end to end in one array of symbols. In each round,
every pre-token merges all places of its own lowest-ranked pair at once; those
without a pair left are done, and their count is the number of symbols left.
Very long pre-tokens have thousands of rounds. Each gets a list of the places
of every rank, so that a round touches only the places that it merges.

Defined results: a null text is empty and has no tokens. Special tokens that a
text spells out count as one token, as the tokenizers library does by default.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import text_slices

SPACE = r"\t-\r \x85\xa0  -     　"
#: How text is split before merging; the usual pattern with white space spelled out.
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A blank that does not start a word; in texts without one, every blank does.
LOOSE_BLANK = regex.compile(rf" (?![^{SPACE}])")
WORD_BLANK = regex.compile(rf" (?=[^{SPACE}])")
NO_PAIR = np.iinfo(np.int64).max
MAX_CACHED = 1_000_000
#: Pre-tokens of more bytes are merged one by one.
LONG_PRE_TOKEN = 512


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it prints, else one from 256 on."""
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printing else chr(next(others)) for b in range(256)]


class PairMerger:
    """The merge table as sorted arrays, applied to many pre-tokens at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.rank_of = dict(zip(self.keys.tolist(), self.ranks.tolist()))
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.of_byte = np.array([vocabulary[c] for c in byte_symbols()], dtype=np.int64)

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        keys = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        ranks = np.full(len(symbols), NO_PAIR)
        ranks[:-1] = np.where((self.keys[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], NO_PAIR)
        return ranks

    def count_long(self, pre_token: bytes) -> int:
        """Tokens of one pre-token, in time that hardly grows faster than its length."""
        found = self.of_byte[np.frombuffer(pre_token, dtype=np.uint8)]
        ranks = self._pair_ranks(found, np.zeros(len(found), dtype=np.int8))
        order = np.argsort(ranks, kind="stable")
        order = order[ranks[order] != NO_PAIR]
        kinds, first = np.unique(ranks[order], return_index=True)
        places = {rank: part.tolist() for rank, part in zip(kinds.tolist(), np.split(order, first[1:]))}
        symbols, ranks = array("q", found.tobytes()), array("q", ranks.tobytes())
        n = left = len(symbols)
        before, after = array("q", range(-1, n - 1)), array("q", range(1, n + 1))
        rounds = list(places)
        heapq.heapify(rounds)
        while rounds:
            rank = heapq.heappop(rounds)
            for i in sorted(places.pop(rank)):
                if ranks[i] != rank:  # a neighbour has taken one of its symbols
                    continue
                gone = after[i]
                symbols[i], after[i], ranks[gone] = self.merged[rank], after[gone], NO_PAIR
                left -= 1
                if after[i] < n:
                    before[after[i]] = i
                for j in (before[i], i):
                    if j < 0:
                        continue
                    ranks[j] = self.rank_of.get(symbols[j] * self.size + symbols[after[j]], NO_PAIR) if after[j] < n else NO_PAIR
                    if ranks[j] != NO_PAIR:
                        if ranks[j] not in places:
                            places[ranks[j]] = []
                            heapq.heappush(rounds, ranks[j])
                        places[ranks[j]].append(j)
        return left

    def count(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Tokens of each pre-token; none of them empty."""
        long = np.array([len(p) > LONG_PRE_TOKEN for p in pre_tokens], dtype=bool)
        counts = np.zeros(len(pre_tokens), dtype=np.int64)
        counts[long] = [self.count_long(p) for p in pre_tokens if len(p) > LONG_PRE_TOKEN]
        if not long.all():
            counts[~long] = self._count_short([p for p in pre_tokens if len(p) <= LONG_PRE_TOKEN])
        return counts

    def _count_short(self, pre_tokens: list[bytes]) -> np.ndarray:
        lengths = np.array([len(p) for p in pre_tokens])
        symbols = self.of_byte[np.frombuffer(b"".join(pre_tokens), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pre_tokens)), lengths)
        counts = np.ones(len(pre_tokens), dtype=np.int64)
        while len(symbols):
            ranks = self._pair_ranks(symbols, owner)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(ranks, starts)
            counts[owner[starts]] = sizes
            lowest = np.repeat(lowest, sizes)
            active = lowest != NO_PAIR
            merge = active & (ranks == lowest)
            # Of overlapping places, as in "aaa", every other one merges, from the left.
            places = np.flatnonzero(merge)
            new = np.concatenate([[True], np.diff(places) > 1])
            odd = (places - places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]) % 2 == 1 if len(places) else new[:0]
            places = places[~odd] if len(places) else places
            symbols[places] = self.merged[ranks[places]]
            active[places + 1] = False
            symbols, owner = symbols[active], owner[active]
        return counts


class TokenCounter:
    """Counts tokens of texts for one tokenizer definition, the JSON text of its file."""

    def __init__(self, definition: str) -> None:
        made = json.loads(definition)
        self.merger = PairMerger(made["model"]["vocab"], made["model"]["merges"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in made["added_tokens"]) or r"(?!)")
        self.first: dict[str, int] = {"": 0}
        self.after_blank: dict[str, int] = {}

    def _learn(self, known: dict[str, int], new: list[str], prefix: str) -> None:
        if len(known) > MAX_CACHED:
            known.clear()
            new = [*new, ""] if not prefix else new
        split = [[p.encode() for p in PRE_TOKEN.findall(prefix + piece)] for piece in new]
        distinct = list({p for parts in split for p in parts})
        counts = dict(zip(distinct, self.merger.count(distinct).tolist())) if distinct else {}
        known.update(zip(new, (sum(map(counts.__getitem__, parts)) for parts in split)))

    def count(self, texts: list[str]) -> list[int]:
        plain, owner, counts = [], [], [0] * len(texts)
        for i, text in enumerate(texts):
            parts = self.special.split(text)
            counts[i] = len(parts) - 1
            plain += parts
            owner += [i] * len(parts)
        split = [WORD_BLANK.split(p) if LOOSE_BLANK.search(p) else p.split(" ") for p in plain]
        heads = {p[0] for p in split}
        tails = set().union(*(p[1:] for p in split))
        self._learn(self.first, list(heads - self.first.keys()), "")
        if missing := heads - self.first.keys():
            self._learn(self.first, list(missing), "")
        self._learn(self.after_blank, list(tails - self.after_blank.keys()), " ")
        if missing := tails - self.after_blank.keys():
            self._learn(self.after_blank, list(missing), " ")
        for i, pieces in zip(owner, split):
            counts[i] += self.first[pieces[0]] + sum(map(self.after_blank.__getitem__, pieces[1:]))
        return counts


_counters: dict[int, TokenCounter] = {}


def counter(definition: str) -> TokenCounter:
    """One counter for each Python worker, which serves many tasks."""
    key = hash(definition)
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(definition)
    return _counters[key]


def _counts(definition: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(definition).count
        for batch in text_slices(batches, max_bytes=1 << 22):
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(count(texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_path``: a tokenizers JSON file with a byte-level BPE model. It
    is read where the program starts, not by the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _counts(definition), "doc_id long, n_bytes long, n_tokens long")
