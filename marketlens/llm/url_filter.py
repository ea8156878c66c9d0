"""Judge URLs by lists of host and path rules, through a cascade of Bloom filters.

A rule such as ``example.com/en/`` fits its host and all subdomains where the
path starts with the rule's. A URL thus has few keys that could be rules: each
suffix of its host with each prefix of its path that is as long as some
rule's. Whether a key is a rule is asked of the cascade. Its first level
encodes the rules; the second those other keys of the corpus that the first
lets through; the third the rules that the second lets through; and so on
until a level errs on nothing. The levels are built over all keys of the
corpus, so for these the answer is exact, without a join. A second cascade,
over the rules alone, tells blocking rules from allowing ones.

Defined results: a null URL, or one without ``://``, has an empty host and
path and fits no rule.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.words import mix
from marketlens.session import materialize


class BloomFilter(NamedTuple):
    """Bits for a set of 64-bit key hashes."""

    bits: np.ndarray
    size: int
    probes: int
    level: int

    @classmethod
    def of(cls, keys: np.ndarray, error: float, level: int) -> BloomFilter:
        size = max(64, math.ceil(len(keys) * -math.log(error) / math.log(2) ** 2))
        made = cls(np.zeros(size // 8 + 1, dtype=np.uint8), size, max(1, round(size / max(1, len(keys)) * math.log(2))) if len(keys) else 1, level)
        at = made._places(keys).ravel()
        np.bitwise_or.at(made.bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
        return made

    def _places(self, keys: np.ndarray) -> np.ndarray:
        first = mix(keys.view(np.uint64) + np.uint64(self.level * 2 + 1))
        steps = np.arange(min(self.probes, 16), dtype=np.uint64)[:, None]
        return (mix(first[None, :] + steps * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        at = self._places(keys)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=0)


def member(levels: list[BloomFilter], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level that stops it decides."""
    answer = np.full(len(keys), len(levels) % 2 == 1)
    open_ = np.arange(len(keys))
    for depth, level in enumerate(levels):
        passes = level.passes(keys[open_])
        answer[open_[~passes]] = depth % 2 == 1
        open_ = open_[passes]
    return answer


def cascade(listed: np.ndarray, others: int, passing: Callable[[BloomFilter], np.ndarray]) -> list[BloomFilter]:
    """Levels that tell ``listed`` keys from the other keys of a universe without error.

    ``others``: about how many there are; ``passing(first)``: those that the
    first level lets through. Its error rate is set so that they are fewer
    than the listed ones, however large the universe is.
    """
    if not len(listed):
        return []
    error = min(0.5, math.sqrt(0.5) * len(listed) / max(1, others))
    levels = [BloomFilter.of(listed, error, 0)]
    wrong, right = passing(levels[0]), listed
    while len(wrong):
        levels.append(BloomFilter.of(wrong, 0.5, len(levels)))
        wrong, right = right[levels[-1].passes(right)], wrong
    return levels


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path."""
    rest = F.when(F.instr(url, "://") > 0, F.call_function("substring", url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_keys(path_lengths: list[int], most_labels: int) -> Column:
    """All rules of up to ``most_labels`` labels that would fit ``host`` and ``path``, longest first."""
    labels = F.split("host", r"\.", -1)
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - (most_labels - 1)), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*[F.lit(n) for n in sorted(path_lengths, reverse=True)])
    paths = F.transform(F.filter(lengths, lambda n: n <= F.char_length("path")),
                        lambda n: F.call_function("substring", F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    return F.when(F.col("host") != "", F.array_sort(
        keys, lambda a, b: F.char_length(b) - F.char_length(a))).otherwise(F.array().cast("array<string>"))


def _hashes(spark: SparkSession, rules: Iterable[str]) -> np.ndarray:
    rows = spark.createDataFrame([(r,) for r in rules], "rule string").select(F.xxhash64("rule")).collect()
    return np.array(sorted({r[0] for r in rows}), dtype=np.int64)


def _passing(level: BloomFilter, listed: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy(zero_copy_only=False)
            keys = np.unique(keys[level.passes(keys)])
            yield pa.RecordBatch.from_arrays([pa.array(np.setdiff1d(keys, listed))], ["key"])
    return run


def _judged(listed: list[BloomFilter], blocked: list[BloomFilter]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = batch["keys"], batch["hashes"]
            sizes = np.diff(keys.offsets.to_numpy())
            flat = hashes.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(batch)), sizes)
            found = np.flatnonzero(member(listed, flat))
            rows, first = np.unique(owner[found], return_index=True)  # keys come longest first
            at = np.full(len(batch), -1)
            at[rows] = found[first]
            fits = at >= 0
            stop = np.zeros(len(batch), dtype=bool)
            stop[fits] = member(blocked, flat[at[fits]])
            rule = keys.flatten().take(pa.array(at, mask=~fits))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in batch.schema.names if c not in ("keys", "hashes")), rule, pa.array(stop, mask=~fits)],
                [*(c for c in batch.schema.names if c not in ("keys", "hashes")), "rule", "blocked"])
    return run


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], default_block: bool = False) -> DataFrame:
    """One row for each row of ``pages`` (page_id, url): host, path, ``rule`` and ``verdict``.

    The longest rule that fits decides; without one, ``rule`` is null and the
    URL is on no list, so ``default_block`` says what happens. A rule in both
    lists blocks.
    """
    spark = pages.sparkSession
    block = list(block)
    rules = sorted({*allow, *block})
    lengths = sorted({len(r) - r.index("/") if "/" in r else 0 for r in rules})
    labels = max((r.partition("/")[0].count(".") + 1 for r in rules), default=1)
    host, path = url_parts(F.col("url"))
    urls = (pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
            .withColumn("keys", rule_keys(lengths, labels))
            .withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k))))

    listed, blocking = _hashes(spark, rules), _hashes(spark, block)
    universe = materialize(urls.select(F.explode("hashes").alias("key")).distinct())

    def passing(level: BloomFilter) -> np.ndarray:
        rows = universe.mapInArrow(_passing(level, listed), "key long").toArrow()
        return rows["key"].to_numpy()

    which = cascade(listed, universe.count(), passing)
    allowing = np.setdiff1d(listed, blocking)
    kind = cascade(blocking, len(allowing), lambda level: allowing[level.passes(allowing)])
    verdict = F.coalesce("blocked", F.lit(default_block))
    return (urls.mapInArrow(_judged(which, kind), "page_id long, host string, path string, rule string, blocked boolean")
            .select("page_id", "host", "path", "rule", F.when(verdict, "block").otherwise("allow").alias("verdict")))
