"""Find documents whose sets of word n-grams are nearly equal (Jaccard similarity).

Documents with equal sets form one class, so copies are never compared. For
each class, MinHash values are taken of its n-grams:

1. Classes that agree on all values of some band meet in a bucket.
2. Within a bucket, MinHash values are compared a few at a time. A pair is
   dropped as soon as the posterior probability that its similarity reaches
   the threshold falls below a tolerance. What survives joins classes into
   clusters. Only links that join new classes are kept, so a bucket gives
   fewer rows than it has members.
3. Within a cluster, all pairs are verified on the n-gram sets themselves.
   Links are counted for each class, and again only joining links are kept.

Large buckets and clusters are cut into tiles and every pair of tiles is a
task of its own, so no group has to fit into one task.

Defined results: words are runs of digits, letters and non-ASCII characters,
A-Z equal to a-z. A text with fewer than ``n`` words has one n-gram, all its
words. A text without words (or null) is linked to nothing and is its own
group. A null document id sorts below all others only if its group has no
other id. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import flat_text, free_names, sorted_groups, text_key, text_slices
from marketlens.llm.components import connected_components
from marketlens.llm.words import NOT_ALPHANUMERIC, WordHasher, mix, ngram_hashes
from marketlens.session import materialize

BANDS, BAND_ROWS = 24, 4
HASHES = BANDS * BAND_ROWS
STEP = 16
#: MinHash function i maps x to the high half of FACTORS[i] * x + SHIFTS[i].
FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
SHIFTS = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64))
SIGNATURE_SCHEMA = "doc_id long, text_key long, fingerprint binary, signature binary"


def ngram_sets(batch: pa.RecordBatch, hasher: WordHasher, n: int) -> Iterator[np.ndarray]:
    """For each row of ``batch``, the sorted distinct hashes of its n-grams."""
    words = hasher.words(*flat_text(batch["text"]))
    grams = ngram_hashes(words.hashes, n)
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - start >= n:
            yield np.unique(grams[start:end - n + 1])
        else:
            yield ngram_hashes(words.hashes[start:end], end - start) if end > start else grams[:0]


def fingerprint(grams: np.ndarray) -> bytes:
    """128 bits that stand for a set of n-grams."""
    return np.array([grams.sum(), mix(grams + np.uint64(7)).sum()], dtype=np.uint64).tobytes()


def minhash(grams: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, (1 << 32) - 1, dtype=np.uint64)
    for start in range(0, len(grams), 2048):
        values = FACTORS[:, None] * grams[None, start:start + 2048] + SHIFTS[:, None]
        np.minimum(least, values.min(axis=1) >> np.uint64(32), out=least)
    return least.astype(np.uint32)


def _signatures(n: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC, fold_case=True)
        for batch in text_slices(batches):
            sets = list(ngram_sets(batch, hasher, n))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"],
                 pa.array([fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([minhash(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "text_key", "fingerprint", "signature"])
    return run


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of MinHash values compared, the fewest matches with which a pair stays.

    With a uniform prior, the posterior probability that the similarity is at
    least t after m matches in k comparisons is P(Binomial(k + 1, t) <= m).
    """
    table = {}
    for k in range(STEP, HASHES + 1, STEP):
        below, m = 0.0, 0
        while True:
            below += math.comb(k + 1, m) * threshold ** m * (1 - threshold) ** (k + 1 - m)
            if below >= tolerance:
                break
            m += 1
        table[k] = m
    return table


def joining_links(size: int, partners: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all connected members of a group, fewer than it has members.

    ``partners(i, others)``: which of ``others`` are linked to i. Members that
    are reached are not looked for again.
    """
    links, waiting, reached = [], np.arange(size), []
    while len(waiting):
        if reached:
            i = reached.pop()
        else:
            i, waiting = int(waiting[0]), waiting[1:]
        found = partners(i, waiting)
        links += [(i, int(j)) for j in found]
        reached += found.tolist()
        waiting = np.setdiff1d(waiting, found, assume_unique=True) if len(found) else waiting
    return links


def _pruned_links(threshold: float, tolerance: float) -> Callable:
    needed = least_matches(threshold, tolerance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket", "tile", "other"]):
            ids = group["fingerprint"].to_pylist()
            values = np.frombuffer(b"".join(group["signature"].to_pylist()), dtype=np.uint32).reshape(-1, HASHES)

            def partners(i: int, others: np.ndarray) -> np.ndarray:
                matches = np.zeros(len(others), dtype=np.int64)
                for k, least in needed.items():
                    matches += (values[others, k - STEP:k] == values[i, k - STEP:k]).sum(axis=1)
                    stay = matches >= least
                    others, matches = others[stay], matches[stay]
                return others

            if links := joining_links(len(ids), partners):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i, _ in links], pa.binary()), pa.array([ids[j] for _, j in links], pa.binary())],
                    ["a", "b"])
    return run


def _tiled(members: DataFrame, group: str, size: int) -> DataFrame:
    """Send each row to every pair of tiles that its own is part of; groups of up to ``size`` rows have one tile."""
    tiles = F.ceil(F.col("members") / size).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    return (members.withColumn("own", own)
            .withColumn("with", F.explode(F.sequence(F.lit(0), tiles - 1)))
            .withColumn("tile", F.least("own", "with")).withColumn("other", F.greatest("own", "with"))
            .drop("with", "members")
            .repartition(group, "tile", "other").sortWithinPartitions(group, "tile", "other"))


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each pair of sets shares."""
    grams, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.full(len(grams), -1)
    column[counts > 1] = np.arange((counts > 1).sum())
    columns = column[inverse]
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(256, (1 << 22) // len(sets))
    for start in range(0, int((counts > 1).sum()), width):
        part = slice(*np.searchsorted(columns, [start, start + width]))
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[rows[part], columns[part] - start] = 1
        total += present @ present.T
    return total


def _verified_links(threshold: float, n: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC, fold_case=True)
        for group in sorted_groups(batches, ["cluster_key", "tile", "other"]):
            found: dict[bytes, tuple] = {}
            for batch in text_slices(group.to_batches()):
                columns = zip(ngram_sets(batch, hasher, n), *(batch[c].to_pylist() for c in ("fingerprint", "cluster", "own", "copies")))
                for grams, name, *rest in columns:
                    if len(grams) and fingerprint(grams) == name:  # not another text under the same id
                        found[name] = (grams, *rest)
            tile, other = group["tile"][0].as_py(), group["other"][0].as_py()
            for cluster in {v[1] for v in found.values()}:
                names = [k for k, v in found.items() if v[1] == cluster]
                sets, _, own, copies = zip(*(found[k] for k in names))
                sizes, own = np.array([len(s) for s in sets]), np.array(own)
                shared = shared_ngrams(list(sets))
                linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
                np.fill_diagonal(linked, False)
                if tile != other:  # pairs within a tile are counted where it meets itself
                    linked &= own[:, None] != own[None, :]
                counts = linked @ np.array(copies, dtype=np.int64)
                links = joining_links(len(names), lambda i, others: others[linked[i, others]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*names, *(names[i] for i, _ in links)], pa.binary()),
                     pa.array([*[None] * len(names), *(names[j] for _, j in links)], pa.binary()),
                     pa.array([*counts.tolist(), *[0] * len(links)], pa.int64())], ["a", "b", "links"])
    return run


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, tolerance: float = 1e-5,
                    bucket_tile: int = 4096, cluster_tile: int = 1024) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): its group and number of links.

    ``class_id``: the smallest document id among all that links lead to.
    ``n_links``: the number of other documents with a similarity of at least
    ``threshold``, copies included. ``n_copies``: the documents with equal
    n-grams, itself included. ``text_key`` tells apart rows with the same id,
    and ``group`` names the group without relying on ids (null: no words).
    """
    signed = materialize(docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
                         .mapInArrow(_signatures(n), SIGNATURE_SCHEMA))
    classes = materialize(signed.where(F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least_id"), F.first("signature").alias("signature")))

    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.call_function(
        "substring", F.col("signature"), b * BAND_ROWS * 4 + 1, F.lit(BAND_ROWS * 4))))
    banded = classes.select("fingerprint", F.explode(band).alias("bucket"))
    # Buckets with the same members, as most bands of a small group have, are compared once.
    buckets = (banded.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("fingerprint")).alias("who"))
               .where(F.col("members") > 1)
               .groupBy("who", "members").agg(F.min("bucket").alias("bucket")).drop("who"))
    members = banded.join(buckets, "bucket").join(classes.select("fingerprint", "signature"), "fingerprint")
    near = _tiled(members, "bucket", bucket_tile).mapInArrow(_pruned_links(threshold, tolerance), "a binary, b binary")

    clusters = connected_components(near).withColumnRenamed("node", "fingerprint").withColumnRenamed("root", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    candidates = (clusters.join(sizes, "cluster").join(classes.drop("signature"), "fingerprint")
                  .withColumn("cluster_key", F.xxhash64("cluster")))
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .join(candidates, F.col("doc_id").eqNullSafe(F.col("least_id"))).drop("doc_id", "least_id"))
    verified = materialize(_tiled(texts, "cluster_key", cluster_tile)
                           .mapInArrow(_verified_links(threshold, n), "a binary, b binary, links long"))

    links = verified.groupBy(F.col("a").alias("fingerprint")).agg(F.sum("links").alias("links"))
    roots = connected_components(verified.where(F.col("b").isNotNull()).select("a", "b")).withColumnRenamed("node", "fingerprint")
    grouped = (classes.drop("signature").join(links, "fingerprint", "left").join(roots, "fingerprint", "left")
               .withColumn("group", F.coalesce("root", "fingerprint")))
    least = grouped.groupBy("group").agg(F.min("least_id").alias("class_id"))
    found = grouped.join(least, "group").select(
        "fingerprint", "group", "class_id", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (signed.drop("signature").join(found, "fingerprint", "left").select(
        "doc_id", F.coalesce("class_id", F.when(F.col("group").isNull(), F.col("doc_id"))).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("copies", F.lit(1)).alias("n_copies"),
        "text_key", "group"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Texts without words all stay. Of rows with equal id and text, any one stays.
    """
    rows = near_duplicates(docs, threshold, n).select("doc_id", "text_key", "group")
    first = (rows.where(F.col("group").isNotNull()).groupBy("group")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("row")).select("row.*"))
    own_id, own_key, once, place = free_names(docs, "_id", "_key", "_once", "_place")
    chosen = (first.withColumn("once", F.lit(True))
              .unionAll(rows.where(F.col("group").isNull()).select("doc_id", "text_key").distinct().withColumn("once", F.lit(False)))
              .select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key), F.col("once").alias(once)))
    same = Window.partitionBy(own_id, own_key).orderBy(once)
    return (docs.join(chosen, F.col("doc_id").cast("long").eqNullSafe(F.col(own_id)) & (text_key() == F.col(own_key)))
            .withColumn(place, F.row_number().over(same))
            .where(~F.col(once) | (F.col(place) == 1)).drop(own_id, own_key, once, place))
