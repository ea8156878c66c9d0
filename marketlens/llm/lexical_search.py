"""Rank documents for text queries by the words they share, rare words counting most.

The corpus becomes an inverted index: shards of some thousand documents, and
for each shard and query term the documents that hold the term and how often.
Terms are dealt to owners by how common they are, the rarest first. Queries
travel in bundles, one for each shard, that carry a score for each query and
document. A bundle visits one term owner after another. Each adds what its own
terms contribute and hands the bundle on.

A document leaves the bundle once all that later owners could add can't bring
it among the shard's best, so ranks are exact. Scores are whole numbers, so
they don't depend on the order of additions. Finally each bundle gives its
best documents, and the best of all shards stay.

Defined results: terms are runs of digits, letters and non-ASCII characters,
with A-Z lower-cased. Texts without terms, or null, are no documents and match
nothing. Queries with the same id are one query with the terms of all. Repeated
documents are ranked one by one. A null document id sorts before all others.
Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import flat_text, text_slices
from marketlens.llm.words import NOT_ALPHANUMERIC, WordHasher
from marketlens.session import materialize

#: Owners by the largest share of documents that hold their terms; the last one takes the rest.
SHARES = (1 / 64, 1 / 8)
MOST_FILTER_BITS = 1 << 28
LEAST_ID = np.iinfo(np.int64).min
INDEX_SCHEMA = "shard long, doc_ids array<long>, sizes array<long>, term long, docs array<int>, times array<int>"
BUNDLE_SCHEMA = ("shard long, bundle int, doc_ids array<long>, sizes array<long>, "
                 "potential array<struct<slot: int, owner: int, weight: long>>, live binary, scores binary")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(NOT_ALPHANUMERIC, fold_case=True)
    for batch in text_slices(batches):
        words = hasher.words(*flat_text(batch["text"]))
        row = np.repeat(np.arange(len(batch)), np.diff(words.first))
        yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(row)), pa.array(words.hashes.view(np.int64))], ["item_id", "term"])


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A table of at most ``MOST_FILTER_BITS`` bits that lets all of ``terms`` pass, and few others."""
    bits = 1 << min(MOST_FILTER_BITS.bit_length() - 1, max(16, (64 * terms.count()).bit_length()))
    slot = F.col("term").bitwiseAND(F.lit(bits - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    cells = terms.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
    table = np.zeros(bits // 64, dtype=np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def _shard(number: int, ids: list, sizes: list[np.ndarray], terms: list[np.ndarray], owners: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A row for the shard's documents, and one for each term with the documents that hold it."""
    schema = pa.schema([("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("term", pa.int64()), ("docs", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])

    def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
        columns["shard"] = pa.array(np.full(n, number))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    yield rows(1, doc_ids=pa.array([ids], pa.list_(pa.int64())), sizes=pa.array([np.concatenate(sizes)], pa.list_(pa.int64())))
    kinds, kind = np.unique(np.concatenate(terms), return_inverse=True)
    pairs, times = np.unique(kind * len(ids) + np.concatenate(owners), return_counts=True)
    cuts = pa.array(np.searchsorted(pairs, np.arange(len(kinds) + 1) * len(ids)).astype(np.int32))
    if len(kinds):
        yield rows(len(kinds), term=pa.array(kinds.view(np.int64)),
                   docs=pa.ListArray.from_arrays(cuts, pa.array((pairs % len(ids)).astype(np.int32))),
                   times=pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32))))


def _index(wanted: np.ndarray, shard_docs: int, shard_bytes: int) -> Callable:
    mask = np.uint64(64 * len(wanted) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, number = WordHasher(NOT_ALPHANUMERIC, fold_case=True), TaskContext.get().partitionId() << 32
        ids, sizes, terms, owners, held = [], [], [], [], 0
        for batch in text_slices(batches):
            flat, bounds = flat_text(batch["text"])
            words = hasher.words(flat, bounds)
            slot = words.hashes & mask
            known = np.flatnonzero(wanted[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
            counts = np.diff(words.first)
            terms.append(words.hashes[known])
            owners.append((np.repeat(np.arange(len(batch)), counts) + len(ids))[known])
            ids += batch["doc_id"].to_pylist()
            sizes.append(counts)
            held += len(flat)
            if len(ids) >= shard_docs or held >= shard_bytes:
                yield from _shard(number, ids, sizes, terms, owners)
                number, ids, sizes, terms, owners, held = number + 1, [], [], [], [], 0
        if ids:
            yield from _shard(number, ids, sizes, terms, owners)
    return run


def _visit(owner: int, documents: int, words: int, top: int) -> Callable:
    """Add what an owner's terms contribute to the scores that a bundle carries; the last owner returns the best documents."""
    last = owner == len(SHARES)

    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        bundle = bundles.to_batches()[0]
        sizes = bundle["sizes"].flatten().to_numpy()
        slots, owners, weights = (np.array(bundle["potential"].flatten().field(k)) for k in range(3))
        shape = (int(slots.max()) + 1, len(sizes))

        def hopeless(scores: np.ndarray, first: int) -> np.ndarray:
            """What a document's score must reach, given that owners from ``first`` on add less than a million for each point of weight."""
            rest = np.bincount(slots, weights=np.where(owners >= first, weights, 0), minlength=shape[0]).astype(np.int64) * 1_000_000
            best = np.partition(scores, -top, axis=1)[:, -top] if shape[1] >= top else np.zeros(shape[0], dtype=np.int64)
            return best - rest

        scores = np.zeros(shape, dtype=np.int64)
        if bundle["live"][0].is_valid:
            live = np.unpackbits(np.frombuffer(bundle["live"][0].as_py(), dtype=np.uint8), count=scores.size).astype(bool)
            scores.reshape(-1)[live] = np.frombuffer(bundle["scores"][0].as_py(), dtype=np.int64)
        closed = hopeless(scores, owner) > 0  # documents without a score so far can't get in
        absent = scores[closed] == 0
        length = 50 + 50 * sizes * documents // words
        for batch in postings.to_batches():
            for k, weight in enumerate(batch["weight"].to_pylist()):
                docs, times, own = (batch[c][k].values.to_numpy() for c in ("docs", "times", "slots"))
                times = times.astype(np.int64)
                scores[own[:, None], docs] += weight * (1_000_000_000 * times // (1000 * times + 20 * length[docs]))
        scores[closed] = np.where(absent, 0, scores[closed])
        scores[scores < hopeless(scores, owner + 1)[:, None]] = 0
        if not last:
            live = scores.reshape(-1) > 0
            made = {"live": pa.array([np.packbits(live).tobytes()], pa.binary()), "scores": pa.array([scores.reshape(-1)[live].tobytes()], pa.binary())}
            return pa.table({c: made.get(c, bundle[c]) for c in bundle.schema.names})
        slot, at = np.nonzero(scores)
        score, ids = scores[slot, at], bundle["doc_ids"].flatten()
        order = np.lexsort((ids.fill_null(LEAST_ID).to_numpy()[at], -score, slot))
        slot, at, score = slot[order], at[order], score[order]
        best = np.arange(len(slot)) - np.searchsorted(slot, slot) < top
        return pa.table({"bundle": pa.array(np.full(best.sum(), bundle["bundle"][0].as_py(), dtype=np.int32)),
                         "slot": pa.array(slot[best].astype(np.int32)), "doc_id": ids.take(pa.array(at[best])), "score": pa.array(score[best])})
    return run


def search(docs: DataFrame, items: DataFrame, top: int = 50, bundle_items: int = 256,
           shard_docs: int = 8192, shard_bytes: int = 1 << 24) -> DataFrame:
    """The ``top`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    With N documents, L terms in all, n in the document and df documents that
    hold a term, the term weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``. Each
    term that a query and a document share adds its weight times
    ``10^9 tf div (1000 tf + 20 m)``, where m = 50 + 50nN div L. Documents
    without a score are left out; equal scores rank by document id.
    """
    terms = materialize(items.select(F.col("item_id").cast("long"), "text").mapInArrow(_query_terms, "item_id long, term long").distinct())
    index = materialize(docs.select(F.col("doc_id").cast("long"), "text")
                        .mapInArrow(_index(_term_filter(terms.select("term").distinct()), shard_docs, shard_bytes), INDEX_SCHEMA))
    shards = index.where(F.col("term").isNull()).select("shard", "doc_ids", "sizes")
    documents, words = shards.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    ids = terms.select("item_id").distinct()
    bundles = max(1, -(-ids.count() // bundle_items))
    own = F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int")
    slots = materialize(ids.withColumn("bundle", own).withColumn(
        "slot", F.row_number().over(Window.partitionBy("bundle").orderBy("item_id")) - 1))
    df = F.sum(F.size("docs"))
    weights = (index.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.floor(1000 * F.log((2 * documents + 2) / (2 * df + 1))).alias("weight"),
        sum((df > share * documents).cast("int") for share in SHARES).alias("owner")))
    needs = materialize(terms.withColumnRenamed("item_id", "_item").join(slots, F.col("_item").eqNullSafe(F.col("item_id"))).join(weights, "term")
                        .groupBy("term", "bundle", "weight", "owner").agg(F.collect_list("slot").alias("slots")))
    potential = materialize(
        needs.select("bundle", "owner", "weight", F.explode("slots").alias("slot"))
        .groupBy("bundle", "slot", "owner").agg(F.sum("weight").alias("weight"))
        .groupBy("bundle").agg(F.collect_list(F.struct("slot", "owner", "weight")).alias("potential")))
    state = shards.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)))).join(potential, "bundle").select(
        "shard", "bundle", "doc_ids", "sizes", "potential", F.lit(None).cast("binary").alias("live"), F.lit(None).cast("binary").alias("scores"))
    for owner in range(len(SHARES) + 1):
        postings = (index.where(F.col("term").isNotNull()).select("shard", "term", "docs", "times")
                    .join(needs.where(F.col("owner") == owner), "term")
                    .select(F.col("shard").alias("of_shard"), F.col("bundle").alias("of_bundle"), "docs", "times", "weight", "slots"))
        state = (state.groupBy("shard", "bundle").cogroup(postings.groupBy("of_shard", "of_bundle"))
                 .applyInArrow(_visit(owner, documents, words, top),
                               BUNDLE_SCHEMA if owner < len(SHARES) else "bundle int, slot int, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("bundle", "slot").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    return (state.withColumn("rank", rank).where(F.col("rank") <= top).join(slots, ["bundle", "slot"])
            .select("item_id", "rank", "doc_id", "score"))
