"""Find and remove documents that repeat passages of a benchmark.

Words are runs of digits, letters and non-ASCII characters, with A-Z
lower-cased. A benchmark item gives one n-gram for each run of ``n`` words, or
one for all its words if it has fewer.

The hash set of n-grams is broadcast. To avoid hashing the window at every
word of the corpus, each n-gram also names its longest word and where it
stands; a document's words are looked up among those, and only the windows
around a match are hashed, looked up in the n-gram set and verified word for
word. A benchmark with more n-grams than one broadcast may hold is scanned in
several parts, each of them within the bound.

Defined results: a null text has no words. Items without words are ignored,
and items with the same id are one item. Rows that repeat a document id are
judged by their own text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import ascii_lower, free_names, text_key
from marketlens.session import materialize

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: str) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS), "")


def ngrams(items: DataFrame, n: int) -> DataFrame:
    """Distinct n-grams: hash, words, the ids of their items, and the longest word with its place."""
    words = items.select("item_id", word_array("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(n))
    windows = words.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1),
        lambda i: F.slice("words", i, length))).alias("gram"))
    longest = F.array_max(F.transform("gram", lambda w, i: F.struct(
        F.char_length(w).alias("length"), (-i).alias("place"), w.alias("word"))))
    return (windows.groupBy("gram").agg(F.collect_set("item_id").alias("item_ids"))
            .select(F.xxhash64("gram").alias("gram_hash"), "gram", "item_ids",
                    longest["word"].alias("anchor"), (-longest["place"]).alias("place")))


def _scan(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """Rows with the documents' windows that may be n-grams of ``grams``, and one row for each document."""
    places = (grams.groupBy("anchor")
              .agg(F.collect_set(F.struct("place", F.size("gram").alias("length"))).alias("places")))
    # The empty string is no word: it ends each document and keeps one row of it.
    marker = grams.sparkSession.range(1).select(
        F.lit("").alias("anchor"), F.array(F.struct(F.lit(0).alias("place"), F.lit(0).alias("length"))).alias("places"))
    anchors = places.unionAll(marker).select(F.xxhash64("anchor").alias("anchor_hash"), "places")

    start = F.col("at") - F.col("spot.place")
    inside = (F.col("spot.length") > 0) & (start >= 0) & (start + F.col("spot.length") <= F.size("words"))
    window = F.when(inside, F.slice("words", F.greatest(start + 1, F.lit(1)), F.col("spot.length")))
    found = (docs.select("doc_id", text_key().alias("text_key"), word_array("text").alias("words"))
             .select("doc_id", "text_key", "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "word"))
             .withColumn("anchor_hash", F.xxhash64("word"))
             .join(F.broadcast(anchors), "anchor_hash")
             .select("doc_id", "text_key", "words", "at", F.explode("places").alias("spot"))
             .select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), start.alias("start"),
                     (start + F.col("spot.length")).alias("end"), window.alias("window"), (F.col("spot.length") == 0).cast("int").alias("rows"))
             .withColumn("gram_hash", F.xxhash64("window")))
    hit = F.col("window") == F.col("gram")
    return (found.join(F.broadcast(grams.select("gram_hash", "gram", "item_ids")), "gram_hash", "left")
            .select("doc_id", "text_key", "n_words", "rows", F.when(hit, F.struct("start", "end")).alias("span"),
                    F.when(hit, F.col("item_ids")).alias("item_ids")))


def benchmark_hits(docs: DataFrame, items: DataFrame, n: int = 10, max_broadcast_grams: int = 1_000_000) -> DataFrame:
    """Per document: ``n_words``, ``spans`` of hit words (sorted, from 0, end exclusive), ``n_hit`` and ``item_ids``.

    Also returns ``text_key``, the hash that tells rows with the same id apart.
    """
    grams = materialize(ngrams(items, n))
    parts = max(1, -(-grams.count() // max_broadcast_grams))
    scans = [_scan(docs, grams.where(F.pmod("gram_hash", F.lit(parts)) == k)) for k in range(parts)]
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    union = F.aggregate("spans", zero, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end"]).alias("end"),
        (acc["total"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("total")))
    return (reduce(DataFrame.unionAll, scans)
            .groupBy("doc_id", "text_key")
            .agg(F.max("n_words").alias("n_words"), F.sum("rows").alias("rows"), F.sort_array(F.collect_set("span")).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
            .withColumn("n_hit", union["total"])
            .withColumn("rows", F.explode(F.sequence(F.lit(1), (F.col("rows") / parts).cast("int")))).drop("rows"))  # equal rows were scanned once each


def drop_contaminated(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` without the documents that hold an n-gram of an item."""
    own_id, own_key = free_names(docs, "_id", "_key")
    found = (benchmark_hits(docs, items, n).where(F.col("n_hit") > 0)
             .select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key)))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(own_id)) & (text_key() == F.col(own_key)), "left_anti")
