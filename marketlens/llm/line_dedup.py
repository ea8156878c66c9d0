"""Drop lines that many documents share, keeping them in one document.

Lines are compared by a key: the line without ASCII white space at its ends
and with A-Z lower-cased. A key that is long enough and found in enough
documents keeps its lines only in the document with the largest id.

Only hashes of keys are shuffled. They are range-partitioned and sorted within
their key by document and position, so the first document of each key keeps
its lines and the later ones are marked as the rows stream by. Keys of very
many lines would fill one range, so they are counted with partial sums instead. The marks return
to the documents as bitmaps of 64 lines a word, and words without a dropped
line are left out.

Defined results: a null or empty text is one empty line. A null document id
counts as one document, below all others. Rows that repeat a document id are
the same document. Other columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import ascii_lower, free_names, text_key
from marketlens.session import materialize

WHITE_SPACE = " \t\n\v\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line with a key of at least ``min_chars``: document, position, 128-bit key hash."""
    lines = docs.select("doc_id", text_key().alias("text_key"),
                        F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    trimmed = F.btrim(F.col("line"), F.lit(WHITE_SPACE))
    keys = (lines.where((F.char_length("line") >= min_chars) & (F.char_length(trimmed) >= min_chars))
            .select("doc_id", "text_key", "position", ascii_lower(trimmed).alias("key")))
    return keys.select("doc_id", "text_key", "position", F.xxhash64("key").alias("hash"),
                       F.xxhash64(F.lit("second"), F.col("key")).alias("hash2"))


def repeated_lines(hashes: DataFrame, min_docs: int, hot_lines: int) -> DataFrame:
    """The lines to drop: (doc_id, text_key, position).

    Keys of more than ``hot_lines`` rows, or a thousandth of all rows, go the way
    of partial sums, so no task gets more rows of one key. These keys are written first: Spark sees their
    size and broadcasts them only while they are few.
    """
    key = ["hash", "hash2"]
    most = min(hot_lines, hashes.count() // 1000)
    hot = materialize(hashes.groupBy(*key).count().where(F.col("count") > most).select(*key))

    common = hashes.join(hot, key, "left_semi")
    owners = materialize(common.select(*key, "doc_id").distinct()
                         .groupBy(*key).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("owner"))
                         .where(F.col("docs") >= min_docs))
    hot_drops = (common.join(owners, key)
                 .where(~F.col("doc_id").eqNullSafe(F.col("owner"))))

    group = Window.partitionBy(*key)
    cold_drops = (hashes.join(hot, key, "left_anti")
                  .repartitionByRange(*key)
                  .withColumn("place", F.dense_rank().over(group.orderBy(F.desc_nulls_last("doc_id"))))
                  .withColumn("docs", F.max("place").over(group))
                  .where((F.col("docs") >= min_docs) & (F.col("place") > 1)))
    columns = ["doc_id", "text_key", "position"]
    return hot_drops.select(*columns).unionAll(cold_drops.select(*columns))


def keep_bitmaps(drops: DataFrame) -> DataFrame:
    """Per document with dropped lines: a map from word number to the 64 keep bits of its lines."""
    word = F.floor(F.col("position") / 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % 64)
    return (drops.repartition("doc_id", "text_key")
            .groupBy("doc_id", "text_key", word.alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
            .groupBy("doc_id", "text_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        hot_lines: int = 100_000, counts: bool = True) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``; ``counts`` adds the columns ``n_lines`` and ``n_dropped``.

    Needs ``doc_id`` and ``text``; a text that loses nothing stays as it is.
    """
    hashes = materialize(line_hashes(docs, min_chars))
    own_id, own_key, keep, left = free_names(docs, "_id", "_key", "_keep", "_left")
    masks = keep_bitmaps(repeated_lines(hashes, min_docs, hot_lines)).select(
        F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key), F.col("keep").alias(keep))

    lines, cut = _lines(F.col("text")), F.col(keep).isNotNull()
    # The map is searched once for 64 lines, not for each line.
    all_bits = F.transform(F.sequence(F.lit(0), F.floor(F.size(lines) / 64).cast("int")),
                           lambda word: F.coalesce(F.element_at(keep, word), F.lit(-1).cast("long")))

    def kept(bits: Column) -> Column:
        return F.filter(lines, lambda _, i: F.call_function("shiftright", F.get(bits, F.floor(i / 64).cast("int")), i % 64)
                        .bitwiseAND(F.lit(1).cast("long")) == 1)

    found = (docs.join(masks, F.col("doc_id").eqNullSafe(F.col(own_id)) & (text_key() == F.col(own_key)), "left")
             .withColumn(left, F.when(cut, F.get(F.transform(F.array(all_bits), kept), F.lit(0)))))
    if counts:
        found = found.withColumns({"n_lines": F.size(lines).cast("long"), "n_dropped": F.when(cut, F.size(lines) - F.size(left)).otherwise(0).cast("long")})
    return found.withColumn("text", F.when(cut, F.array_join(left, "\n")).otherwise(F.col("text"))).drop(own_id, own_key, keep, left)
