"""Reject texts by simple counts and by how surprising their characters are.

An n-gram model of characters is counted over the whole corpus. Characters are
UTF-16 units, so letters of all writing systems, capitals and digits stay
apart. The model uses modified Kneser-Ney smoothing. It is a table with a row
for each n-gram and grows with the corpus. Tasks get only its most frequent
n-grams, at most a fixed number; the others are looked up by a join. Noise is
part of the corpus and would seem normal to this model, so a second one is
counted over the texts that the first finds typical of their language. Each
language gets a band around the middle half of its texts' perplexity, in bits
for each character. Texts outside the band are rejected: above it lies noise,
below it endless repetition. Short texts vary more and get a wider band.
All rows are judged, but the models and bands count each distinct text of a
language once: many copies of one text say nothing about the others.

Defined results: words are separated by ASCII white space; a null text has
none. Texts with fewer characters than an n-gram have no perplexity and are
judged by their counts alone. A null language is a language of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import Counts, flat_text, free_names, mark_among, text_key, text_slices
from marketlens.llm.words import WHITE_SPACE, WordHasher, mix, ngram_hashes
from marketlens.session import materialize

#: An n-gram's number holds its characters, 16 bits each.
ORDER, UNIT_BITS = 4, 16
SPECIAL = b"#*$%&|<>"
#: A task passes its counts on when it holds so many n-grams.
HELD_NGRAMS = 1 << 20


def character_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all n-grams that lie within a row, and the rows' bounds among them."""
    units = [t.decode(errors="replace").encode("utf-16-le") for t in pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()]
    flat = np.frombuffer(b"".join(units), dtype="<u2").astype(np.int64)
    sizes = np.array([len(u) // 2 for u in units], dtype=np.int64)
    numbers = np.zeros(max(0, len(flat) - ORDER + 1), dtype=np.int64)
    for k in range(ORDER):
        numbers = numbers << UNIT_BITS | flat[k:k + len(numbers)]
    inside = np.ones(len(flat), dtype=bool)
    ends = np.cumsum(sizes)
    for k in range(1, ORDER):
        inside[(ends - k)[sizes >= k]] = False
    return numbers[inside[:len(numbers)]], np.concatenate([[0], np.cumsum(np.maximum(sizes - ORDER + 1, 0))])


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each number once, and where each of ``numbers`` is among them."""
    encoded = pa.array(numbers).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counts()
    for batch in text_slices(batches):
        ngrams, at = _distinct(character_ngrams(batch["text"])[0])
        counts.add(ngrams, np.bincount(at, minlength=len(ngrams)))
        if counts.distinct > HELD_NGRAMS:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in counts.total()], ["ngram", "n"])
            counts = Counts()
    if counts.parts:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in counts.total()], ["ngram", "n"])


def count_ngrams(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs in ``texts`` (text)."""
    return texts.select("text").mapInArrow(_count_ngrams, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))


def kneser_ney(ngrams: DataFrame) -> DataFrame:
    """``ngrams`` (ngram, n) with the column ``bits``: the surprise of the last character after those before it.

    Below the longest, n-grams count once for each character seen before them.
    An n-gram may have been seen 0 times; it gets what shorter ones tell.
    """
    def last(size: int) -> F.Column:
        return F.col("ngram").bitwiseAND(F.lit((1 << UNIT_BITS * size) - 1))

    levels = [ngrams]
    for size in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(last(size).alias("ngram")).agg(F.sum((F.col("n") > 0).cast("long")).alias("n")))
    shorter = None
    for size, level in enumerate(reversed(levels), 1):
        ones, twos, threes, fours = (max(1, c) for c in level.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
        y = ones / (ones + 2 * twos)
        one, two, more = (min(max(k - (k + 1) * y * b / a, 0.05), k - 0.05) for k, a, b in ((1, ones, twos), (2, twos, threes), (3, threes, fours)))
        taken = F.when(F.col("n") > 2, more).when(F.col("n") == 2, two).when(F.col("n") == 1, one).otherwise(0.0)
        context = Window.partitionBy(F.shiftrightunsigned("ngram", UNIT_BITS))
        level = level.withColumns({"taken": taken, "total": F.sum("n").over(context), "left_over": F.sum(taken).over(context)})
        if shorter is None:
            level = level.withColumn("less", F.lit(2.0 ** -UNIT_BITS))
        else:
            level = level.withColumn("suffix", last(size - 1)).join(shorter, "suffix")
        p = F.when(F.col("total") > 0, (F.col("n") - F.col("taken") + F.col("left_over") * F.col("less")) / F.col("total")).otherwise(F.col("less"))
        shorter = level.select(F.col("ngram").alias("suffix"), p.alias("less"))
    return level.select(*ngrams.columns, (-F.log2(p)).cast("float").alias("bits"))


class Frequent(NamedTuple):
    """The most frequent n-grams of a model, sorted, and their surprise."""

    ngrams: np.ndarray
    bits: np.ndarray


def frequent_ngrams(model: DataFrame, most: int) -> Frequent:
    """About ``most`` n-grams of ``model`` (ngram, seen, bits) at most."""
    size = model.count()
    if size > most:
        model = model.where(F.col("seen") > model.agg(F.percentile_approx("seen", 1 - most / size)).first()[0])
    found = model.select("ngram", "bits").toArrow().sort_by("ngram")
    return Frequent(found["ngram"].to_numpy(), found["bits"].to_numpy())


def _row_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[edges[1:]] - sums[edges[:-1]]


BITS_SCHEMA = "n_grams long, known_bits double, rare array<long>"


def _known_bits(frequent: Frequent, column: pa.Array) -> list[pa.Array]:
    """Each row's number of n-grams, the summed surprise of the frequent ones, and all others."""
    numbers, bounds = character_ngrams(column)
    ngrams, at = _distinct(numbers)
    place = np.searchsorted(frequent.ngrams, ngrams)
    known = np.append(frequent.ngrams, 0)[place] == ngrams
    known &= place < len(frequent.ngrams)
    bits = np.where(known, np.append(frequent.bits, 0)[place], 0).astype(np.float64)
    rare = np.flatnonzero(~known[at])
    return [pa.array(np.diff(bounds)), pa.array(_row_sums(bits[at], bounds)),
            pa.ListArray.from_arrays(np.searchsorted(rare, bounds).astype(np.int32), numbers[rare])]


def _rough_bits(frequent: Frequent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch["row"], batch["key"], batch["lang"], *_known_bits(frequent, batch["text"])],
                                             ["row", "key", "lang", *_names(BITS_SCHEMA)])
    return run


def with_bits(measured: DataFrame, model: DataFrame) -> DataFrame:
    """``measured`` with the mean surprise of each row's n-grams, ``bits``, in place of the columns it is made of."""
    others = (measured.select("row", F.explode("rare").alias("ngram")).join(model.select("ngram", "bits"), "ngram")
              .groupBy("row").agg(F.sum("bits").alias("other_bits")))
    total = F.col("known_bits") + F.coalesce("other_bits", F.lit(0.0))
    return (measured.join(others, "row", "left").withColumn("bits", F.when(F.col("n_grams") > 0, total / F.col("n_grams")))
            .drop("row", "known_bits", "rare", "other_bits"))


def _names(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


MEASURE_SCHEMA = ("row long, doc_id long, text_key long, lang string, n_words long, word_chars long, n_symbols long, "
                  "n_dup_lines long, n_repeat_words long, " + BITS_SCHEMA)


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys within their rows: whether found before, and whether found more than once."""
    own = mix(keys + mix(owner.astype(np.uint64)))
    _, first, inverse, counts = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    before = np.ones(len(keys), dtype=bool)
    before[first] = False
    return before, counts[inverse] > 1


def _measures(frequent: Frequent, repeat_window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_words, of_lines = WordHasher(WHITE_SPACE, fold_case=False), WordHasher(b"\n", fold_case=False)
        special = np.zeros(256, dtype=bool)
        special[list(SPECIAL)] = True
        for batch in text_slices(batches):
            flat, bounds = flat_text(batch["text"])
            n = len(batch)

            words, lines = of_words.words(flat, bounds), of_lines.words(flat, bounds)
            in_word = of_words.is_word[flat]
            spoken = np.concatenate([[0], np.cumsum(in_word)])
            has_word = spoken[lines.ends] > spoken[lines.starts]
            line_row = np.repeat(np.arange(n), np.diff(lines.first))
            again = np.zeros(len(line_row), dtype=np.int64)
            again[has_word] = _repeats(lines.hashes[has_word], line_row[has_word])[0]

            word_row = np.repeat(np.arange(n), np.diff(words.first))
            grams = ngram_hashes(words.hashes, repeat_window)
            whole = np.flatnonzero(word_row[:len(grams)] == word_row[repeat_window - 1:][:len(grams)])
            twice = whole[_repeats(grams[whole], word_row[whole])[1]]
            edges = np.zeros(len(word_row) + 1, dtype=np.int64)
            edges[twice] += 1
            edges[twice + repeat_window] -= 1

            columns = [np.diff(words.first), _row_sums(in_word & ((flat & 0xC0) != 0x80), bounds), _row_sums(special[flat], bounds),
                       _row_sums(again, lines.first), _row_sums(np.cumsum(edges[:-1]) > 0, words.first)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("row", "doc_id", "text_key", "lang")), *(pa.array(c.astype(np.int64)) for c in columns),
                 *_known_bits(frequent, batch["text"])], _names(MEASURE_SCHEMA))
    return run


def each_once(texts: DataFrame) -> DataFrame:
    """Each distinct text of a language in ``texts`` (lang, text_key, text) once, with a ``key``; only those with copies move between tasks."""
    keyed = texts.select("lang", "text", F.xxhash64("lang", "text_key").alias("key"))
    marked = mark_among(keyed, "key", keyed.groupBy("key").count().where("count > 1"))
    copied = materialize(marked.where("among").groupBy("key").agg(F.first(F.struct("lang", "text")).alias("one")))
    return marked.where("not among").select("key", "lang", "text").unionAll(copied.select("key", "one.lang", "one.text"))


def with_keys(texts: DataFrame, all_keys: DataFrame, keys: DataFrame) -> DataFrame:
    """Those of ``texts`` whose ``key`` is in ``keys``, which is part of ``all_keys``; the texts stay where they are."""
    others = materialize(mark_among(all_keys.join(keys, "key", "left_anti"), "key", keys).where("among").select("key"))
    return mark_among(texts, "key", keys).where("among").drop("among").join(others, "key", "left_anti")


def quartiles(measured: DataFrame) -> DataFrame:
    """The first and third quartile of bits for each language."""
    return (measured.groupBy(F.col("lang").alias("_lang")).agg(F.percentile_approx("bits", [0.25, 0.75], 10_000).alias("q"))
            .select("_lang", F.col("q")[0].alias("low"), F.col("q")[1].alias("high")))


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, repeat_window: int = 8,
                  reach: float = 4.0, short_reach: float = 6.0, most_frequent: int = 1 << 20) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, lang) with its counts and verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in windows of ``repeat_window``
    words that occur twice or more. ``kept``: not so, and ``bits`` within the
    language's quartiles by ``reach`` times their distance, plus
    ``short_reach`` bits over the square root of the text's length. Tasks get
    the ``most_frequent`` n-grams of a model; this changes no result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("lang").cast("string"), "text")
    distinct = each_once(texts)
    ngrams = materialize(count_ngrams(distinct).withColumn("seen", F.col("n")))
    first = materialize(kneser_ney(ngrams))
    rough = materialize(distinct.withColumn("row", F.monotonically_increasing_id())
                        .mapInArrow(_rough_bits(frequent_ngrams(first, most_frequent)), "row long, key long, lang string, " + BITS_SCHEMA))
    rough = materialize(with_bits(rough, first))
    same_lang = F.col("lang").eqNullSafe(F.col("_lang"))
    typical = materialize(rough.join(quartiles(rough), same_lang).where(F.col("bits").between(F.col("low"), F.col("high"))).select("key"))
    counted = count_ngrams(with_keys(distinct, rough.select("key"), typical))
    # N-grams that no typical text has are in the model too, since all texts are measured by it.
    model = materialize(kneser_ney(materialize(ngrams.select("ngram", "seen").join(counted, "ngram", "left").fillna(0, "n"))))
    measured = materialize(texts.withColumn("row", F.monotonically_increasing_id())
                           .mapInArrow(_measures(frequent_ngrams(model, most_frequent), repeat_window), MEASURE_SCHEMA))
    measured = materialize(with_bits(measured, model))

    bands = quartiles(measured.select("lang", "text_key", "bits").dropDuplicates(["lang", "text_key"]))
    slack = reach * F.greatest(F.col("high") - F.col("low"), F.lit(0.02)) + short_reach / F.sqrt(F.greatest("n_grams", F.lit(1)))
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    in_band = F.col("bits").isNull() | F.col("bits").between(F.col("low") - slack, F.col("high") + slack)
    return (measured.join(bands, same_lang)
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & in_band)
            .drop("_lang", "low", "high"))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang) without the texts that the rules reject."""
    own_id, own_key, own_lang = free_names(docs, "_id", "_key", "_lang")
    rejected = (judge_quality(docs).where(~F.col("kept"))
                .select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key), F.col("lang").alias(own_lang)).distinct())
    same = (F.col("doc_id").cast("long").eqNullSafe(F.col(own_id)) & (text_key() == F.col(own_key))
            & F.col("lang").eqNullSafe(F.col(own_lang)))
    return docs.join(rejected, same, "left_anti")
