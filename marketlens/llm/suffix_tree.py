"""Score texts with a probabilistic suffix tree learned from part of them.

A text is read as one running sequence of bytes: its words, blanks between
them, and an end. Each byte is predicted from up to ``depth`` bytes before it,
across the borders of words. A context belongs to the tree if it is seen often
enough and if what follows it differs from what follows its suffix by more
than its extra parameters explain. The longest suffix of the text so far that
is in the tree decides. Its counts are smoothed towards those of the next
shorter context in it, and so on (Witten-Bell).

The tree is a table with a row for each context and next byte, and grows with
the corpus. Texts are handled in blocks. A block sends the distinct contexts
and words that it holds, with their counts, and gets back the answers that the
whole corpus gives. So nothing of the tree's size is sent to all tasks.

Defined results: A-Z are lower-cased; words are separated by ASCII white
space; a null text has only its end. Repeated rows count as often as they
occur. Words are told apart by 64-bit hashes. The unigram score uses add-one
smoothing over the words and the end seen in training.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import Counts, text_slices
from marketlens.llm.words import WordHasher
from marketlens.session import materialize

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
#: Stands before a text and ends it; words never hold it.
END = b"\n"
#: Texts are taken apart in slices of this size, since a byte needs some 50 more while it is.
SLICE_BYTES, BATCH_ROWS = 1 << 19, 1 << 16
BLOCK_TYPES = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("texts", pa.binary()),
    ("word", pa.int64()), ("code", pa.int64()), ("trained", pa.int64())])
BLOCK_SCHEMA = "block long, doc_ids array<long>, held_out array<boolean>, texts binary, word long, code long, trained long"
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def running_text(texts: list[str | None], depth: int) -> bytes:
    """All texts end to end; each has ``depth`` marks before it and one after it."""
    before = END * depth
    return b"".join(before + b" ".join((t or "").encode().translate(LOWER).split()) + END for t in texts)


class Slice:
    """Some texts as numbers: what stands before each byte, and the hash of each word."""

    def __init__(self, running: bytes, depth: int, hasher: WordHasher) -> None:
        self.data = np.frombuffer(running, dtype=np.uint8)
        last = np.flatnonzero(self.data == END[0])
        self.ends = last[depth::depth + 1]  # where each text's own end stands
        code = np.zeros(len(self.data), dtype=np.int64)
        for k in range(depth + 1):
            code[k:] |= self.data[:len(code) - k].astype(np.int64) << (8 * k)
        symbol = np.ones(len(code), dtype=bool)
        starts = np.append(0, self.ends[:-1] + 1)
        symbol[(starts[:, None] + np.arange(depth)).reshape(-1)] = False
        self.codes = code[symbol]
        self.bytes_in = self.ends - starts - depth + 1
        words = hasher.words(self.data, np.append(starts, len(code)))
        self.words, self.words_in = words.hashes.view(np.int64), np.diff(words.first)


def _rows(number: int, n: int, **columns: pa.Array) -> pa.RecordBatch:
    columns["block"] = pa.array(np.full(n, number))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in BLOCK_TYPES], schema=BLOCK_TYPES)


def _blocks(depth: int, block_bytes: int) -> Callable:
    """The texts of each block, its distinct words, and its distinct contexts with the next byte."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        hasher, packer = WordHasher(b" " + END, fold_case=False), zstandard.ZstdCompressor(level=4)
        codes, words, size = Counts(), Counts(), 0

        def summed() -> Iterator[pa.RecordBatch]:
            for column, counts in (("code", codes), ("word", words)):
                keys, trained = counts.total()
                for a in range(0, len(keys), BATCH_ROWS):
                    part = slice(a, a + BATCH_ROWS)
                    yield _rows(number, len(keys[part]), **{column: pa.array(keys[part]), "trained": pa.array(trained[part])})

        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            running = running_text(batch["text"].to_pylist(), depth)
            part, held = Slice(running, depth, hasher), batch["held_out"].to_numpy(zero_copy_only=False)
            yield _rows(number, 1, doc_ids=pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                        held_out=pa.array([held.tolist()], pa.list_(pa.bool_())), texts=pa.array([packer.compress(running)], pa.binary()))
            marked, n = np.unique(2 * part.codes + np.repeat(held, part.bytes_in), return_counts=True)
            codes.add(marked >> 1, np.where(marked & 1, 0, n))
            words.add(part.words, np.repeat(~held, part.words_in))
            size += len(running)
            if size >= block_bytes:
                yield from summed()
                number, codes, words, size = number + 1, Counts(), Counts(), 0
        if size:
            yield from summed()
    return run


def learn_tree(grams: DataFrame, depth: int, least_count: int, gain: float) -> DataFrame:
    """The probability ``p`` of each of ``grams``: ``code`` is a context of ``depth`` bytes and the next one, ``trained`` how often it was seen.

    A context is in the tree if it was seen ``least_count`` times and its
    log-likelihood gain over its suffix exceeds ``gain`` for each different
    byte seen after it. Bytes are equally likely where nothing is known.
    """
    def last(code: str, size: int) -> Column:
        return F.col(code).bitwiseAND(F.lit((1 << 8 * size) - 1))

    shorter = None
    for size in range(1, depth + 2):
        level = grams.groupBy(last("code", size).alias("code")).agg(F.sum("trained").alias("n"))
        context = Window.partitionBy(F.shiftright("code", 8))
        if shorter is None:
            level = level.withColumn("less", F.lit(1 / 256)).withColumn("excess", F.lit(float("inf")))
        else:
            level = level.withColumn("suffix", last("code", size - 1)).join(shorter, "suffix")
            # Compares shares among what follows the context and its suffix; the sum needs the context's total only once.
            level = level.withColumn("excess", F.sum(F.when(F.col("n") > 0, F.col("n") * F.log(F.col("n") / F.col("share"))).otherwise(0.0)).over(context))
        level = level.withColumn("total", F.sum("n").over(context)).withColumn("kinds", F.sum((F.col("n") > 0).cast("int")).over(context))
        known = (F.col("total") >= least_count) & (F.col("excess") - F.col("total") * F.log("total") > gain * F.col("kinds"))
        if size == 1:
            known = F.col("total") > 0
        p = F.when(known, (F.col("n") + F.col("kinds") * F.col("less")) / (F.col("total") + F.col("kinds"))).otherwise(F.col("less"))
        shorter = level.select(F.col("code").alias("suffix"), p.alias("less"), F.try_divide("n", "total").alias("share"))
    return shorter.select(F.col("suffix").alias("code"), F.col("less").alias("p"))


def _text_scores(depth: int, tokens: int, kinds: int, ends: int) -> Callable:
    def base(counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (tokens + kinds + 1))

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        hasher, unpacker = WordHasher(b" " + END, fold_case=False), zstandard.ZstdDecompressor()

        def table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(keys)
            return keys[order], values[order]

        key, count, score = (answers[c].to_numpy() for c in ("key", "count", "score"))
        is_word = np.isnan(score)
        codes, scores = table(key[~is_word], score[~is_word])
        often, counts = table(key[is_word], count[is_word])
        del key, count, score, is_word
        made = []
        for packed in texts["texts"]:
            part = Slice(unpacker.decompress(packed.as_py()), depth, hasher)
            n = len(part.ends)
            found = np.ones(len(part.words), dtype=np.int64)  # the count of words without an answer
            if len(often):
                at = np.minimum(np.searchsorted(often, part.words), len(often) - 1)
                found = np.where(often[at] == part.words, counts[at], found)
            owner, of_byte = (np.repeat(np.arange(n), sizes) for sizes in (part.words_in, part.bytes_in))
            own, inverse = np.unique(part.codes, return_inverse=True)
            made.append((part.words_in + 1, np.bincount(owner, weights=found > 0, minlength=n) + (ends > 0),
                         np.bincount(owner, weights=base(found), minlength=n) + base(np.array(ends)),
                         np.bincount(of_byte, weights=scores[np.searchsorted(codes, own)][inverse], minlength=n)))
        n_tokens, n_known, base_score, total = (np.concatenate(c) for c in zip(*made))
        return pa.table({"doc_id": texts["doc_ids"].combine_chunks().flatten(), "held_out": texts["held_out"].combine_chunks().flatten(),
                         "n_tokens": n_tokens, "n_known": n_known.astype(np.int64), "base_score": base_score, "score": total})
    return run


def score_texts(docs: DataFrame, depth: int = 5, least_count: int = 4, gain: float = 1.0, block_bytes: int = 3 << 24) -> DataFrame:
    """Scores of ``docs`` (doc_id, text, held_out), learned from the rows that are not held out.

    ``score``: log10 probability of the text under the suffix tree;
    ``base_score``: under the unigram counts of its words; ``n_known``: its
    tokens seen in training; ``train_tokens``: all tokens of training. Small
    input splits are read together, since what blocks send shrinks as they grow.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = materialize(docs.coalesce(max(1, -(-size // block_bytes))).mapInArrow(_blocks(depth, block_bytes * 3 // 2), BLOCK_SCHEMA))
    texts = blocks.where(F.col("texts").isNotNull()).select("block", "doc_ids", "held_out", "texts")
    grams = blocks.where(F.col("code").isNotNull()).select("block", "code", "trained")

    word = Window.partitionBy("word")
    words = materialize(blocks.where(F.col("word").isNotNull()).select("block", "word", "trained")
                        .withColumn("count", F.sum("trained").over(word)).withColumn("place", F.row_number().over(word.orderBy("block")))
                        .select("block", "word", "count", (F.col("place") == 1).alias("first")))
    ends = texts.select(F.explode("held_out").alias("held_out")).where(~F.col("held_out")).count()
    seen = words.where(F.col("first") & (F.col("count") > 0)).agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    kinds, tokens = seen[0] + (ends > 0), seen[1] + ends

    tree = learn_tree(materialize(grams.groupBy("code").agg(F.sum("trained").alias("trained"))), depth, least_count, gain)
    # Most words were seen once in training; that is what a missing answer means.
    answers = (words.where("count <> 1").select(F.col("block").alias("of_block"), F.col("word").alias("key"), "count", F.lit(float("nan")).cast("float").alias("score"))
               .unionAll(grams.join(tree, "code").select("block", "code", F.lit(0).cast("long"), F.log10("p").cast("float"))))
    return (texts.groupBy("block").cogroup(answers.groupBy("of_block"))
            .applyInArrow(_text_scores(depth, tokens, kinds, ends), SCORE_SCHEMA)
            .withColumn("train_tokens", F.lit(tokens).cast("long")))
