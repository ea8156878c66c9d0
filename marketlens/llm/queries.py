"""The operators applied to the corpus tables, with production settings.

Each function takes the session and the folder that holds the tables
``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``, and covers every row
and the whole of every text. Digests stand for texts where these would make
the result as large as the corpus; the operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table
from marketlens.llm.decontamination import benchmark_hits
from marketlens.llm.lexical_search import search
from marketlens.llm.line_dedup import drop_repeated_lines
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.perplexity_rules import judge_quality
from marketlens.llm.repeated_passages import drop_repeated_passages
from marketlens.llm.site_quality import classify
from marketlens.llm.suffix_tree import score_texts
from marketlens.llm.token_counts import token_counts
from marketlens.llm.url_filter import judge_urls
from marketlens.llm.vector_graph import nearest_vectors

ALLOWED_SITES = ["com/", "www.example.com/en/"]
BLOCKED_SITES = ["example.com/en/", "net/es/", "net/fr/"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: F.Column) -> F.Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document loses because others have them too, and a digest of the rest."""
    return drop_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of near copies and how many documents it is linked to."""
    return near_duplicates(read_table(spark, base, "documents")).select("doc_id", "class_id", "n_links", "n_copies")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Which pages the site lists allow or block, and by which rule."""
    return judge_urls(read_table(spark, base, "pages"), ALLOWED_SITES, BLOCKED_SITES)


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, and how much of each."""
    hits = benchmark_hits(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    items = F.sort_array(F.transform(F.filter("item_ids", lambda i: i.isNotNull()), lambda i: i.cast("string")))
    return hits.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                       _sha256(F.array_join(items, ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """How many words each document loses because an earlier text has the passage, and a digest of the rest."""
    return drop_repeated_passages(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds 512 tokens."""
    return (token_counts(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
            .withColumn("over_limit", F.col("n_tokens") > 512))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """How probable each document is to a suffix tree and to word counts learned from six sevenths of them."""
    docs = read_table(spark, base, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return score_texts(docs.withColumn("held_out", held_out))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is good and that it is toxic, and whether to keep it."""
    found = classify(read_table(spark, base, "documents"), read_table(spark, base, "labels"), ["quality", "toxic"])
    return found.withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts that quality rules look at, and whether each document passes them."""
    return judge_quality(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "bits")


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, rare words counting most."""
    return search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
