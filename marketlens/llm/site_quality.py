"""Classify texts by their words and by what is known of the site they come from.

Labelled texts show which words, word beginnings, word endings and shapes of a
text go with a label. Each such feature that differs significantly has a
weight, the log ratio of how often it occurs with and without the label. A
text's weights for and against are summed apart, since longer texts gather
more of both, and a logistic regression turns the two sums into evidence.
Weights are squared first, so that one strong feature outdoes many weak ones.

The evidence meets a prior from the text's site. Labels are counted for each
host and for each path within it. The share of a path is shrunk towards its
host's, and the host's towards the share over all labels, each as far as its
few labels and the spread between sites suggest. Sites without labels have
their parent's share.

Defined results: a null text has no evidence and is judged by its site alone.
Null host or path values are sites of their own. Documents without labels are
scored like all others. Labels are ignored if they are null, have no document or
contradict another label of the same document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import flat_text, text_slices
from marketlens.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, WordHasher, mix
from marketlens.session import materialize


#: Lengths in bytes of the word beginnings that count as features. Words built from one stem share the longer ones.
BEGINNINGS = (5, 6, 7, 8)


class FeatureFinder:
    """Features of texts as 64-bit numbers."""

    def __init__(self) -> None:
        self.of_words = WordHasher(NOT_ALPHANUMERIC, fold_case=True)
        self.of_tokens = WordHasher(WHITE_SPACE, fold_case=False)

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (row, feature) pairs, as two arrays."""
        flat, bounds = flat_text(column)
        words, tokens = self.of_words.words(flat, bounds), self.of_tokens.words(flat, bounds)
        rows = np.arange(len(column))
        word_row, token_row = np.repeat(rows, np.diff(words.first)), np.repeat(rows, np.diff(tokens.first))
        long = words.ends - words.starts > 4
        start, end = words.starts[long], words.ends[long]
        begins = [self.of_words.spans(flat, start, np.minimum(start + k, end)) for k in BEGINNINGS]
        endings = self.of_tokens.spans(flat, np.maximum(tokens.ends - 2, tokens.starts), tokens.ends)

        # The share of distinct words, by how many there are: repetition is the more telling the longer a text is.
        keys = np.unique(mix(words.hashes + mix(word_row.astype(np.uint64))), return_index=True)[1]
        total = np.maximum(np.diff(words.first), 1)
        distinct = np.bincount(word_row[keys], minlength=len(rows)) / total
        shapes = (np.log2(total).astype(np.uint64) << np.uint64(8)) + (distinct * 10).astype(np.uint64)

        row = np.concatenate([word_row, *(word_row[long] for _ in begins), token_row, rows])
        feature = np.concatenate([mix(values + np.uint64(kind)) for kind, values in enumerate((words.hashes, *begins, endings, shapes))])
        once = np.unique(mix(feature + mix(row.astype(np.uint64))), return_index=True)[1]
        return row[once], feature[once]


def _feature_counts(labels: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = FeatureFinder()
        for batch in text_slices(batches, max_bytes=1 << 21):
            row, feature = finder.find(batch["text"])
            features, inverse = np.unique(feature, return_inverse=True)
            counts = [np.bincount(inverse, weights=batch[c].to_numpy(zero_copy_only=False)[row]) for c in labels]
            yield pa.RecordBatch.from_arrays(
                [pa.array(features.view(np.int64)), pa.array(np.bincount(inverse)), *(pa.array(c.astype(np.int64)) for c in counts)],
                ["feature", "n", *labels])
    return run


def learn_evidence(texts: DataFrame, labels: list[str], least_g: float = 20.0, least_weight: float = 1.0,
                   least_texts: int = 5) -> dict[str, tuple]:
    """For each 0/1 column in ``labels``: telling features, sorted, and their log ratios.

    Its G statistic must reach ``least_g``, and the log ratio ``least_weight``:
    slight differences of many common words say more about a text's length
    than about its label.
    """
    totals = texts.agg(F.count(F.lit(1)), *(F.sum(c) for c in labels)).first()
    counts = (texts.select("text", *(F.col(c).cast("int") for c in labels))
              .mapInArrow(_feature_counts(labels), "feature long, n long, " + ", ".join(f"{c} long" for c in labels))
              .groupBy("feature").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in labels))
              .where(F.col("n") >= least_texts))
    made = {}
    for label, positive in zip(labels, totals[1:]):
        positive = positive or 0
        negative = totals[0] - positive
        with_, without = F.col(label) + 0.5, F.col("n") - F.col(label) + 0.5
        weight = F.log(with_ / (positive + 1)) - F.log(without / (negative + 1))
        expected = F.col("n") * (positive / max(1, totals[0]))

        def surprise(seen: Column, expected: Column) -> Column:
            return F.when((seen > 0) & (expected > 0), 2 * seen * F.log(seen / expected)).otherwise(0.0)

        g = surprise(F.col(label), expected) + surprise(F.col("n") - F.col(label), F.col("n") - expected)
        found = (counts.select("feature", weight.alias("weight"), g.alias("g"))
                 .where((F.abs("weight") > least_weight) & (F.col("g") > least_g)).toArrow())
        features, weights = found["feature"].to_numpy().view(np.uint64), found["weight"].to_numpy()
        order = np.argsort(features)
        made[label] = (features[order], weights[order])
    return made


def _evidence(learned: dict[str, tuple]) -> Callable:
    """For each label, a text's weights for and against it; other columns pass through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = FeatureFinder()
        for batch in text_slices(batches):
            row, feature = finder.find(batch["text"])
            columns = []
            for features, weights in learned.values():
                at = np.minimum(np.searchsorted(features, feature), max(0, len(features) - 1))
                known = features[at] == feature if len(features) else np.zeros(len(feature), dtype=bool)
                found = weights[at[known]] if len(features) else weights
                for part in (np.maximum(found, 0), np.minimum(found, 0)):
                    columns.append(pa.array(np.bincount(row[known], weights=part * abs(part), minlength=len(batch)).astype(np.float64)))
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *columns], [*others, *_sums(learned)])
    return run


def _sums(labels: Iterable[str]) -> list[str]:
    return [f"{c}_{side}" for c in labels for side in ("for", "against")]


def calibrate(texts: DataFrame, learned: dict[str, tuple]) -> dict[str, tuple[float, float, float]]:
    """For each label, how its two sums add to a log likelihood ratio: constant, for, against."""
    labels = list(learned)
    sums = texts.select(*labels, "text").mapInArrow(
        _evidence(learned), ", ".join([f"{c} int" for c in labels] + [f"{c} double" for c in _sums(labels)])).cache()
    made = {}
    for c in labels:
        n, positive = sums.agg(F.count(F.lit(1)), F.coalesce(F.sum(c), F.lit(0))).first()
        made[c] = (0.0, 0.0, 0.0)
        if 0 < positive < n:
            rows = VectorAssembler(inputCols=_sums([c]), outputCol="features").transform(sums)
            model = LogisticRegression(labelCol=c, regParam=1e-4).fit(rows)
            made[c] = (model.intercept - math.log(positive / (n - positive)), *map(float, model.coefficients))
    sums.unpersist()
    return made


def shrunk(share: Column, n: Column, parent: Column, strength: Column) -> Column:
    """A site's share of positives, moved towards its parent's as if ``strength`` more labels had shown that."""
    return (share * n + strength * parent) / (n + strength)


def _strengths(sites: DataFrame, labels: list[str]) -> DataFrame:
    """One row: for each label, how many labels the prior is worth, from the spread between sites beyond chance."""
    columns = []
    for c in labels:
        mean = F.sum(c) / F.sum("n")
        within = F.sum(F.col(c) * (1 - F.col(c) / F.col("n"))) / F.sum("n")
        spread = F.sum(F.col(c) * F.col(c) / F.col("n")) / F.sum("n") - mean * mean
        chance = within * F.count(F.lit(1)) / F.sum("n")
        columns.append(F.greatest(F.lit(1.0), F.least(F.lit(1e4), within / F.greatest(spread - chance, F.lit(1e-6)))).alias(f"{c}_strength"))
    return sites.agg(*columns)


def site_shares(labelled: DataFrame, labels: list[str]) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """Shrunk shares by path (host, path, ...) and by host (host, ...), and the shares over all labels."""
    paths = materialize(labelled.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in labels)))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in labels))
    sums = paths.agg(F.sum("n"), *(F.sum(c) for c in labels)).first()
    overall = {c: ((s or 0) + 0.5) / ((sums[0] or 0) + 1) for c, s in zip(labels, sums[1:])}
    hosts = hosts.crossJoin(F.broadcast(_strengths(hosts, labels))).select("host", *(
        shrunk(F.col(c) / F.col("n"), F.col("n"), F.lit(overall[c]), F.col(f"{c}_strength")).alias(f"{c}_host") for c in labels))
    paths = (paths.crossJoin(F.broadcast(_strengths(paths, labels))).withColumnRenamed("host", "_host")
             .join(hosts, F.col("_host").eqNullSafe(F.col("host"))).select("host", "path", *(
                 shrunk(F.col(c) / F.col("n"), F.col("n"), F.col(f"{c}_host"), F.col(f"{c}_strength")).alias(f"{c}_path") for c in labels)))
    return paths, hosts, overall


def classify(docs: DataFrame, labels: DataFrame, kinds: list[str], host: str = "source", path: str = "lang",
             max_training_texts: int = 20_000, most_evidence: float = 12.0) -> DataFrame:
    """One row for each row of ``docs``: doc_id and, for each of ``kinds``, the probability of that label.

    ``labels`` has doc_id and a 0/1 column for each of ``kinds``. All of them
    count towards the sites. Evidence of words is learned from about
    ``max_training_texts`` labelled texts, chosen by a hash of their ids.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
                        F.col(path).cast("string").alias("path"), "text")
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(k).cast("int").alias(k) for k in kinds))
             .dropna().groupBy("doc_id").agg(*(F.max(k).alias(k) for k in kinds), F.count_distinct(*kinds).alias("_kinds"))
             .where("_kinds = 1").drop("_kinds"))
    share = min(1.0, max_training_texts / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = materialize(texts.join(F.broadcast(chosen), "doc_id").select("text", *kinds))
    learned = learn_evidence(training, kinds)
    scale = calibrate(training, learned)

    paths, hosts, overall = site_shares(texts.drop("text").join(known, "doc_id"), kinds)
    scored = texts.mapInArrow(_evidence(learned), "doc_id long, host string, path string, " + ", ".join(f"{c} double" for c in _sums(kinds)))
    paths = paths.select(F.col("host").alias("_h"), F.col("path").alias("_p"), *(f"{k}_path" for k in kinds))
    hosts = hosts.select(F.col("host").alias("_hh"), *(f"{k}_host" for k in kinds))
    joined = (scored.join(paths, F.col("host").eqNullSafe(F.col("_h")) & F.col("path").eqNullSafe(F.col("_p")), "left")
              .join(hosts, F.col("host").eqNullSafe(F.col("_hh")), "left"))

    def posterior(kind: str) -> Column:
        prior = F.coalesce(f"{kind}_path", f"{kind}_host", F.lit(overall[kind]))
        prior = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), prior))
        constant, for_, against = scale[kind]
        evidence = constant + for_ * F.col(f"{kind}_for") + against * F.col(f"{kind}_against")
        evidence = F.greatest(F.lit(-most_evidence), F.least(F.lit(most_evidence), evidence))
        return 1 / (1 + F.exp(-(F.log(prior / (1 - prior)) + evidence)))

    return joined.select("doc_id", *(posterior(k).alias(k) for k in kinds))
