"""Each text operator against a plain Python version over a small corpus with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import time
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import queries
from marketlens.llm.near_duplicates import least_matches
from marketlens.llm.packing import fillings, plan_packing

SPACES = " \t\n\v\f\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def low(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def order(doc_id) -> tuple:
    return (doc_id is not None, doc_id or 0)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_empty_tables_give_empty_results(spark, empty_corpus):
    for query in (queries.shared_lines, queries.near_duplicate_groups, queries.packed_sequences, queries.judged_urls, queries.benchmark_overlap,
                  queries.passages_removed, queries.document_tokens, queries.document_scores, queries.document_quality, queries.rule_verdicts,
                  queries.similar_vectors, queries.documents_for_items):
        assert query(spark, empty_corpus).count() == 0, query.__name__


@pytest.mark.parametrize("hot_lines", [0, 100_000])
def test_shared_lines(spark, corpus, documents, hot_lines):
    from marketlens.llm.line_dedup import drop_repeated_lines
    holders = defaultdict(set)
    for doc, text in documents:
        for line in (text or "").split("\n"):
            holders[low(line.strip(SPACES))].add(order(doc))
    want = Counter()
    for doc, text in documents:
        lines = (text or "").split("\n")
        keys = [low(x.strip(SPACES)) for x in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 40 or len(holders[k]) < 5 or max(holders[k]) == order(doc)]
        want[doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))] += 1
    assert sum(n for (_, _, dropped, _), n in want.items() if dropped) > 20
    assert rows(queries.shared_lines(spark, corpus)) == want
    table = spark.read.parquet(f"{corpus}/documents.parquet")
    full = drop_repeated_lines(table, hot_lines=hot_lines)
    assert full.columns == [*table.columns, "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, sha(r.text or "")) for r in full.collect()) == want


def near_duplicate_truth(documents) -> Counter:
    sets = []
    for doc, text in documents:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    n = len(sets)
    links = [[j for j in range(n) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(n)]
    want, seen = Counter(), {}
    for i in range(n):
        if i not in seen:
            group, todo = {i}, [i]
            while todo:
                new = set(links[todo.pop()]) - group
                group |= new
                todo += new
            ids = [documents[j][0] for j in group if documents[j][0] is not None]
            seen.update(dict.fromkeys(group, min(ids, default=None)))
        want[documents[i][0], seen[i], len(links[i]), 1 if not sets[i] else sum(s == sets[i] for s in sets)] += 1
    return want


def test_near_duplicate_groups(spark, corpus, documents):
    want = near_duplicate_truth(documents)
    assert sum(r[2] > 0 for r in want) > 20
    assert rows(queries.near_duplicate_groups(spark, corpus)) == want


def test_near_duplicates_in_small_tiles(spark, corpus, documents):
    from marketlens.llm.near_duplicates import near_duplicates
    found = near_duplicates(spark.read.parquet(f"{corpus}/documents.parquet"), bucket_tile=2, cluster_tile=2)
    assert rows(found.select("doc_id", "class_id", "n_links", "n_copies")) == near_duplicate_truth(documents)


def test_one_near_duplicate_of_each_group_stays(spark, corpus):
    from marketlens.llm.near_duplicates import drop_near_duplicates, near_duplicates
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = near_duplicates(docs)
    worded = groups.where("group is not null").select("group").distinct().count()
    assert kept.count() == worded + groups.where("group is null").count()
    assert near_duplicates(kept).where("n_links > 0").count() == 0


def test_pairs_at_the_threshold_survive_pruning():
    for k, least in least_matches(0.8, 1e-5).items():
        missed = sum(math.comb(k, m) * 0.8 ** m * 0.2 ** (k - m) for m in range(least))
        assert missed < 1e-4 and least > 0.3 * k


def test_packed_sequences(spark, corpus, documents):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    want = Counter()
    for doc, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at:at + 4096]
            want[doc, k, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))] += 1
    found = queries.packed_sequences(spark, corpus).collect()
    assert Counter(tuple(r)[:5] for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) <= -(-sum(r.length for r in found) // 4096) + 1


def test_pieces_can_carry_their_ids(spark, corpus):
    from marketlens.llm.packing import pack_documents
    found = pack_documents(spark.read.parquet(f"{corpus}/documents.parquet"), queries.tokenizer_file("word_bpe_49k.json"),
                           capacity=64, with_ids=True, bucket_rows=10).collect()
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in found)
    assert len({(r.sequence_id, r.offset) for r in found}) == len(found)


def test_packing_plans_use_every_piece_and_come_near_the_bound():
    rng = np.random.default_rng(3)
    for sizes in (rng.integers(1, 101, 500), rng.integers(30, 60, 300), np.full(90, 51), rng.integers(20, 101, 7), np.array([], dtype=int)):
        counts = np.bincount(sizes, minlength=101)
        plan, used = plan_packing(counts, 100), np.zeros(101, dtype=int)
        for pieces, repeat in plan.runs:
            assert sum(pieces) <= 100
            np.add.at(used, list(pieces), repeat)
        assert (used == counts).all()
        first_fit: list[int] = []
        for s in sorted(sizes.tolist(), reverse=True):
            k = next((k for k, left in enumerate(first_fit) if left >= s), len(first_fit))
            first_fit[k:k + 1] = [(first_fit[k] if k < len(first_fit) else 100) - s]
        assert plan.sequences <= len(first_fit)
    assert fillings(np.array([0, 0, 3, 3, 0, 0, 0, 0]), 7)[0] in {(3, 2, 2), (2, 2, 3)}


def test_judged_urls(spark, corpus):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
    want = Counter()
    for page, url in spark.read.parquet(f"{corpus}/pages.parquet").select("page_id", "url").collect():
        rest = (url or "").partition("://")[2]
        host = low(re.match(r"[^/?#]*", rest)[0])
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        fits = [(len(r), r, v) for r, v in rules for h, p in [(r[:r.index("/")], r[r.index("/"):])]
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        want[page, host, path, rule, verdict] += 1
    assert {r[3] for r in want} == {None, *(r for r, _ in rules)}
    assert rows(queries.judged_urls(spark, corpus)) == want


def test_cascade_is_exact_over_its_universe():
    from marketlens.llm.url_filter import cascade, member
    keys = np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, 50_000)
    listed, others = keys[:900], keys[900:]
    levels = cascade(listed, len(others), lambda level: others[level.passes(others)])
    assert len(levels) > 1 and member(levels, listed).all() and not member(levels, others).any()
    assert not member(cascade(listed[:0], 5, lambda level: others), others).any()


@pytest.mark.parametrize("most_grams", [1_000_000, 40])
def test_benchmark_overlap(spark, corpus, documents, most_grams):
    from marketlens.llm.decontamination import benchmark_hits
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text or ""))
    windows = defaultdict(set)
    items = spark.read.parquet(f"{corpus}/benchmark.parquet")
    for item, text in items.select("item_id", "text").collect():
        w = split(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    want = Counter()
    for doc, text in documents:
        w, hit, found = split(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        want[doc, len(w), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit)] += 1
    assert sum(r[5] for r in want) > 20
    assert rows(queries.benchmark_overlap(spark, corpus)) == want and max(want.values()) > 1
    parts = benchmark_hits(spark.read.parquet(f"{corpus}/documents.parquet"), items, max_broadcast_grams=most_grams)
    assert sorted((order(r.doc_id), r.n_words, r.n_hit) for r in parts.collect()) == sorted((order(r[0]), *r[1:3]) for r in want.elements())


def test_passages_removed(spark, corpus, documents):
    first: dict[tuple, tuple] = {}
    for doc, text in documents:
        w = words(text)
        for i in range(len(w) - 19):
            key = tuple(w[i:i + 20])
            first[key] = min(first.get(key, ((True, math.inf), 0)), (order(doc), i))
    want = Counter()
    for doc, text in documents:
        w = words(text)
        gone = {j for i in range(len(w) - 19) if first[tuple(w[i:i + 20])] < (order(doc), i) for j in range(i, i + 20)}
        want[doc, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))] += 1
    assert sum(r[2] > 0 for r in want) > 20
    assert rows(queries.passages_removed(spark, corpus)) == want


def test_repeats_across_blocks_and_batches(spark, corpus, documents, monkeypatch):
    """The same answer when hardly any repeat falls within one task's block."""
    from marketlens.llm import repeated_passages as rp
    want = rows(queries.passages_removed(spark, corpus))
    whole = rp._spots
    monkeypatch.setattr(rp, "_spots", lambda window, seed_words: whole(window, seed_words, block_words=1))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert rows(queries.passages_removed(spark, corpus)) == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_windows_with_half_a_hash_in_common_are_no_repeats(spark):
    from marketlens.llm.repeated_passages import drop_repeated_passages
    from marketlens.llm.words import WHITE_SPACE, WordHasher, ngram_hashes
    shared, n = " ".join(f"w{k}" for k in range(19)), 300_000  # made up: texts that differ in their last word only
    flat = np.frombuffer(" ".join([shared, *map(str, range(n))]).encode(), dtype=np.uint8)
    hashes = WordHasher(WHITE_SPACE, fold_case=False).words(flat, np.array([0, len(flat)])).hashes
    texts = np.concatenate([np.tile(hashes[:19], (n, 1)), hashes[19:, None]], axis=1)
    half = ngram_hashes(texts.reshape(-1), 20)[::20] >> np.uint64(32)
    _, inverse, counts = np.unique(half, return_inverse=True, return_counts=True)
    alike = [(int(k), f"{shared} {k}") for k in np.flatnonzero(counts[inverse] > 1)]
    assert len(alike) > 4
    docs = spark.createDataFrame(spark.sparkContext.parallelize(alike, len(alike)), "doc_id long, text string")
    assert drop_repeated_passages(docs).where("n_removed > 0").count() == 0


def test_windows_around_a_shared_passage_spread(spark):
    from marketlens.llm.repeated_passages import meeting_windows
    passage = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(k, f"a{k} b{k} c{k} {passage} d{k} e{k}") for k in range(400)], "doc_id long, text string").repartition(4)
    sizes = [r["count"] for r in meeting_windows(docs, 20, 10).groupBy("key").count().collect()]
    assert len(sizes) > 400 and max(sizes) <= 4  # one row for each task at most


def test_document_tokens(spark, corpus, documents):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    want = Counter()
    for doc, text in documents:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want[doc, len((text or "").encode()), n, n > 512] += 1
    assert rows(queries.document_tokens(spark, corpus)) == want


def test_tokens_of_long_runs():
    from marketlens.llm.token_counts import counter
    path = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        count = counter(f.read()).count
    rng = np.random.default_rng(2)
    letters = ["".join(rng.choice(list(kinds), n)) for kinds, n in (("etaoin", 3000), ("abcdefghijklmnopqrstuvwxyz", 300_000), ("aab", 700), ("éßjщ語", 2000))]
    texts = [*letters, "a" * 5001, " " * 4000, "=" * 3333 + letters[0], "7" * 999, "x " + letters[3] + " x"]
    assert count(texts) == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    start = time.perf_counter()
    count(["".join(rng.choice(list("etaoinshrdlu"), 1_000_000))])
    assert time.perf_counter() - start < 60


def test_document_scores(spark, corpus, documents):
    def held(doc) -> bool:
        return doc is not None and zlib.crc32(str(doc).encode()) % 7 == 2
    counts = Counter(t for doc, text in documents if not held(doc) for t in [*words(low(text or "")), None])
    total, kinds = sum(counts.values()), len(counts)
    found = sorted(queries.document_scores(spark, corpus).collect(), key=lambda r: (order(r.doc_id), r.n_tokens, r.base_score))
    want = []
    for doc, text in documents:
        tokens = [*words(low(text or "")), None]
        want.append((doc, held(doc), len(tokens), sum(t in counts for t in tokens), total,
                     sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens)))
    want.sort(key=lambda r: (order(r[0]), r[2], r[5]))
    assert [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in found] == [r[:5] for r in want]
    assert np.allclose([r.base_score for r in found], [r[5] for r in want])
    assert all(r.score < 0 for r in found)


def test_suffix_tree_beats_word_counts_on_held_out_documents(spark):
    found = queries.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    score, base = found.where("held_out").agg({"score": "sum", "base_score": "sum"}).select("sum(score)", "sum(base_score)").first()
    assert score > base


def follows(texts: list[bytes], depth: int) -> dict[bytes, Counter]:
    """What follows each context of up to ``depth`` bytes."""
    found: dict[bytes, Counter] = defaultdict(Counter)
    for text in texts:
        for i in range(depth, len(text)):
            for k in range(depth + 1):
                found[text[i - k:i]][text[i]] += 1
    return found


def predict(found: dict[bytes, Counter], context: bytes, symbol: int, least_count: int, gain: float) -> float:
    shorter = predict(found, context[1:], symbol, least_count, gain) if context else 1 / 256
    seen = found.get(context, Counter())
    total = seen.total()
    if context and total:
        suffix = found[context[1:]]
        better = sum(n * math.log(n / total / (suffix[x] / suffix.total())) for x, n in seen.items())
        if total < least_count or better <= gain * len(seen):
            return shorter
    return (seen[symbol] + len(seen) * shorter) / (total + len(seen)) if total else shorter


def test_scores_come_from_the_longest_context_in_the_tree(spark, corpus, documents):
    from marketlens.llm.suffix_tree import running_text, score_texts
    held = [doc is not None and doc % 5 == 0 for doc, _ in documents]
    texts = [running_text([text], 3) for _, text in documents]
    found = follows([t for t, h in zip(texts, held) if not h], 3)
    table = spark.createDataFrame([(doc, text, h) for (doc, text), h in zip(documents, held)], "doc_id long, text string, held_out boolean")
    got = score_texts(table.repartition(5), depth=3, least_count=4, gain=1.0, block_bytes=30_000).select("doc_id", "score").collect()
    known: dict[bytes, float] = {}
    want = []
    for (doc, _), text in zip(documents, texts):
        grams = [text[i - 3:i + 1] for i in range(3, len(text))]
        known |= {g: math.log10(predict(found, g[:3], g[3], 4, 1.0)) for g in set(grams) - known.keys()}
        want.append((order(doc), sum(known[g] for g in grams)))
    assert np.allclose([s for _, s in sorted((order(r.doc_id), r.score) for r in got)], [s for _, s in sorted(want)])


def test_counts_from_many_parts_take_little_memory():
    from marketlens.llm.common import Counts
    counts, keys = Counts(), np.arange(-200_000, 200_000)
    for k in range(1, 15):
        counts.add(keys[::-1], np.full(len(keys), k))
        assert sum(len(part) for part, _ in counts.parts) < 1_000_000
    found, often = counts.total()
    assert np.array_equal(found, keys) and (often == 105).all()


def test_order_of_words_changes_the_score(spark, corpus, documents):
    from marketlens.llm.suffix_tree import score_texts
    phrase = "of the people by the people for the people"  # made up, so that word order matters
    shuffled = " ".join(sorted(phrase.split()))
    rows = [*((1, phrase, False) for _ in range(50)), (2, phrase, True), (3, shuffled, True)]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert found[2].base_score == pytest.approx(found[3].base_score) and found[2].score > found[3].score + 3


def test_suffix_tree_predictions_sum_to_one(spark):
    from marketlens.llm.suffix_tree import learn_tree, running_text
    made_up = [running_text([t], 3) for t in ("banana bandana", "cabana nab ban", "cabbage bandage banana")]
    seen = Counter(t[i - 3:i + 1] for t in made_up for i in range(3, len(t)))
    contexts = {g[:3] for g in seen} | {b"xyz", b"zan"}
    rows = [(int.from_bytes(c + bytes([x]), "big"), seen[c + bytes([x])]) for c in contexts for x in range(256)]
    tree = learn_tree(spark.createDataFrame(rows, "code long, trained long"), 3, 2, 0.1)
    sums = tree.groupBy(F.shiftright("code", 8)).agg(F.sum("p"), F.countDistinct("p")).collect()
    assert len(sums) == len(contexts) > 20 and all(math.isclose(r[1], 1, rel_tol=1e-9) for r in sums)
    assert max(r[2] for r in sums) > 3


def test_rule_counts(spark, corpus, documents):
    want = Counter()
    for doc, text in documents:
        w, text = words(text), text or ""
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        often = Counter(windows)
        again = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if words(x)]
        want[doc, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
             len(w) < 20 or 100 * len(again) > 30 * len(w)] += 1
    found = queries.rule_verdicts(spark, corpus)
    assert rows(found.drop("kept", "bits")) == want
    assert found.where("kept and base_failed").count() == 0


def test_copies_of_one_text_do_not_change_the_verdict_on_others(spark, corpus):
    from marketlens.llm.perplexity_rules import judge_quality
    docs = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text", "lang")
    one = docs.where("lang = 'fr' and length(text) > 500").orderBy("doc_id").limit(1)
    copies = one.crossJoin(spark.range(1000)).select((-1 - F.col("id")).alias("doc_id"), "text", "lang")
    alone, among_copies = (judge_quality(d).where("doc_id is null or doc_id >= 0").select("doc_id", "text_key", "kept", F.round("bits", 6))
                           for d in (docs, docs.unionAll(copies)))
    assert rows(among_copies) == rows(alone)


def test_character_model_sums_to_one(spark):
    from marketlens.llm.perplexity_rules import ORDER, UNIT_BITS, character_ngrams, kneser_ney
    text = "the cat sat on the mat. The dog sat on 42 logs, and that was that. Да, это был кот.\n" * 3
    seen = Counter(character_ngrams(pa.array([text]))[0].tolist())
    assert len(seen) == len({text[i:i + ORDER] for i in range(len(text) - ORDER + 1)})
    contexts = sorted({g >> UNIT_BITS for g in seen})[::8] + [5]
    every = spark.createDataFrame([(c,) for c in contexts], "context long").crossJoin(spark.range(1 << UNIT_BITS)).select(
        (F.shiftleft("context", UNIT_BITS) + F.col("id")).alias("ngram"), F.lit(0).cast("long").alias("n"))
    ngrams = spark.createDataFrame(list(seen.items()), "ngram long, n long").unionAll(every).groupBy("ngram").agg(F.sum("n").alias("n"))
    # All characters are listed after each context, and after each of its suffixes.
    sums = kneser_ney(ngrams).groupBy(F.shiftright("ngram", UNIT_BITS).alias("context")).agg(F.sum(F.pow(F.lit(2.0), -F.col("bits"))).alias("p"), F.count("*").alias("n"))
    found = [r.p for r in sums.where(F.col("n") == 1 << UNIT_BITS).collect()]
    assert len(found) == len(contexts) > 5 and np.allclose(found, 1, atol=1e-4)


def test_letters_of_all_scripts_stay_apart(spark):
    from marketlens.llm.perplexity_rules import judge_quality
    rng = random.Random(3)
    made_up = ["".join(rng.choices("ぁあぃいぅうぇえ", k=rng.randint(2, 5))) for _ in range(40)]
    texts = [" ".join(rng.choices(made_up, k=80)) for _ in range(200)]
    other = re.sub("[ぁ-え]", lambda m: chr(ord(m[0]) + 8), texts[0])  # the same pattern in letters that no other text has
    docs = spark.createDataFrame([*enumerate([*texts, other])], "doc_id long, text string").withColumn("lang", F.lit("ja"))
    judged = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert judged[200].bits > judged[0].bits + 4
    assert judged[0].kept and not judged[200].kept


def test_rare_ngrams_are_looked_up(spark, corpus):
    from marketlens.llm.perplexity_rules import judge_quality
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    few, all_of_them = (rows(judge_quality(docs, most_frequent=n).withColumn("bits", F.round("bits", 6))) for n in (100, 1 << 20))
    assert few == all_of_them


def held_out_documents(spark, share: int):
    """Documents of the given tables and their labels, cut by a hash of the id."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{n}.parquet") for n in ("documents", "labels"))
    test = "pmod(xxhash64(doc_id, 7), 100) < " + str(share)
    return docs, labels.where(f"not {test}"), labels.where(test)


def test_contradicting_labels_are_ignored(spark):
    from marketlens.llm.site_quality import classify
    docs = spark.createDataFrame([(k, f"text {k}", f"site{k % 2}", "en") for k in range(60)], "doc_id long, text string, source string, lang string")
    plain = [(k, k % 2) for k in range(40)]
    odd = [(0, 0), (1, 1), *((k, side) for k in range(40, 60) for side in (0, 1)), (None, 1), (5000, 1)]  # equal, contradicting, lost

    def found(rows):
        return {r.doc_id: r.good for r in classify(docs, spark.createDataFrame(rows, "doc_id long, good int"), ["good"]).collect()}
    assert found(plain + odd) == pytest.approx(found(plain)) and found(plain)[41] > 0.5 > found(plain)[40]


def test_classifier_on_held_out_labels(spark):
    from marketlens.llm.site_quality import classify
    docs, train, test = held_out_documents(spark, 30)
    found = classify(docs, train, ["quality", "toxic"])
    assert found.count() == docs.count()
    judged = found.withColumnsRenamed({"quality": "p_quality", "toxic": "p_toxic"}).join(test, "doc_id").toPandas()
    for label in ("quality", "toxic"):
        hit = (judged[f"p_{label}"] >= 0.5) == (judged[label] == 1)
        assert hit[judged[label] == 1].mean() > 0.9 and hit[judged[label] == 0].mean() > 0.9, label


def test_rules_keep_good_documents(spark):
    from marketlens.llm.perplexity_rules import judge_quality
    docs, _, test = held_out_documents(spark, 100)
    judged = judge_quality(docs).join(test, "doc_id").where("not base_failed").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.98
    assert judged[judged.quality == 0].kept.mean() < 0.7


def runs_of(words: list, least_exponent: int, least_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, found by comparing all words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // least_exponent + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(least_length, least_exponent * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least_exponent,least_length", [(2, 2), (3, 1), (4, 6)])
def test_runs_of_made_up_words(least_exponent, least_length):
    from marketlens.llm.periodic_runs import find_runs
    from marketlens.llm.words import mix
    rng = random.Random(7)
    for _ in range(600):
        texts = []
        for _ in range(rng.randint(1, 4)):
            kinds = rng.choice([1, 2, 3, 9])
            text = [rng.randrange(kinds) for _ in range(rng.choice([0, 1, 5, 20, 70]))]
            unit = [rng.randrange(kinds + 1) for _ in range(rng.randint(1, 9))]
            at = rng.randint(0, len(text))
            texts.append(text[:at] + (unit * 9)[:rng.randint(0, 9 * len(unit))] + text[at:])
        first = np.cumsum([0, *map(len, texts)])
        found = find_runs(mix(np.array(sum(texts, []), dtype=np.uint64) + np.uint64(5)), first, least_exponent, least_length)
        want = [(a + at, a + at + n, q) for text, at in zip(texts, first.tolist()) for a, n, q in runs_of(text, least_exponent, least_length)]
        assert list(zip(*(c.tolist() for c in found))) == want


def test_collapsed_runs(spark, corpus, documents):
    from marketlens.llm.periodic_runs import collapse_runs
    made_up = [(1, "a b " * 9 + "end"), (2, "x " * 5), (3, "x\t" * 6), (4, None), (4, "la la la la la la di da"), (None, "p q r " * 40 + "p q")]
    docs = spark.createDataFrame([*documents, *made_up], "doc_id long, text string").selectExpr("*", "1 AS n_words", "2 AS runs")
    want = Counter()
    for doc, text in [*documents, *made_up]:
        w = words(text)
        found = runs_of(w, 4, 6)
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        want[doc, len(w), tuple(found), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert sum(bool(r[2]) for r in want) > 5
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.text) for r in collapse_runs(docs).collect()) == want


@pytest.mark.parametrize("bundle_items,shard_docs", [(256, 8192), (5, 40)])
def test_lexical_search(spark, corpus, documents, bundle_items, shard_docs):
    from marketlens.llm.lexical_search import search
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low(text or ""))
    docs = [(doc, Counter(split(text))) for doc, text in documents if split(text)]
    n, total = len(docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    table = spark.read.parquet(f"{corpus}/benchmark.parquet")
    items = defaultdict(set)
    for item, text in table.select("item_id", "text").collect():
        items[item] |= set(split(text))
    want = {}
    for item, terms in items.items():
        scores = []
        for doc, c in docs:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            scores += [(-score, order(doc), doc)] if score else []
        want |= {(item, k + 1): (doc, -score) for k, (score, _, doc) in enumerate(sorted(scores, key=lambda s: s[:2])[:20])}
    found = search(spark.read.parquet(f"{corpus}/documents.parquet"), table, 20, bundle_items, shard_docs).collect()
    assert len(found) == len(want) > 100
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found} == want


def test_nearest_vectors_are_mostly_the_true_ones(spark):
    from marketlens.llm.vector_graph import nearest_vectors
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))
    vectors[1000:2000] = vectors[7]  # one vector that a third of all rows have
    odd = [(9001, None), (9002, []), (9003, [0.0] * 24), (9004, [1.0] * 23 + [float("nan")]), (9005, [1.0] * 23 + [None]), (None, [1.0] * 24),
           (9006, [1.0, 2.0]), (9007, [2.0, 1.0]), (9008, [float("inf")] * 24)]
    rows = [*enumerate(vectors.tolist()), *odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'clash' AS key", "0 AS shard").repartition(8)
    queries = table.where("vec_id % 20 = 0 OR vec_id > 9000")
    found = defaultdict(list)
    for r in nearest_vectors(table, queries, k=10, shard_vectors=700, query_block=40).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == {*range(0, 3000, 20), 9006, 9007}
    assert found[9006] == [(9007, 4.0)] and found[9007] == [(9006, 4.0)]
    hits = []
    for query in range(0, 3000, 20):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        true = np.lexsort((np.arange(3000), -np.round(score, 9)))[:10]
        ids = [i for i, _ in found[query]]
        assert len(set(ids)) == 10 and query not in ids and np.allclose([s for _, s in found[query]], score[ids])
        hits.append(len(set(ids) & set(true.tolist())) / 10)
    assert np.mean(hits) > 0.95


def test_every_query_finds_the_given_vectors(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    found = defaultdict(set)
    for r in queries.similar_vectors(spark, base).collect():
        found[r.query_id].add(r.vec_id)
    true = {}
    for q in np.flatnonzero(ids % 20 == 0):
        near = ids[np.argsort(-(vectors @ vectors[q]), kind="stable")]
        true[int(ids[q])] = set(near[near != ids[q]][:20].tolist())
    assert np.mean([len(found[q] & near) / 20 for q, near in true.items()]) > 0.9


def test_letters_that_come_apart_before_a_comma(spark):
    """Token ids of every letter that normalises to several characters, as the library gives them."""
    from marketlens.llm.packing import Encoder
    path = queries.tokenizer_file("word_bpe_49k.json")
    letters = [c for c in map(chr, range(0x80, 0x20000)) if c.isalpha() and len(unicodedata.normalize("NFC", c.lower())) > 1]
    assert len(letters) > 50
    texts = [f"a{c}, b {c}. {c}{c},x হয়, না" for c in letters]  # made up
    tokenizer, encoder = Tokenizer.from_file(path), Encoder(open(path, encoding="utf-8").read())
    assert encoder.encode(texts) == [struct.pack(f"<{len(ids)}I", *ids) for ids in (tokenizer.encode(t, add_special_tokens=False).ids for t in texts)]


def test_short_pieces_fill_sequences_without_waste():
    from marketlens.llm.packing import _descend
    counts = np.zeros(4097, dtype=np.int64)
    counts[10:60] = np.random.default_rng(2).integers(8_000, 12_000, 50)
    tokens = int((counts * np.arange(4097)).sum())
    plan, _ = _descend(counts, 4096, tokens * 4096, 0)
    assert plan.sequences <= -(-tokens // 4096) + 2


def test_stages_keep_columns_with_the_names_they_use(spark, corpus):
    import corpus_pipeline
    names = ("_id", "_key", "_keep", "_once", "_place", "_lang", "_left", "n_lines", "n_dropped")
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns and kept.where(f"n_lines <> concat('n_lines', doc_id) OR _id <> concat('_id', doc_id)").count() == 0, name


def test_host_of_many_labels(spark):
    from marketlens.llm.url_filter import judge_urls
    pages = spark.createDataFrame([(1, "http://" + "a." * 20_000 + "com/x"), (2, "http://b.org/")], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, ["com/"], ["a.com/y"]).collect()}
    assert found == {1: ("com/", "allow"), 2: (None, "allow")}
