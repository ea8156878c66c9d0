"""A small corpus made up for the tests, with odd rows among plain ones."""

from __future__ import annotations

import os
import random
import tempfile

import pandas as pd
import pytest

WORDS = ["".join(random.Random(i).choices("abcdefghij", k=2 + i % 7)) for i in range(900)]
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, hash string, position string, n string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS).capitalize() if rng.random() < 0.1 else rng.choice(WORDS) for _ in range(n)) + "."


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split(" "))


def make_documents() -> pd.DataFrame:
    rng = random.Random(5)
    shared = [sentence(rng, 9 + k) for k in range(4)]
    passage, bases = sentence(rng, 45), [sentence(rng, 120) for _ in range(12)]
    texts: list[str | None] = []
    for k in range(160):
        lines = [sentence(rng, rng.randint(3, 60)) for _ in range(rng.randint(1, 5))]
        if k % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), rng.choice([str, str.upper, lambda s: f" \t{s}\v "])(shared[k % 4]))
        if k % 7 == 0:
            lines.append(f"{sentence(rng, 4)} {passage} {sentence(rng, 4)}")
        if k % 11 == 0:
            lines += lines[:2]
        texts.append("\n".join(lines))
    for base in bases:
        texts += [base, base, edited(rng, base, 0.01), edited(rng, base, 0.02), edited(rng, base, 0.3)]
    texts += [
        None, "", " ", "\n\n", "a", "one two", "one two", "ÉCOLE École école naïve\u00a0mot\u2003mot", "x" * 5000, "same words " * 300,
        "\x00 \x1c\x1d bytes\x85here", "tabs\t \tand  two blanks \n  end  ", "<|endoftext|> it's <|startoftext|>we'll 123 456\u0301 e\u0301 \u3000 ", "日本語 のテキスト です。" * 30,
        "\n".join([shared[0]] * 3), " ".join(sentence(rng, 30) for _ in range(400)), "\r\n".join(shared), "!!! ### $$$ %%%" * 9,
    ]
    rows = [(i * 3 + 1, t, "en" if i % 5 else "fr", f"site{i % 4}") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += [rows[0], rows[1], (None, bases[0], "en", None), (None, shared[1], None, "site1"), (rows[5][0], sentence(rng, 50), "en", "site1")]
    frame = pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source"]).astype({"doc_id": "Int64"})
    return frame.assign(hash="clash", position="clash", n=None)


@pytest.fixture(scope="session")
def corpus(spark) -> str:
    """Folder with the tables documents, benchmark, pages and labels."""
    base = tempfile.mkdtemp(prefix="marketlens-corpus-", dir="/tmp")
    documents = make_documents()

    def write(frame: pd.DataFrame, name: str, schema: str) -> None:
        rows = [tuple(None if pd.isna(v) else v if isinstance(v, str) else int(v) for v in r) for r in frame.itertuples(index=False)]
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(base, f"{name}.parquet"))

    write(documents, "documents", DOCUMENT_SCHEMA)
    texts = [t for t in documents["text"] if isinstance(t, str) and len(t.split()) > 40]
    items = [" ".join(t.split()[3:30]) for t in texts[::9]] + [texts[1].split("\n")[0].upper(), "one two", "never seen anywhere", "", None, "...", "one, TWO!"]
    benchmark = pd.DataFrame({"item_id": pd.array([*range(len(items) - 1), 3], "Int64"), "text": items})
    write(benchmark, "benchmark", "item_id long, text string")
    urls = ["http://a.com/x", "https://WWW.Example.com/en/1?q=/fr/", "http://example.com/en/", "http://example.com/en", "http://b.example.com/en/9#top",
            "http://x.net/es/1", "http://net/fr/", "http://x.net/de/", "ftp://notexample.com/en/a", "http://com", "com/en/", "http://", "", None,
            "http://x.com?y=/", "http://a.b.www.example.com/en/x", "http://user@h.net:80/fr/", "a://b://c.com/", "http://éa.com/É", "http://a.com/x"]
    write(pd.DataFrame({"page_id": range(len(urls)), "url": urls, "html": "clash"}), "pages", "page_id long, url string, html string")
    labels = documents.dropna(subset="doc_id").drop_duplicates("doc_id")
    write(pd.DataFrame({"doc_id": labels["doc_id"], "quality": 1, "toxic": 0}), "labels", "doc_id long, quality int, toxic int")
    vectors = [(i, [float(i % 7), 1.0, float(i % 3)]) for i in range(50)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(os.path.join(base, "embeddings.parquet"))
    return base


@pytest.fixture(scope="session")
def documents(spark, corpus) -> list[tuple]:
    """(doc_id, text) of every row, as the operators read them."""
    return [tuple(r) for r in spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def empty_corpus(spark, corpus) -> str:
    """The same tables without rows."""
    base = tempfile.mkdtemp(prefix="marketlens-corpus-", dir="/tmp")
    for name in ("documents", "embeddings", "benchmark", "pages", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{base}/{name}.parquet")
    return base
