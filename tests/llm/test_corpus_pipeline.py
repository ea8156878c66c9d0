"""The pipeline's stages over the small corpus."""

from __future__ import annotations

import corpus_pipeline
from marketlens.session import materialize


def test_stages_keep_the_columns_and_pass_on_what_they_keep(spark, corpus):
    docs = table = spark.read.parquet(f"{corpus}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus))
        assert docs.columns == table.columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    assert packed.where("piece = 0").count() == sizes[-1]
    assert corpus_pipeline.run(spark, corpus).count() == packed.count()


def test_empty_table(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
