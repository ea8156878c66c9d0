"""One seed and one set of rows give one model; histogram values lie in their bins; quoted text survives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from marketlens.operators.profile import histogram
from marketlens.sources.lookup import read_delimited_text


def test_quoted_line_breaks_and_quotes(spark, workdir):
    path = os.path.join(workdir, "made_up.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('﻿id,text\n1,"two\nlines"\n2,"a ""quoted"" word, and more"\n')
    assert [tuple(r) for r in read_delimited_text(spark, path).collect()] == [("1", "two\nlines"), ("2", 'a "quoted" word, and more')]


def test_whole_numbers_lie_in_their_published_bins(spark):
    values = range(53)
    bins = histogram(spark.range(53).select(F.col("id").cast("double").alias("x")), ["x"], max_bins=26).orderBy("bin").collect()
    for i, b in enumerate(bins):
        last = i == len(bins) - 1
        assert b.rows == sum(b.bin_low <= v < b.bin_high or last and v == b.bin_high for v in values), b
