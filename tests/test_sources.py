"""Lookup text with a byte-order mark, and the raw load's quarantine."""

from __future__ import annotations

import os

from marketlens.plans import jobs
from marketlens.sources.lookup import read_category_lookup
from marketlens.sources.raw_load import load_raw_tables

BOM = "﻿"


def test_lookup_with_bom_and_no_final_newline(spark, workdir):
    path = os.path.join(workdir, "lookup.csv")
    with open(path, "w", encoding="utf-8") as f:
        # made-up categories; the last row has no newline
        f.write(BOM + "product_category_name,product_category_name_english\n"
                "beleza_saude,health_beauty\n cama_mesa , bed table \nautomotivo,auto")
    df = read_category_lookup(spark, path)
    assert df.columns == ["product_category_name", "product_category_name_english"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(" cama_mesa ", " bed table "), ("automotivo", "auto"),
                    ("beleza_saude", "health_beauty")]
    assert not any(BOM in v for r in rows for v in r)


def test_lookup_text_and_table_agree(spark, sf001, workdir):
    table = read_category_lookup(spark, os.path.join(sf001, "category_names.parquet"))
    path = os.path.join(workdir, "lookup_text")
    table.coalesce(1).write.option("header", True).csv(path)
    text = read_category_lookup(spark, path)
    assert sorted(map(tuple, text.collect())) == sorted(map(tuple, table.collect()))


def test_raw_text_load_quarantines_bad_rows(spark, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    with open(os.path.join(src, "order_payments.csv"), "w", encoding="utf-8") as f:
        # made-up payments: one good, one with a blank key, one with a bad number
        f.write("order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
                "a1,1,boleto,1,10.50\n"
                "  ,1,boleto,1,3.00\n"
                "a2,x,boleto,1,4.00\n")
    out = os.path.join(workdir, "out")
    summary = load_raw_tables(spark, src, out, ["order_payments"], source_format="text").first()
    assert (summary.rows_read, summary.rows_written, summary.rows_quarantined) == (3, 1, 2)
    good = spark.read.parquet(os.path.join(out, "tables", "order_payments")).collect()
    assert [(r.order_id, r.payment_sequential, r.payment_value) for r in good] == [("a1", 1, 10.5)]
    bad = spark.read.parquet(os.path.join(out, "quarantine", "order_payments")).collect()
    assert sorted(r.reason for r in bad) == ["missing key", "type error"]
    assert {r.table_name for r in bad} == {"order_payments"}
    # a rerun replaces the outputs instead of appending
    load_raw_tables(spark, src, out, ["order_payments"], source_format="text")
    assert spark.read.parquet(os.path.join(out, "tables", "order_payments")).count() == 1


def test_raw_parquet_load_keeps_every_row(spark, sf001, workdir):
    summary = {r.table_name: r for r in jobs.raw_tables_load(spark, sf001, workdir).collect()}
    assert len(summary) == 9
    for r in summary.values():
        assert r.rows_read == r.rows_written + r.rows_quarantined
    assert summary["order_headers"].rows_read == spark.read.parquet(
        os.path.join(sf001, "order_headers.parquet")).count()
