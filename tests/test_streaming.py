"""Streams and upserts end equal to the batch results, whatever the batching,
and never count a row twice after a restart or a re-applied batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.plans import results, stream_results
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import marketplace
from marketlens.streaming import incremental as inc
from marketlens.streaming.batch_totals import BatchTotals
from marketlens.streaming.keyed_table import KeyedTable

from .compare import assert_same_rows


def _split_files(spark, df, folder, parts, column):
    """Write ``df`` as ``parts`` files, one per hash bucket of ``column``."""
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:02d}")
        df.where(F.pmod(F.hash(column), F.lit(parts)) == i).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _stage(spark, paths, inbox, upto):
    """Move the first ``upto`` staged files into the folder the stream watches."""
    os.makedirs(inbox, exist_ok=True)
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{os.path.basename(p)}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def test_paid_total_stream_survives_restart(spark, sf001, workdir):
    payments = marketplace(spark, sf001).payments
    files = _split_files(spark, payments, os.path.join(workdir, "staged"), 4, "order_id")
    inbox = os.path.join(workdir, "inbox")
    state = os.path.join(workdir, "state")
    _stage(spark, files, inbox, 2)
    stream = inc.file_stream(spark, "order_payments", inbox, max_files=1)
    inc.stream_order_paid_totals(spark, stream, f"{state}/table", f"{state}/checkpoint")
    # stop, more files arrive, restart from the same checkpoint
    _stage(spark, files, inbox, 4)
    stream = inc.file_stream(spark, "order_payments", inbox, max_files=1)
    final = inc.stream_order_paid_totals(spark, stream, f"{state}/table", f"{state}/checkpoint")
    # a third start with nothing new changes nothing
    again = inc.stream_order_paid_totals(spark, inc.file_stream(spark, "order_payments", inbox),
                                         f"{state}/table", f"{state}/checkpoint")
    batch = (payments.groupBy("order_id")
             .agg(F.coalesce(F.sum(F.rint(F.col("payment_value") * 100).cast("long")), F.lit(0)).alias("c"),
                  F.count("*").alias("payment_rows"))
             .select("order_id", (F.col("c") / 100.0).alias("paid_total"), "payment_rows"))
    assert_same_rows(final, batch.collect())
    assert_same_rows(again, batch.collect())


def test_customer_stream_with_late_rows(spark, sf001, workdir):
    m = marketplace(spark, sf001)
    h_files = _split_files(spark, m.headers, os.path.join(workdir, "h"), 3, "order_id")
    p_files = _split_files(spark, m.payments, os.path.join(workdir, "p"), 3, "payment_sequential")
    h_in, p_in = os.path.join(workdir, "h_in"), os.path.join(workdir, "p_in")
    state = os.path.join(workdir, "state")
    # payments arrive first, headers later, across two runs
    _stage(spark, p_files, p_in, 3)
    _stage(spark, h_files, h_in, 1)

    def run():
        return inc.stream_person_totals(
            spark, inc.file_stream(spark, "order_headers", h_in, max_files=1),
            inc.file_stream(spark, "order_payments", p_in, max_files=1),
            m.accounts, f"{state}/state", f"{state}/checkpoint")
    run()
    _stage(spark, h_files, h_in, 3)
    final = run()
    expected = results.rfm_table(spark, sf001)  # same persons, frequency and spend
    e = {r.Cust_unique_Id: (r.Frequency, r.Monetary) for r in expected.collect()}
    g = {r.customer_unique_id: (r.Frequency, r.Monetary) for r in final.collect()}
    assert g.keys() == e.keys()
    for k in e:
        assert g[k][0] == e[k][0] and g[k][1] == pytest.approx(e[k][1], abs=1e-6)
    last = {r.customer_unique_id: r.last_purchase_date for r in results.last_purchase(spark, sf001).collect()}
    assert {r.customer_unique_id: r.last_purchase_date for r in final.collect()} == last


def _person_upsert(spark, m, table):
    return lambda rows: inc.upsert_person_totals(spark, table, rows, m.accounts, m.payments)


def test_late_rows_and_repeated_deliveries(spark, sf001, workdir):
    m = marketplace(spark, sf001)
    late = F.pmod(F.xxhash64("order_id"), F.lit(10)) == 0  # of all dates
    first, second = (stream_results.name_batches(m.headers.where(part), "order_purchase_timestamp", name)
                     for part, name in ((~late, "first"), (late, "second")))
    upsert = _person_upsert(spark, m, os.path.join(workdir, "people"))
    whole = _person_upsert(spark, m, os.path.join(workdir, "whole"))(m.headers.withColumn("batch", F.lit("all"))).collect()
    part = _person_upsert(spark, m, os.path.join(workdir, "part"))(first).collect()
    assert sum(r.Frequency for r in part) < sum(r.Frequency for r in whole)
    assert_same_rows(upsert(first), part)
    for delivery in (second, first, second):
        assert_same_rows(upsert(delivery), whole)


def test_deliveries_count_once_in_any_order(spark, sf0001, workdir):
    ids = [r.delivery_id for r in marketplace(spark, sf0001).deliveries.select("delivery_id").distinct().orderBy("delivery_id").collect()]
    whole = stream_results.customer_rfm_upsert_deliveries(spark, sf0001).collect()
    late, middle, early = ids[20:], ids[9:20], ids[:9]
    for only in (late, early, late[:3] + early, middle):
        found = stream_results.customer_rfm_upsert_deliveries(spark, sf0001, workdir, only)
    assert late and sum(r.Frequency for r in whole) > 0
    assert_same_rows(found, whole)


def test_quarters_take_in_late_rows(spark, sf001, workdir):
    m = marketplace(spark, sf001)
    late = F.pmod(F.xxhash64("order_id"), F.lit(10)) == 0
    headers = stream_results.name_batches(m.headers, "order_purchase_timestamp")
    lines = stream_results.name_batches(m.lines, "shipping_limit_date")
    people, sellers = os.path.join(workdir, "people"), os.path.join(workdir, "sellers")
    _person_upsert(spark, m, f"{people}/table")(headers.where(~late))
    inc.upsert_seller_sums(spark, f"{sellers}/table", lines.where(~late), m.headers, m.reviews)
    assert_same_rows(stream_results.customer_rfm_upsert(spark, sf001, people),
                     stream_results.customer_rfm_upsert(spark, sf001).collect())
    assert_same_rows(stream_results.seller_metrics_upsert(spark, sf001, sellers),
                     stream_results.seller_metrics_upsert(spark, sf001).collect())


def test_batch_totals_write_only_what_changed(spark, workdir):
    path = os.path.join(workdir, "t")
    table = BatchTotals(spark, path, StructType().add("k", "string").add("n", "long"))

    def add(*rows, total=F.sum("n")):
        return table.add(spark.createDataFrame(rows, "batch string, k string, n long"),
                         lambda new: new.groupBy("batch", "k").agg(total.alias("n")))

    def now():
        return sorted(tuple(r) for r in table.read().collect())
    assert now() == []
    assert add(("a", "x", 1), ("b", "x", 2), ("b", "y", 3))
    with pytest.raises(Exception, match="stopped"):
        add(("a", "x", 9), total=F.max(F.raise_error(F.lit("stopped")).cast("long")))
    assert now() == [("a", "x", 1), ("b", "x", 2), ("b", "y", 3)]
    assert add(("a", "x", 1), ("a", "x", 1))  # a repeated row is a change
    assert not add(("a", "x", 1), ("a", "x", 1))
    assert add(("b", "x", 2), ("b", "y", 3), ("c", "x", 9))
    assert now() == [("a", "x", 2), ("b", "x", 2), ("b", "y", 3), ("c", "x", 9)]
    last = max(os.listdir(f"{path}/totals"))
    assert [tuple(r) for r in spark.read.parquet(f"{path}/totals/{last}").collect()] == [("c", "x", 9)]


def test_seller_upsert_equals_stream(spark, sf001):
    a = stream_results.seller_metrics_upsert(spark, sf001)
    b = stream_results.seller_metrics_stream(spark, sf001)
    assert_same_rows(a, b.collect())


def test_failed_merge_leaves_previous_snapshot(spark, workdir):
    schema = SCHEMAS["category_names"]
    table = KeyedTable(spark, os.path.join(workdir, "t"), ["product_category_name"], schema)
    table.replace_rows(1, spark.createDataFrame([("a", "x")], schema))
    # a merge that fails mid-way (here: a cast that raises) must not become current
    bad = spark.createDataFrame([("b", "y")], schema).withColumn(
        "product_category_name_english", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception):
        table.replace_rows(2, bad)
    assert table.current_version() == 1
    assert [tuple(r) for r in table.read().collect()] == [("a", "x")]
    assert table.replace_rows(2, spark.createDataFrame([("a", "z")], schema))
    assert not table.replace_rows(2, spark.createDataFrame([("a", "w")], schema))
    assert [tuple(r) for r in table.read().collect()] == [("a", "z")]


def test_a_small_change_is_written_alone(spark, workdir):
    schema = SCHEMAS["category_names"]
    path = os.path.join(workdir, "t")
    table = KeyedTable(spark, path, ["product_category_name"], schema)
    want = {f"k{i}": "first" for i in range(20_000)}
    table.replace_rows(1, spark.createDataFrame(sorted(want.items()), schema))
    for batch in range(2, 6):
        changed = {f"k{i}": f"batch {batch}" for i in range(batch, 50, batch)} | {f"new{batch}": "x"}
        want |= changed
        assert table.replace_rows(batch, spark.createDataFrame(sorted(changed.items()), schema))
        rows = spark.read.schema(schema).parquet(f"{path}/c={batch:012d}").count()
        assert rows == len(changed) and sorted(os.listdir(path))[-1] == "v=000000000001"
        assert dict(map(tuple, table.read().collect())) == want

    everything = {k: "last" for k in want}
    table.replace_rows(6, spark.createDataFrame(sorted(everything.items()), schema))  # as large as the snapshot, so they merge
    table.drop_superseded()
    assert os.listdir(path) == ["v=000000000006"]
    assert dict(map(tuple, KeyedTable(spark, path, ["product_category_name"], schema).read().collect())) == everything
