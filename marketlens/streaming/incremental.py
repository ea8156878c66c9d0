"""Incremental maintenance of the per-order, per-person and per-seller aggregates.

Rows arrive in one of two ways:

* **streams** (Structured Streaming, ``trigger(availableNow=True)`` or any
  trigger): progress is checkpointed by Spark; each micro-batch is applied to a
  table of ``keyed_table`` in ``foreachBatch`` under its batch id, so
  a batch replayed after a restart is skipped instead of counted twice;
* **upserts**: the caller names the batch of each row, and ``batch_totals``
  keeps the totals of each batch. Batches may come in any order. One that comes
  again changes nothing, and one that has changed replaces its former rows.

Where Spark's stateful aggregation can hold the running totals (one stream,
one grouping) it does, and the sink replaces rows by key.  The customer
stream combines two streams whose rows meet per order in any order and at
any delay (a payment may arrive long before or after its order), so its
state is kept in two keyed tables instead: per order (header copies, payment
rows and cents seen so far) and per person.  Each batch turns the change of
each touched order into a change of its person's totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ..functions.dates import day_of, days_between
from ..functions.money import from_cents, to_cents
from ..sources.schemas import SCHEMAS
from .batch_totals import BatchTotals
from .keyed_table import KeyedTable

ORDER_TOTALS = StructType([StructField("order_id", StringType()),
                           StructField("paid_cents", LongType()),
                           StructField("payment_rows", LongType())])
SELLER_SUMS = StructType([StructField("seller_id", StringType()),
                          StructField("fact_rows", LongType()),
                          StructField("price_cents", LongType()),
                          StructField("review_sum", LongType()),
                          StructField("review_n", LongType()),
                          StructField("days_known", LongType()),
                          StructField("days_sum", LongType())])
PERSON_TOTALS = StructType([StructField("customer_unique_id", StringType()),
                            StructField("last_purchase_date", DateType()),
                            StructField("Frequency", LongType()),
                            StructField("monetary_cents", LongType())])
ORDER_STATE = StructType([StructField("order_id", StringType()),
                          StructField("customer_id", StringType()),
                          StructField("purchase_date", DateType()),
                          StructField("copies", LongType()),
                          StructField("pay_rows", LongType()),
                          StructField("pay_cents", LongType())])


def _run(query_writer, checkpoint: str, trigger_once: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def file_stream(spark: SparkSession, table: str, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table with its declared schema.

    ``path`` is a folder that files are added to, or a single file (then its
    folder is watched for that file name only).
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


# ------------------------------------------------------------ order totals


def order_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["order_id"], ORDER_TOTALS)


def read_order_totals(table: KeyedTable) -> DataFrame:
    return table.read().select("order_id", from_cents("paid_cents").alias("paid_total"),
                               "payment_rows")


def stream_order_paid_totals(spark: SparkSession, payments: DataFrame, table_path: str,
                             checkpoint: str) -> DataFrame:
    """Running paid total and row count per order from a payments stream.

    Spark's state store keeps the running sums per order; each micro-batch
    emits the orders it changed (update mode), and the sink replaces those
    rows in the keyed table.
    """
    table = order_totals_table(spark, table_path)
    totals = (payments.groupBy("order_id")
              .agg(F.coalesce(F.sum(to_cents("payment_value")), F.lit(0).cast("long")).alias("paid_cents"),
                   F.count("*").alias("payment_rows")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.replace_rows(batch_id, batch)
        table.drop_superseded()

    _run(totals.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return read_order_totals(table)


# ------------------------------------------------------------ seller sums


def seller_sums_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["seller_id"], SELLER_SUMS)


def read_seller_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        "seller_id", "fact_rows", from_cents("price_cents").alias("price_sum"),
        F.try_divide(F.col("review_sum").cast("double"), F.col("review_n").cast("double")).alias("review_mean"),
        "days_known", "days_sum")


def seller_fact_sums(lines: DataFrame, headers: DataFrame, reviews: DataFrame, *by: str) -> DataFrame:
    """Per-seller additive sums over lines x header rows x reviews (no imputation).

    ``by``: columns of ``lines`` to keep apart as well.
    """
    orders = headers.select("order_id", days_between(day_of("order_delivered_carrier_date"),
                                                     day_of("order_purchase_timestamp")).alias("days"))
    joined = (lines.select(*by, "order_id", "seller_id", "price").join(orders, "order_id")
              .join(reviews.select("order_id", "review_score"), "order_id"))
    return joined.groupBy(*by, "seller_id").agg(
        F.count("*").alias("fact_rows"),
        F.sum(to_cents("price")).alias("price_cents"),
        F.sum("review_score").alias("review_sum"),
        F.count("review_score").alias("review_n"),
        F.count("days").alias("days_known"),
        F.coalesce(F.sum("days"), F.lit(0)).cast("long").alias("days_sum"))


def stream_seller_sums(spark: SparkSession, lines: DataFrame, headers: DataFrame,
                       reviews: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Per-seller sums from a stream of order lines joined to complete orders and reviews."""
    table = seller_sums_table(spark, table_path)
    sums = seller_fact_sums(lines, headers, reviews)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.replace_rows(batch_id, batch)
        table.drop_superseded()

    _run(sums.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return read_seller_sums(table.read())


def upsert_seller_sums(spark: SparkSession, table_path: str, lines: DataFrame, headers: DataFrame,
                       reviews: DataFrame) -> DataFrame:
    """Merge order lines, each with the name of its ``batch``, into the stored per-seller table."""
    table = BatchTotals(spark, table_path, SELLER_SUMS)
    table.add(lines.select("batch", "order_id", "seller_id", "price"),
              lambda new: seller_fact_sums(new, headers, reviews, "batch"))
    sums = [F.sum(c).alias(c) for c in SELLER_SUMS.names if c != "seller_id"]
    return read_seller_sums(table.read().groupBy("seller_id").agg(*sums))


# ------------------------------------------------------------ person totals


def person_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["customer_unique_id"], PERSON_TOTALS)


def read_person_totals(totals: DataFrame) -> DataFrame:
    return (totals.where(F.col("Frequency") > 0)
            .select("customer_unique_id", "last_purchase_date", "Frequency",
                    from_cents("monetary_cents").alias("Monetary")))


def add_person_totals(current: DataFrame, new: DataFrame) -> DataFrame:
    both = current.alias("c").join(new.alias("n"), "customer_unique_id", "full")
    return both.select(
        "customer_unique_id",
        F.greatest(F.col("c.last_purchase_date"), F.col("n.last_purchase_date")).alias("last_purchase_date"),
        (F.coalesce(F.col("c.Frequency"), F.lit(0)) + F.coalesce(F.col("n.Frequency"), F.lit(0)))
        .cast("long").alias("Frequency"),
        (F.coalesce(F.col("c.monetary_cents"), F.lit(0)) + F.coalesce(F.col("n.monetary_cents"), F.lit(0)))
        .cast("long").alias("monetary_cents"))


def paid_person_totals(headers: DataFrame, accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Totals per batch and person of header rows against complete payments."""
    paid = (payments.groupBy("order_id")
            .agg(F.coalesce(F.sum(to_cents("payment_value")), F.lit(0).cast("long")).alias("cents")))
    rows = (headers.select("batch", "order_id", "customer_id", day_of("order_purchase_timestamp").alias("d"))
            .join(accounts.select("customer_id", "customer_unique_id"), "customer_id")
            .join(paid, "order_id"))
    return rows.groupBy("batch", "customer_unique_id").agg(
        F.max("d").alias("last_purchase_date"), F.count("*").alias("Frequency"),
        F.sum("cents").alias("monetary_cents"))


def upsert_person_totals(spark: SparkSession, table_path: str, headers: DataFrame, accounts: DataFrame,
                         payments: DataFrame) -> DataFrame:
    """Merge order header rows, each with the name of its ``batch``, into the stored per-person table."""
    table = BatchTotals(spark, table_path, PERSON_TOTALS)
    table.add(headers.select("batch", "order_id", "customer_id", "order_purchase_timestamp"),
              lambda new: paid_person_totals(new, accounts, payments))
    return read_person_totals(table.read().groupBy("customer_unique_id").agg(
        F.max("last_purchase_date").alias("last_purchase_date"), F.sum("Frequency").alias("Frequency"),
        F.sum("monetary_cents").alias("monetary_cents")))


def _contribution(state: DataFrame, accounts: DataFrame, prefix: str) -> DataFrame:
    """Per person contribution of orders that are paid and have a header row."""
    paid = state.where((F.col("copies") > 0) & (F.col("pay_rows") > 0))
    return (paid.join(accounts.select("customer_id", "customer_unique_id"), "customer_id")
            .select("customer_unique_id", F.col("purchase_date").alias(f"{prefix}_date"),
                    F.col("copies").alias(f"{prefix}_freq"),
                    (F.col("copies") * F.col("pay_cents")).alias(f"{prefix}_cents")))


def apply_order_events(spark: SparkSession, events: DataFrame, batch_id: int,
                       orders: KeyedTable, persons: KeyedTable, accounts: DataFrame) -> None:
    """Fold one batch of header and payment events into the two keyed tables.

    The person table is written first: if a stop falls between the two
    writes, the replayed batch skips the person table and completes the order
    table from the unchanged previous order state.
    """
    batch = events.groupBy("order_id").agg(
        F.sum("copies").alias("copies"), F.max("customer_id").alias("customer_id"),
        F.max("purchase_date").alias("purchase_date"), F.sum("pay_rows").alias("pay_rows"),
        F.sum("pay_cents").alias("pay_cents"))
    old = orders.read().join(batch.select("order_id"), "order_id", "left_semi")
    new = (old.alias("o").join(batch.alias("b"), "order_id", "full").select(
        "order_id",
        F.coalesce(F.col("o.customer_id"), F.col("b.customer_id")).alias("customer_id"),
        F.coalesce(F.col("o.purchase_date"), F.col("b.purchase_date")).alias("purchase_date"),
        *[(F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0)))
          .cast("long").alias(c) for c in ("copies", "pay_rows", "pay_cents")]))
    new = new.persist()
    before = _contribution(old, accounts, "o")
    after = _contribution(new, accounts, "n")
    delta = (after.groupBy("customer_unique_id").agg(
        F.max("n_date").alias("last_purchase_date"), F.sum("n_freq").alias("f"), F.sum("n_cents").alias("c"))
        .join(before.groupBy("customer_unique_id").agg(F.sum("o_freq").alias("of"),
                                                       F.sum("o_cents").alias("oc")),
              "customer_unique_id", "left")
        .select("customer_unique_id", "last_purchase_date",
                (F.col("f") - F.coalesce(F.col("of"), F.lit(0))).cast("long").alias("Frequency"),
                (F.col("c") - F.coalesce(F.col("oc"), F.lit(0))).cast("long").alias("monetary_cents")))
    known = persons.read().join(delta.select("customer_unique_id"), "customer_unique_id", "left_semi")
    persons.replace_rows(batch_id, add_person_totals(known, delta))
    orders.replace_rows(batch_id, new)
    new.unpersist()
    persons.drop_superseded()
    orders.drop_superseded()


def order_events(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Header rows and payment rows as one stream of per-order events."""
    h = headers.select(
        "order_id", "customer_id", day_of("order_purchase_timestamp").alias("purchase_date"),
        F.lit(1).cast("long").alias("copies"), F.lit(0).cast("long").alias("pay_rows"),
        F.lit(0).cast("long").alias("pay_cents"))
    p = payments.select(
        "order_id", F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("date").alias("purchase_date"), F.lit(0).cast("long").alias("copies"),
        F.lit(1).cast("long").alias("pay_rows"),
        F.coalesce(to_cents("payment_value"), F.lit(0).cast("long")).alias("pay_cents"))
    return h.unionByName(p)


def stream_person_totals(spark: SparkSession, headers: DataFrame, payments: DataFrame,
                         accounts: DataFrame, state_path: str, checkpoint: str) -> DataFrame:
    """Per-person last purchase, order count and spend from two streams."""
    orders = KeyedTable(spark, f"{state_path.rstrip('/')}/orders", ["order_id"], ORDER_STATE)
    persons = person_table(spark, f"{state_path.rstrip('/')}/persons")

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_order_events(spark, batch, batch_id, orders, persons, accounts)

    _run(order_events(headers, payments).writeStream.foreachBatch(sink), checkpoint)
    return read_person_totals(persons.read())


__all__ = ["stream_order_paid_totals", "stream_seller_sums", "stream_person_totals",
           "upsert_person_totals", "upsert_seller_sums"]
