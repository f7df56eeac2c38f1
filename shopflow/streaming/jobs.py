"""Structured Streaming jobs that keep stock, invoice totals and app metrics current.

Every job reads its feed as a file stream with the declared schema, keeps its
state in the checkpoint folder it is given (so a stopped job resumes where it
left off, counting nothing twice), and writes through an exactly-once sink.
No watermark is used, so a late change is applied when it arrives, as the
batch forms do. Aggregation state is one small record per key; repeated
deliveries of one id are dropped with a stateful de-duplication that remembers
every id seen, across batches and restarts (use the RocksDB state store).

Each ``start_*`` function returns a :class:`StreamRun`; ``run.result()``
reads the current output table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.columns import action_is, month_text, ratio
from shopflow.functions.partitions import partitions_for
from shopflow.operators import stock as stock_ops
from shopflow.sources.reader import Tables
from shopflow.sources.schemas import LINE_CHANGES, STOCK
from shopflow.sources.store import TableStore
from shopflow.streaming.changelog import BatchRows, Changelog, saved_once, start_file_sink


@dataclass
class StreamRun:
    """Running (or finished) queries of one job, and how to read its output.

    ``finish`` settles what a job holds back, once its queries have ended for good.
    """

    queries: list[StreamingQuery]
    result: Callable[[], DataFrame]
    finish: Callable[[], None] = lambda: None

    def wait(self) -> DataFrame:
        """Wait for every query (finite triggers) and return the output table."""
        for q in self.queries:
            q.awaitTermination()
        return self.result()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def _paths(location: str) -> tuple[str, str]:
    return f"{location}/checkpoint", f"{location}/output"


# ---------------------------------------------------------------------------
# Stock balance from the line change feed
# ---------------------------------------------------------------------------

def start_stock_balance(
    spark: SparkSession, feed_dir: str, static_dir: str, location: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, table: str = "stock_live",
) -> StreamRun:
    """Keep on_hand current for every stocked product named by a change.

    Opening stock is 50 per product found on the static lines, and is saved when the job first
    starts; inserted images take units out and deleted images put them back. The stored ``table``
    shows the stock of all products after each batch.
    """
    checkpoint, output = _paths(location)
    opening = saved_once(spark, f"{location}/opening",
                         lambda: stock_ops.stock_init(Tables(spark, static_dir).invoice_lines))
    changes = Tables(spark, feed_dir).stream("line_changes", max_files_per_trigger)
    moved = (
        changes.dropDuplicates(["change_id"])
        .join(spark.read.schema(STOCK).parquet(opening), "product_id")
        .groupBy("product_id", "on_hand")
        .agg(F.sum(F.when(F.col("image") == "inserted", 1).otherwise(-1)
                   * F.coalesce(F.col("qty"), F.lit(0))).alias("_out"))
        .select("product_id", (F.col("on_hand") - F.col("_out")).cast("bigint").alias("on_hand"))
    )
    log = Changelog(spark, output, ["product_id"], STOCK)

    def show() -> None:
        _store_live(spark, table, f"""
            SELECT o.product_id, coalesce(m.on_hand, o.on_hand) AS on_hand
            FROM parquet.`{opening}` o LEFT JOIN ({log.newest_sql("on_hand")}) m ON m.product_id = o.product_id""")

    return StreamRun([_start_live(log, moved, checkpoint, trigger, log.append, show)], log.current)


def _store_live(spark: SparkSession, table: str, query: str) -> None:
    """Register ``table`` as what ``query`` gives whenever it is read, new batches included."""
    store = TableStore(spark)
    store.ensure_namespace()
    spark.sql(f"CREATE OR REPLACE VIEW {store.qualified(table)} AS {query}")


def _start_live(log: Changelog, stream: DataFrame, checkpoint: str, trigger: dict | None,
                apply: Callable[[DataFrame, int], bool], show: Callable[[], None]) -> StreamingQuery:
    """Start a log whose stored table is registered anew by ``show`` after each snapshot.

    A batch writes only the rows it changed, and they show as soon as it ends.
    """
    log.ensure()
    show()

    def run(batch: DataFrame, batch_id: int) -> None:
        if apply(batch, batch_id):
            show()

    return log.start(stream, checkpoint, trigger, apply=run)


# ---------------------------------------------------------------------------
# Invoice totals from the line and price change feeds
# ---------------------------------------------------------------------------

PRICES_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("new_price", T.DecimalType(18, 2)),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("total", T.DecimalType(38, 2)),
])
_LINE = ["line_no", "product_id", "qty"]
_OPENING_LINES = "invoice_id bigint, line_no int, product_id string, qty int, copies bigint, header boolean"


def _show_invoices(spark: SparkSession, static_dir: str, log: Changelog, table: str) -> Callable[[], None]:
    """Registers ``table``: the invoices with every total that ``log`` has replaced so far."""
    invoices = f"{static_dir.rstrip('/')}/invoices.parquet"
    return lambda: _store_live(spark, table, f"""
        SELECT i.invoice_id, i.invoice_date, i.customer_id, i.employee_id,
               CASE WHEN t.invoice_id IS NULL THEN i.total ELSE t.total END AS total
        FROM parquet.`{invoices}` i LEFT JOIN ({log.newest_sql("total")}) t ON t.invoice_id = i.invoice_id""")


def start_invoice_totals(
    spark: SparkSession, feed_dir: str, static_dir: str, location: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, table: str = "invoices_live",
) -> StreamRun:
    """Keep the total of every invoice named by a change current, at list prices.

    The stream's state is each invoice's list of lines and changes. The opening lines enter it with
    the first batch, so later ones read only the changes and the state of the invoices they name. A
    total counts every distinct line max(0, opening + inserted - deleted) times, so arrival order
    cannot matter. The stored ``table`` shows all invoices with the new totals after each batch.
    """
    checkpoint, output = _paths(location)
    t = Tables(spark, static_dir)

    def count_opening() -> DataFrame:
        # A header adds a row without copies, so that an invoice without lines is known too.
        lines = t.invoice_lines.groupBy("invoice_id", *_LINE).agg(F.count(F.lit(1)).alias("copies"))
        headers = t.invoices.select("invoice_id", F.lit(0).cast("bigint").alias("copies"), F.lit(True).alias("header"))
        return lines.unionByName(headers, allowMissingColumns=True)

    opening = saved_once(spark, f"{location}/opening", count_opening)
    changes = Tables(spark, feed_dir).stream("line_changes", max_files_per_trigger).dropDuplicates(["change_id"])
    signed = changes.select("invoice_id", *_LINE, F.when(F.col("image") == "inserted", 1).otherwise(-1)
                            .cast("bigint").alias("copies"), F.lit(False).alias("header"), F.lit(True).alias("named"))
    # The opening folder gets no new files, so this source has rows in the first batch only.
    known = spark.readStream.schema(_OPENING_LINES).parquet(opening).withColumn("named", F.lit(False))
    invoices = known.unionByName(signed).groupBy("invoice_id").agg(
        F.collect_list(F.when(F.col("copies") != 0, F.struct(*_LINE, "copies"))).alias("lines"),
        F.max("header").alias("header"), F.max("named").alias("named"))
    log = Changelog(spark, output, ["invoice_id"], TOTALS_SCHEMA)

    def revalue(batch: DataFrame, batch_id: int) -> bool:
        left = (
            batch.where("header and named").select("invoice_id", F.inline_outer("lines"))
            .groupBy("invoice_id", *_LINE).agg(F.greatest(F.sum("copies"), F.lit(0)).alias("copies"))
        )
        value = F.col("copies") * F.coalesce(F.col("qty") * F.col("price"), F.lit(0))
        totals = left.join(t.products.select("product_id", "price"), "product_id", "left").groupBy("invoice_id").agg(
            F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("total"))
        return log.append(totals, batch_id)

    show = _show_invoices(spark, static_dir, log, table)
    return StreamRun([_start_live(log, invoices, checkpoint, trigger, revalue, show)], log.current)


#: The index from products to invoices is stored in this many folders.
INDEX_BLOCKS = 16


def _index_block() -> Column:
    return F.pmod(F.xxhash64("product_id"), F.lit(INDEX_BLOCKS)).cast("int")


def product_index(t: Tables) -> DataFrame:
    """(block, product_id, invoice_id, units, total) in order of product: who holds each product.

    ``total`` is the invoice's value at list prices. Range partitions spread a product that very many
    invoices hold over several files.
    """
    partitions = partitions_for(t.invoice_lines)
    held = (
        # One shuffle by invoice serves the sums, the join and the totals.
        t.invoice_lines.select("invoice_id", "product_id", "qty").repartition(partitions, "invoice_id")
        .groupBy("invoice_id", "product_id").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("units"))
        .join(t.invoices.select("invoice_id"), "invoice_id", "left_semi")
        .join(t.products.select("product_id", "price"), "product_id", "left")
    )
    value = F.coalesce(F.col("units") * F.col("price"), F.lit(0))
    order = ["block", "product_id", "invoice_id"]
    return (
        held.withColumn("total", F.sum(value).over(Window.partitionBy("invoice_id")).cast("decimal(38,2)"))
        .where(F.col("product_id").isNotNull())
        .select(_index_block().alias("block"), "product_id", "invoice_id", "units", "total")
        .repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    )


def holders(index: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of the index for the products named.

    Only their folders are read, and in each only the files and row groups from the first to the last
    product named: for a single product, those of the invoices that hold it.
    """
    spans = products.groupBy(_index_block().alias("block")).agg(
        F.min("product_id").alias("first"), F.max("product_id").alias("last")).collect()
    wanted = F.lit(False)
    for span in spans:
        wanted |= (F.col("block") == span.block) & F.col("product_id").between(span.first, span.last)
    return index.where(wanted).join(products, "product_id")


def start_invoice_totals_on_price_change(
    spark: SparkSession, feed_dir: str, static_dir: str, location: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, table: str = "invoices_repriced_live",
) -> StreamRun:
    """Revalue every invoice that holds a re-priced product as price changes stream in.

    The state is the latest price of each product by the time it was set, so an old change that
    arrives late does not replace a newer one. An index from products to invoices is built when the
    job first starts. A batch reads the index rows of its own products, and moves the totals of their
    invoices by the change in price. The stored ``table`` shows all invoices with the new totals
    after each batch.
    """
    checkpoint, output = _paths(location)
    t = Tables(spark, static_dir)
    index = spark.read.parquet(saved_once(spark, f"{location}/opening", lambda: product_index(t), partition_by="block"))
    latest = (
        Tables(spark, feed_dir).stream("price_changes", max_files_per_trigger)
        .where(F.col("new_price").isNotNull())
        .groupBy("product_id")
        .agg(F.max_by("new_price", F.struct("changed_at", "change_id")).alias("new_price"))
    )
    price_log = Changelog(spark, f"{location}/prices", ["product_id"], PRICES_SCHEMA)
    price_log.ensure()
    log = Changelog(spark, output, ["invoice_id"], TOTALS_SCHEMA)

    def revalue(batch: DataFrame, batch_id: int) -> bool:
        price_log.append(batch, batch_id)
        batch = price_log.stored(batch_id)
        before = price_log.current(before=batch_id).withColumnRenamed("new_price", "old_price")
        moved = (
            batch.join(t.products.select("product_id", "price"), "product_id").join(before, "product_id", "left")
            .select("product_id", (F.col("new_price") - F.coalesce("old_price", "price", F.lit(0))).alias("rise"))
        )
        held = holders(index, moved)
        risen = held.repartition(partitions_for(held), "invoice_id").groupBy("invoice_id").agg(
            F.sum(F.col("units") * F.col("rise")).alias("rise"), F.first("total").alias("opening"))
        totals = risen.join(log.current(before=batch_id), "invoice_id", "left").select(
            "invoice_id", (F.coalesce("total", "opening") + F.col("rise")).cast("decimal(38,2)").alias("total"))
        return log.append(totals, batch_id)

    show = _show_invoices(spark, static_dir, log, table)
    return StreamRun([_start_live(log, latest, checkpoint, trigger, revalue, show)], log.current)


# ---------------------------------------------------------------------------
# Stock allocation with alerts
# ---------------------------------------------------------------------------

LEDGER_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("shortfall", T.LongType()),
    T.StructField("remaining", T.LongType()),
])
ALERTS_SCHEMA = T.StructType([
    *[f for f in LEDGER_SCHEMA if f.name in ("invoice_id", "line_no", "product_id", "entered_at", "status")],
    T.StructField("amount", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("message", T.StringType()),
])


class _StockTaker:
    """Allocates batches of lines against the stock that the batches before left; keeps ledger and alerts.

    A batch is allocated like a whole table (see :func:`shopflow.operators.stock.allocate`), so a
    product's lines may span many tasks.
    """

    def __init__(self, spark: SparkSession, output: str, products: DataFrame, opening: int, low_below: int):
        self.products, self.opening, self.low_below = products, opening, low_below
        self.ledger = BatchRows(spark, f"{output}/ledger", LEDGER_SCHEMA)
        self.alerts = BatchRows(spark, f"{output}/alerts", ALERTS_SCHEMA)
        self.levels = Changelog(spark, f"{output}/stock", ["product_id"], STOCK)
        self.ledger.ensure()
        self.alerts.ensure()

    def take(self, batch: DataFrame, batch_id: int) -> None:
        named = batch.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        stock = named.join(self.levels.current(before=batch_id), "product_id", "left").select(
            "product_id", F.coalesce("on_hand", F.lit(self.opening)).cast("bigint").alias("on_hand"))
        taken = self.ledger.append(stock_ops.allocate(stock, batch, self.low_below), batch_id)
        self.alerts.append(stock_ops.stock_alerts(taken, self.products), batch_id)
        self.levels.append(stock_ops.closing_stock(stock, taken), batch_id)


def start_stock_alerts(
    spark: SparkSession, feed_dir: str, static_dir: str, location: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    opening: int = stock_ops.OPENING_STOCK, low_below: int = stock_ops.LOW_BELOW,
) -> StreamRun:
    """Allocate each batch of lines against the stock the batches before left; append ledger and alerts.

    The result equals the allocation of all lines at once when each batch's lines come after those of
    earlier batches in allocation order. For lines in any order, see
    :func:`start_stock_alerts_out_of_order`.
    """
    checkpoint, output = _paths(location)
    lines = Tables(spark, feed_dir).stream("invoice_lines", max_files_per_trigger)
    taker = _StockTaker(spark, output, Tables(spark, static_dir).products, opening, low_below)
    query = taker.levels.start(lines, checkpoint, trigger, "append", taker.take)
    return StreamRun([query], taker.alerts.rows)


def start_stock_alerts_out_of_order(
    spark: SparkSession, feed_dir: str, static_dir: str, location: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, max_delay: str = "90 days",
    opening: int = stock_ops.OPENING_STOCK, low_below: int = stock_ops.LOW_BELOW,
) -> StreamRun:
    """Stock alerts for lines that arrive in any order, as if they had come in the order of entry.

    Lines wait until no earlier one can come any more: until the newest entry seen is more than
    ``max_delay`` later. Then they are allocated in order, so an alert is never changed. A line that
    comes more than ``max_delay`` behind the newest entry of earlier batches takes no stock and goes to
    the table of late lines, ``<location>/output/late``. Only the waiting lines are stored again with
    each batch. When no more lines will come, ``finish`` on the returned run allocates those that still
    wait; a stopped job that will go on must not be finished.
    """
    checkpoint, output = _paths(location)
    feed = Tables(spark, feed_dir).stream("invoice_lines", max_files_per_trigger)
    taker = _StockTaker(spark, output, Tables(spark, static_dir).products, opening, low_below)
    waiting = BatchRows(spark, f"{output}/waiting", feed.schema)
    late = BatchRows(spark, f"{output}/late", feed.schema)
    waiting.ensure()
    late.ensure()
    entered, delay = F.col("entered_at"), F.expr(f"INTERVAL {max_delay}")

    def sort_in(batch: DataFrame, batch_id: int) -> None:
        before = waiting.of(batch_id - 1)
        # The newest line always waits, so it tells how far earlier batches had come.
        newest = before.agg(F.max(entered).alias("newest"))
        too_late = F.coalesce(entered < newest.select(F.col("newest") - delay).scalar(), F.lit(False))
        late.append(batch.where(too_late), batch_id)
        known = before.unionByName(batch.where(~too_late))
        horizon = known.agg((F.max(entered) - delay).alias("horizon")).scalar()
        due = F.coalesce(entered < horizon, F.lit(True))
        waiting.append(known.where(~due), batch_id)
        ready = known.where(due)
        if not ready.isEmpty():
            taker.take(ready, batch_id)

    def finish() -> None:
        last = waiting.last_batch()
        taker.take(waiting.of(last), last + 1)

    query = taker.levels.start(feed, checkpoint, trigger, "append", sort_in)
    return StreamRun([query], taker.alerts.rows, finish)


# ---------------------------------------------------------------------------
# Landing the change feed
# ---------------------------------------------------------------------------

def start_ingest_line_changes(
    spark: SparkSession, feed_dir: str, location: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Land the raw change feed as a clean change table, each change_id once; quarantine bad rows."""
    checkpoint, output = _paths(location)
    feed = Tables(spark, feed_dir).stream("line_changes", max_files_per_trigger)
    well_formed = (
        F.col("op").isin("INSERT", "DELETE", "UPDATE")
        & F.col("image").isin("inserted", "deleted")
        & F.col("change_id").isNotNull() & F.col("invoice_id").isNotNull() & F.col("line_no").isNotNull()
    )
    clean = feed.where(well_formed).dropDuplicates(["change_id"])
    bad = feed.where(~F.coalesce(well_formed, F.lit(False)))
    queries = [
        start_file_sink(clean, f"{output}/changes", f"{checkpoint}/changes", trigger),
        start_file_sink(bad, f"{output}/quarantine", f"{checkpoint}/quarantine", trigger),
    ]
    return StreamRun(queries, lambda: spark.read.schema(LINE_CHANGES).parquet(f"{output}/changes"))


# ---------------------------------------------------------------------------
# App metrics
# ---------------------------------------------------------------------------

RATES_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("publish_rate", T.DoubleType()),
    T.StructField("cancel_rate", T.DoubleType()),
])
FLOW_SCHEMA = T.StructType([
    T.StructField("account", T.LongType()),
    T.StructField("net_change", T.LongType()),
])
REVENUE_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
])


def start_action_rates(
    spark: SparkSession, feed_dir: str, location: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Per-user publish and cancel rates (integer division) over the event stream."""
    checkpoint, output = _paths(location)
    rates = (
        Tables(spark, feed_dir).stream("user_actions", max_files_per_trigger)
        .dropDuplicates(["action_id"])
        .groupBy("user_id")
        .agg(
            F.count_if(action_is("action", "start")).alias("_s"),
            F.count_if(action_is("action", "publish")).alias("_p"),
            F.count_if(action_is("action", "cancel")).alias("_c"),
        )
        .select(
            "user_id",
            ratio(F.col("_p"), F.col("_s"), True).alias("publish_rate"),
            ratio(F.col("_c"), F.col("_s"), True).alias("cancel_rate"),
        )
    )
    log = Changelog(spark, output, ["user_id"], RATES_SCHEMA)
    return StreamRun([log.start(rates, checkpoint, trigger)], log.current)


def start_net_flow(
    spark: SparkSession, feed_dir: str, location: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Each account's money received minus sent over the transfer stream."""
    checkpoint, output = _paths(location)
    flows = (
        Tables(spark, feed_dir).stream("transfers", max_files_per_trigger)
        .dropDuplicates(["transfer_id"])
        .select(F.inline(F.array(
            F.struct(F.col("receiver").alias("account"), F.col("amount").alias("delta")),
            F.struct(F.col("sender").alias("account"), (-F.col("amount")).alias("delta")),
        )))
        .groupBy("account")
        .agg(F.sum("delta").cast("bigint").alias("net_change"))
    )
    log = Changelog(spark, output, ["account"], FLOW_SCHEMA)
    return StreamRun([log.start(flows, checkpoint, trigger)], log.current)


def start_monthly_revenue(
    spark: SparkSession, feed_dir: str, location: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Stored revenue per 'MM-yyyy' month over the invoice stream; late invoices update old months."""
    checkpoint, output = _paths(location)
    revenue = (
        Tables(spark, feed_dir).stream("invoices", max_files_per_trigger)
        .groupBy(F.trunc("invoice_date", "month").alias("m"))
        .agg(F.sum("total").alias("revenue"))
        .select(month_text("m").alias("month"), "revenue")
    )
    log = Changelog(spark, output, ["month"], REVENUE_SCHEMA)
    return StreamRun([log.start(revenue, checkpoint, trigger)], log.current)
