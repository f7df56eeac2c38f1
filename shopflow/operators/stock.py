"""Stock upkeep: opening stock, signed line changes, ordered allocation and alerts.

Unchecked stock movements (inserts, deletes, updates) are sums, so they are
summed per product once and joined to the stock in one pass.

Checked allocation is different: a line larger than the stock left is refused
and uses nothing, so a later smaller line may still pass. That makes the
stock after each line depend on every earlier line of the product, and a
running sum gives wrong answers. :func:`allocate` therefore runs an ordered
scan, but never puts a whole product in one task:

1. Lines are range-partitioned on (product, allocation order), each product's
   stock row first, and checkpointed. Each partition holds a contiguous slice
   of the global order; a hot product simply spans several partitions.
2. Every partition says how far its first and last product run limit the stock
   left after them. Chained per product, that bounds the stock at each
   partition's start, to about the largest single quantity.
3. For a run that continues from the partition before, a table gives the stock
   after it for every stock within those bounds. Chaining the tables gives the
   true stock at each partition's start.
4. The partitions are replayed with those starts to write the ledger.

The passes run Python on one partition at a time, streaming Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.columns import (
    MSG_LOW_HEAD,
    MSG_LOW_LEFT,
    MSG_LOW_TAIL,
    MSG_RESTOCK_CODE,
    MSG_RESTOCK_FROM,
    MSG_RESTOCK_HEAD,
    pad_left,
)
from shopflow.sources.store import ensure_checkpoint_dir

OPENING_STOCK = 50
LOW_BELOW = 10
LINES_PER_PARTITION = 4_000_000
ALLOCATION_ORDER = ("entered_at", "invoice_id", "line_no", "qty")
LEDGER_COLUMNS = (
    "invoice_id", "line_no", "product_id", "qty", "entered_at", "status", "shortfall", "remaining",
)


# ---------------------------------------------------------------------------
# Opening stock and unchecked movements
# ---------------------------------------------------------------------------

def stock_init(lines: DataFrame, opening: int = OPENING_STOCK) -> DataFrame:
    """Opening stock: ``opening`` units of every product code found on a line."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .select("product_id")
        .distinct()
        .select("product_id", F.lit(opening).cast("bigint").alias("on_hand"))
    )


def signed_changes(
    changes: DataFrame | None = None, inserted: DataFrame | None = None, deleted: DataFrame | None = None
) -> DataFrame:
    """One signed change table: new row images +1, old row images -1.

    From a change feed with an ``image`` column ('inserted' or 'deleted'),
    each change_id once; or from separate inserted and deleted row sets.
    """
    if changes is not None:
        once = changes.dropDuplicates(["change_id"])
        return once.select(
            "change_id", "stmt_id", "op", "invoice_id", "line_no", "product_id", "qty",
            F.when(F.col("image") == "inserted", F.lit(1)).otherwise(F.lit(-1)).alias("sign"),
            "changed_at",
        )
    parts = []
    if inserted is not None:
        parts.append(inserted.withColumn("sign", F.lit(1)))
    if deleted is not None:
        parts.append(deleted.withColumn("sign", F.lit(-1)))
    if not parts:
        raise ValueError("signed_changes needs changes, inserted or deleted rows")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def apply_movements(stock: DataFrame, signed: DataFrame) -> DataFrame:
    """Move stock by signed line images: +1 images take units out, -1 images put them back.

    Null quantities count 0; products without a stock row are ignored, and
    stock may go negative. Movements are summed per product before the join.
    """
    moved = signed.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.col("sign") * F.coalesce(F.col("qty"), F.lit(0))).alias("_out")
    )
    return stock.join(moved, "product_id", "left").select(
        "product_id",
        (F.col("on_hand") - F.coalesce(F.col("_out"), F.lit(0))).cast("bigint").alias("on_hand"),
    )


def stock_on_insert(stock: DataFrame, inserted: DataFrame) -> DataFrame:
    """Deduct inserted line quantities without any check."""
    return apply_movements(stock, inserted.select("product_id", "qty", F.lit(1).alias("sign")))


def stock_on_delete(stock: DataFrame, deleted: DataFrame) -> DataFrame:
    """Put deleted line quantities back."""
    return apply_movements(stock, deleted.select("product_id", "qty", F.lit(-1).alias("sign")))


def stock_on_update(stock: DataFrame, inserted: DataFrame, deleted: DataFrame) -> DataFrame:
    """Old quantities back, new ones out, so a line may move between products."""
    return apply_movements(
        stock,
        signed_changes(
            inserted=inserted.select("product_id", "qty"), deleted=deleted.select("product_id", "qty")
        ),
    )


def oversold(stock: DataFrame, lines: DataFrame) -> DataFrame:
    """Products whose stock goes below 0 when every line is deducted unchecked."""
    after = apply_movements(stock, lines.select("product_id", "qty", F.lit(1).alias("sign")))
    return after.where(F.col("on_hand") < 0)


# ---------------------------------------------------------------------------
# Checked allocation in line order
# ---------------------------------------------------------------------------

_RUN_FIELDS = "_seg int, product_id string, opening bigint"
_BOUND_SCHEMA = f"{_RUN_FIELDS}, least bigint, used bigint"
_TRANSFER_SCHEMA = f"{_RUN_FIELDS}, closing bigint, low bigint, table array<bigint>"


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, str, int | None, np.ndarray]]:
    """Pieces of one product within one batch: partition, product, opening stock if it starts here, units."""
    for pdf in batches:
        if pdf.empty:
            continue
        products = pdf["product_id"].to_numpy()
        units, opens = pdf["_q"].to_numpy(), pdf["_open"].to_numpy()
        seg = int(pdf["_seg"].iloc[0])
        cuts = np.flatnonzero(products[1:] != products[:-1]) + 1
        for start, end in zip([0, *cuts], [*cuts, len(products)]):
            opening = None if pd.isna(opens[start]) else int(opens[start])
            yield seg, products[start], opening, units[start + (opening is not None):end]


def _bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per partition, how its first and last product run limit the stock left after them.

    A line of q units leaves at most max(q - 1, m - q) of at most m units: it is either refused,
    because less than q was left, or taken. Over a whole run that becomes max(least, m - used).
    """
    first = last = None
    for seg, product, opening, units in _runs(batches):
        after = units.sum() - np.cumsum(units)
        least, used = int((units - 1 - after).max(initial=-1 - units.sum())), int(units.sum())
        if last is not None and last[1] == product:
            last[3:] = max(least, last[3] - used), last[4] + used
        else:
            last = [seg, product, opening, least, used]
            first = first or last
    rows = [] if first is None else [first] if first is last else [first, last]
    yield pd.DataFrame(rows, columns=["_seg", "product_id", "opening", "least", "used"]).astype(
        {"opening": "Int64"})


def _transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stock after each run: one number if the run starts here, else one for every possible start."""
    runs: dict[str, dict] = {}
    for pdf in batches:
        limits = dict(zip(pdf["product_id"], zip(pdf["_low"], pdf["_high"])))
        for seg, product, opening, units in _runs([pdf]):
            if product not in runs:
                low, high = limits[product]
                if opening is not None:
                    left = np.array([opening])
                else:
                    # Without limits the product has no stock row, so there is nothing to follow.
                    left = np.arange(0 if pd.isna(low) else low, 0 if pd.isna(low) else high + 1, dtype=np.int64)
                runs[product] = {"_seg": seg, "product_id": product, "opening": opening,
                                 "low": None if pd.isna(low) else int(low), "table": left}
            left = runs[product]["table"]
            if len(left):
                for q in units.tolist():
                    left = np.where(q > left, left, left - q)
                runs[product]["table"] = left
    for run in runs.values():
        run["closing"] = None if run["opening"] is None else int(run["table"][0])
    yield pd.DataFrame(
        runs.values(), columns=["_seg", "product_id", "opening", "closing", "low", "table"]
    ).astype({"opening": "Int64", "closing": "Int64", "low": "Int64"})


def _chain(runs: DataFrame, value: str, step) -> DataFrame:
    """Fold ``step`` over a product's runs in partition order; one row per run with the value before it.

    A product has one run in each partition it reaches, so the folded lists are bounded by the
    number of partitions.
    """
    init = F.struct(F.lit(None).cast(value).alias("v"),
                    F.array().cast(f"array<struct<seg:int,before:{value}>>").alias("seen"))

    def fold(acc, run):
        seen = F.array_append(acc["seen"], F.struct(run["_seg"].alias("seg"), acc["v"].alias("before")))
        return F.struct(step(acc["v"], run).cast(value).alias("v"), seen.alias("seen"))

    listed = runs.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct(*[c for c in runs.columns if c != "product_id"]))).alias("_runs"))
    return listed.select("product_id", F.explode(F.aggregate("_runs", init, fold)["seen"]).alias("_s")).select(
        "product_id", F.col("_s.seg").alias("_seg"), F.col("_s.before").alias("_before"))


def _limits_after(before, run):
    """Lowest and highest possible stock after a run; null for a product without a stock row."""
    starts = run["opening"].isNotNull()
    low = F.when(starts, F.least(run["opening"], F.lit(0))).otherwise(before["low"])
    high = F.when(starts, run["opening"]).otherwise(before["high"])
    return F.when(high.isNotNull(), F.struct(
        low.alias("low"), F.greatest(low, run["least"], high - run["used"]).alias("high")))


def _stock_after(before, run):
    """Stock after a run, looked up by the stock before it unless the run starts with its own."""
    return F.coalesce(run["closing"], F.get(run["table"], (before - run["low"]).cast("int")))


def _replay(low_below: int):
    """Per partition: decide every line, starting a continued run at its chained stock."""

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = left = None
        for pdf in batches:
            status, shortfall, remaining = [], [], []
            for product, q, opens, opening, continued, before in zip(
                pdf["product_id"].tolist(), pdf["_q"].tolist(),
                pdf["_open"].notna().tolist(), pdf["_open"].tolist(),
                pdf["_before"].notna().tolist(), pdf["_before"].tolist(),
            ):
                if product != current:
                    current, left = product, int(before) if continued else None
                short = 0
                if opens:
                    left, state = int(opening), None
                elif left is None:
                    state = "untracked"
                elif q > left:
                    state, short = "shortage", q - left
                else:
                    left -= q
                    state = "low" if left < low_below else "ok"
                status.append(state)
                shortfall.append(short)
                remaining.append(left)
            out = pdf[["invoice_id", "line_no", "product_id", "qty", "entered_at"]].copy()
            out["status"] = status
            out["shortfall"] = shortfall
            out["remaining"] = pd.array(remaining, dtype="Int64")
            yield out[pdf["_open"].isna()]

    return replay


def allocate(
    stock: DataFrame,
    lines: DataFrame,
    low_below: int = LOW_BELOW,
    partitions: int | None = None,
    order_by: tuple[str, ...] = ALLOCATION_ORDER,
) -> DataFrame:
    """Take every line in allocation order against the stock; return the ledger.

    Lines of a product are taken by ``order_by`` ascending with nulls first
    (default: entered_at, invoice_id, line_no, qty). The order must separate
    any two lines that differ, so the result does not depend on how ties are
    broken. A null qty counts 0. A line larger than the stock left is a
    'shortage' (shortfall = qty - stock, stock unchanged); otherwise the stock
    drops by qty and the line is 'low' below ``low_below`` left, else 'ok'.
    Lines whose product is null or has no stock row are 'untracked'. One
    ledger row per line row, repeats included. ``stock`` has one row per
    product. ``partitions`` sets the number of range partitions; by default it
    grows with the number of lines.
    """
    spark = lines.sparkSession
    if partitions:
        n_parts = partitions
    else:
        # One range partition per LINES_PER_PARTITION lines, and never fewer than the shuffle
        # partitions: the Python passes stay short however large the input grows.
        n_rows = lines.count()
        n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                      -(-n_rows // LINES_PER_PARTITION))
    ensure_checkpoint_dir(spark)

    columns = ["invoice_id", "line_no", "product_id", "qty", "entered_at"]
    unnamed = lines.where(F.col("product_id").isNull()).select(
        *columns,
        F.lit("untracked").alias("status"),
        F.lit(0).cast("bigint").alias("shortfall"),
        F.lit(None).cast("bigint").alias("remaining"),
    )
    # The stock row of a product sorts before its lines, so no join brings them together.
    opening = stock.where(F.col("product_id").isNotNull() & F.col("on_hand").isNotNull()).select(
        "product_id", F.col("on_hand").cast("bigint").alias("_open"))
    order = [F.col("product_id"), F.col("_open").isNull(), *[F.col(c).asc_nulls_first() for c in order_by]]
    ordered = (
        lines.where(F.col("product_id").isNotNull())
        .select(*dict.fromkeys([*columns, *order_by]))
        .unionByName(opening, allowMissingColumns=True)
        .withColumn("_q", F.coalesce(F.col("qty"), F.lit(0)).cast("bigint"))
        .repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_seg", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    # Only a partition's first and last run can cross its borders. The broadcasts hold one row for
    # each of them, so at most two per partition.
    def followed(runs: DataFrame) -> DataFrame:
        return F.broadcast(runs.select("_seg", "product_id", "_before"))

    units = ordered.select("_seg", "product_id", "_q", "_open")
    limits = _chain(units.mapInPandas(_bounds, _BOUND_SCHEMA), "struct<low:bigint,high:bigint>", _limits_after)
    crossing = ordered.join(followed(limits), ["_seg", "product_id"]).sortWithinPartitions(*order).select(
        "_seg", "product_id", "_q", "_open",
        F.col("_before.low").alias("_low"), F.col("_before.high").alias("_high"))
    starts = _chain(crossing.mapInPandas(_transfer, _TRANSFER_SCHEMA), "bigint", _stock_after)

    ledger_schema = T.StructType([ordered.schema[c] for c in columns] + [
        T.StructField("status", T.StringType()),
        T.StructField("shortfall", T.LongType()),
        T.StructField("remaining", T.LongType()),
    ])
    tracked = (
        ordered.join(followed(starts), ["_seg", "product_id"], "left").sortWithinPartitions(*order)
        .select(*columns, "_q", "_open", "_before").mapInPandas(_replay(low_below), ledger_schema)
    )
    return tracked.unionByName(unnamed).select(*LEDGER_COLUMNS)


def closing_stock(
    stock: DataFrame, ledger: DataFrame, order_by: tuple[str, ...] = ALLOCATION_ORDER
) -> DataFrame:
    """Stock after each product's last allocated line; products without lines keep theirs.

    Lines tied on the whole allocation order are identical, and among them
    the later one has less stock left (more, for a returned quantity), so the
    stock left breaks the tie.
    """
    later = F.when(F.col("qty") < 0, F.col("remaining")).otherwise(-F.col("remaining"))
    order_key = F.struct(*[F.col(c) for c in order_by], later)
    last = (
        ledger.where(F.col("status") != "untracked")
        .groupBy("product_id")
        .agg(F.max_by("remaining", order_key).alias("_closing"))
    )
    return stock.join(last, "product_id", "left").select(
        "product_id", F.coalesce(F.col("_closing"), F.col("on_hand")).cast("bigint").alias("on_hand")
    )


def stock_alerts(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Restock alerts for refused lines and low-stock alerts for lines leaving too little.

    The texts are the standard Vietnamese notices: a restock notice names the shortfall,
    the product and its country of origin (null when the origin is unknown);
    a low-stock notice names the product and the units left. Numbers are
    padded on the left to 10 characters and never cut.
    """
    flagged = ledger.where(F.col("status").isin("shortage", "low")).join(
        products.select("product_id", "origin"), "product_id", "left"
    )
    amount = F.when(F.col("status") == "shortage", F.col("shortfall")).otherwise(F.col("remaining"))
    restock = F.concat(
        F.lit(MSG_RESTOCK_HEAD), pad_left(amount, 10), F.lit(MSG_RESTOCK_CODE),
        F.col("product_id"), F.lit(MSG_RESTOCK_FROM), F.col("origin"),
    )
    low = F.concat(
        F.lit(MSG_LOW_HEAD), F.col("product_id"), F.lit(MSG_LOW_LEFT), pad_left(amount, 10),
        F.lit(MSG_LOW_TAIL),
    )
    return flagged.select(
        "invoice_id", "line_no", "product_id", "entered_at", "status",
        amount.cast("bigint").alias("amount"),
        "origin",
        F.when(F.col("status") == "shortage", restock).otherwise(low).alias("message"),
    )


def shortage_by_origin(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Refused lines and missing units per country of origin (unknown origin is one group)."""
    return (
        ledger.where(F.col("status") == "shortage")
        .join(products.select("product_id", "origin"), "product_id", "left")
        .groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("shortage_lines"),
            F.sum("shortfall").cast("bigint").alias("units_short"),
        )
    )


def low_stock_products(closing: DataFrame, products: DataFrame, low_below: int = LOW_BELOW) -> DataFrame:
    """Products whose closing stock is under ``low_below``, with catalogue name and origin."""
    return (
        closing.where(F.col("on_hand") < low_below)
        .join(products.select("product_id", "product_name", "origin"), "product_id", "left")
        .select("product_id", "on_hand", "product_name", "origin")
    )


def latest_levels(log: DataFrame) -> DataFrame:
    """Newest logged stock level of every product: latest changed_at, ties to the larger entry_id.

    Entries without a product or a level are ignored. The result has the columns of a log, so it
    can be folded again together with later entries.
    """
    entry = F.struct("changed_at", "entry_id", "on_hand")
    return (
        log.where(F.col("product_id").isNotNull() & F.col("on_hand").isNotNull())
        .groupBy("product_id").agg(F.max(entry).alias("_e"))
        .select("product_id", "_e.on_hand", "_e.changed_at", "_e.entry_id")
    )


def low_stock_spells(log: DataFrame, low_below: int = LOW_BELOW) -> DataFrame:
    """When each product was low on stock: from its first low level to the next that is not.

    The level at a time is that of the largest entry_id, and holds until the product's next one.
    Levels are joined into runs within a day first, so a product that moves very often is sorted one
    day at a time. ``ended_at`` is null for a product that is still low.
    """
    levels = (
        log.where(F.col("product_id").isNotNull() & F.col("on_hand").isNotNull())
        .groupBy("product_id", "changed_at").agg(F.max_by("on_hand", "entry_id").alias("lowest_on_hand"))
        .select("product_id", F.date_trunc("day", "changed_at").alias("_day"), F.col("changed_at").alias("started_at"),
                "lowest_on_hand", (F.col("lowest_on_hand") < low_below).alias("_low"))
    )

    def runs(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("started_at")
        turns = F.coalesce(F.col("_low") != F.lag("_low").over(order), F.lit(True))
        return (
            rows.withColumn("_turns", turns.cast("int")).withColumn("_no", F.sum("_turns").over(order))
            .groupBy(*keys, "_no", "_low")
            .agg(F.min("started_at").alias("started_at"), F.min("lowest_on_hand").alias("lowest_on_hand"))
        )

    spells = runs(runs(levels, ["product_id", "_day"]).drop("_no"), ["product_id"])
    ended = F.lead("started_at").over(Window.partitionBy("product_id").orderBy("started_at"))
    return spells.withColumn("ended_at", ended).where("_low").select(
        "product_id", "started_at", "ended_at", "lowest_on_hand")
