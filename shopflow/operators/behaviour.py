"""App-behaviour analytics: action rates, money flows, overlap, task chains, ranks, baskets.

Event logs may deliver a row more than once; rows sharing an id are copies,
so each job drops repeats by id first (one shuffle on a near-unique key,
which spreads evenly however skewed users or accounts are). Grouped counts
then combine map-side, so a heavy user or account only costs a few partial
rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import action_is, ratio, utc_date
from shopflow.operators.ranking import last_two_gap, top_items_per_day


def _once(df: DataFrame, key: str) -> DataFrame:
    """One row per id; rows that share an id are copies."""
    return df.dropDuplicates([key])


def action_rates(
    actions: DataFrame,
    base: str = "start",
    outcomes: tuple[str, str] = ("publish", "cancel"),
    truncate: bool = True,
) -> DataFrame:
    """Per user, publishes per start and cancels per start.

    With ``truncate`` (the default) the ratio is an integer
    division, so 1 of 2 gives 0.0; otherwise the true fraction. Both are null
    for a user without starts. A null user_id is one group.
    """
    counts = _once(actions, "action_id").groupBy("user_id").agg(
        F.count_if(action_is("action", base)).alias("_s"),
        *[F.count_if(action_is("action", k)).alias(f"_{i}") for i, k in enumerate(outcomes)],
    )
    return counts.select(
        "user_id",
        ratio(F.col("_0"), F.col("_s"), truncate).alias(f"{outcomes[0]}_rate"),
        ratio(F.col("_1"), F.col("_s"), truncate).alias(f"{outcomes[1]}_rate"),
    )


def net_flow(transfers: DataFrame) -> DataFrame:
    """Per account, money received minus money sent, one-sided accounts included.

    Each transfer becomes two signed rows (receiver +amount, sender -amount)
    in one pass, then one grouped sum. Null senders and receivers form one
    null account; an account whose amounts are all null gets null.
    """
    signed = _once(transfers, "transfer_id").select(
        F.inline(
            F.array(
                F.struct(F.col("receiver").alias("account"), F.col("amount").alias("delta")),
                F.struct(F.col("sender").alias("account"), (-F.col("amount")).alias("delta")),
            )
        )
    )
    return signed.groupBy("account").agg(F.sum("delta").cast("bigint").alias("net_change"))


def top_page_per_day(actions: DataFrame) -> DataFrame:
    """The most visited page address of each UTC day, keeping all ties."""
    return top_items_per_day(_once(actions, "action_id"), utc_date("action_at"), "page_url")


def last_action_gap(actions: DataFrame) -> DataFrame:
    """Days between the UTC dates of each user's two latest actions."""
    known = _once(actions, "action_id").where(F.col("user_id").isNotNull())
    return last_two_gap(known, "user_id", F.col("action_at"), utc_date("action_at"))


def channel_overlap(
    actions: DataFrame,
    first: str = "mobile",
    second: str = "web",
    key: str = "user_id",
    channel: str = "channel",
) -> DataFrame:
    """Shares of distinct users seen only on ``first``, only on ``second``, and on both."""
    per_user = (
        actions.where(F.col(key).isNotNull() & F.col(channel).isin(first, second))
        .groupBy(key)
        .agg(
            F.max(F.col(channel) == first).alias("_a"),
            F.max(F.col(channel) == second).alias("_b"),
        )
    )
    summary = per_user.agg(
        F.count(F.lit(1)).alias("_u"),
        F.count_if(F.col("_a") & ~F.col("_b")).alias("_only_a"),
        F.count_if(F.col("_b") & ~F.col("_a")).alias("_only_b"),
        F.count_if(F.col("_a") & F.col("_b")).alias("_both"),
    )
    def share(c: str):
        return F.when(F.col("_u") > 0, F.col(c) / F.col("_u"))

    return summary.select(
        share("_only_a").alias(f"{first}_fraction"),
        share("_only_b").alias(f"{second}_fraction"),
        share("_both").alias("both_fraction"),
    )


def task_chains(tasks: DataFrame, by: tuple[str, ...] = ("team_id",)) -> DataFrame:
    """Link tasks whose end date is another's start date into projects, per group.

    A project starts at a start date that is no task's end and finishes at the
    first later end date that is no task's start. Rows with a null group key
    or endpoint are dropped. The window runs over distinct dates of a group,
    at most one row per calendar day, so a huge team still gives a small window.
    """
    keys = list(by)
    clean = tasks.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    starts = clean.select(*keys, F.col("start_date").alias("d")).distinct()
    ends = clean.select(*keys, F.col("end_date").alias("d")).distinct()
    open_starts = starts.join(ends, keys + ["d"], "left_anti").withColumn("_end", F.lit(False))
    open_ends = ends.join(starts, keys + ["d"], "left_anti").withColumn("_end", F.lit(True))
    bounds = open_starts.unionByName(open_ends)
    # Latest first, so the minimum of all later dates is a running one.
    after = Window.partitionBy(*keys).orderBy(F.desc("d")).rowsBetween(Window.unboundedPreceding, -1)
    paired = bounds.withColumn(
        "_next_end", F.min(F.when(F.col("_end"), F.col("d"))).over(after)
    )
    return paired.where(~F.col("_end") & F.col("_next_end").isNotNull()).select(
        *keys,
        F.col("d").alias("start_date"),
        F.col("_next_end").alias("end_date"),
        F.datediff("_next_end", "d").alias("duration_days"),
    )


def _round_half_up_2(num, den):
    """num / den rounded half up to 2 decimals, computed exactly on integers."""
    hundredths = F.floor((F.lit(200) * num + den) / (F.lit(2) * den))
    return F.when(den > 0, (hundredths / F.lit(100)).cast("double"))


def _upgrade_counts(
    users: DataFrame, actions: DataFrame, feature: str, upgrade: str, within_days: int
) -> DataFrame:
    """Per app user: feature uses (any date) and upgrades within ``within_days`` of joining.

    Actions are first counted per (user, day), so the join with users moves
    one row per active day instead of one per action.
    """
    daily = (
        _once(actions, "action_id")
        .where(action_is("action", feature) | action_is("action", upgrade))
        .groupBy("user_id", utc_date("action_at").alias("day"))
        .agg(
            F.count_if(action_is("action", feature)).alias("_f"),
            F.count_if(action_is("action", upgrade)).alias("_p"),
        )
    )
    joined = users.select("user_id", "join_date").join(daily, "user_id", "left")
    in_window = F.col("day") <= F.date_add(F.col("join_date"), within_days)
    return joined.groupBy("user_id").agg(
        F.coalesce(F.sum("_f"), F.lit(0)).alias("f"),
        F.coalesce(F.sum(F.when(in_window, F.col("_p"))), F.lit(0)).alias("q"),
    )


def upgrade_rate(
    users: DataFrame,
    actions: DataFrame,
    feature: str = "F2",
    upgrade: str = "P",
    within_days: int = 30,
    per_feature_user: bool = False,
) -> DataFrame:
    """Conversion from a feature to a purchase within ``within_days`` of joining.

    Default: the sum over users of feature uses times
    qualifying purchases, divided by all users, so it can exceed 1.
    ``per_feature_user``: converters divided by users who used the feature.
    Both are rounded half up to 2 decimals.
    """
    per_user = _upgrade_counts(users, actions, feature, upgrade, within_days)
    if per_feature_user:
        totals = per_user.agg(
            F.count_if(F.col("f") > 0).alias("_den"),
            F.count_if((F.col("f") > 0) & (F.col("q") > 0)).alias("_num"),
        )
    else:
        totals = per_user.agg(
            F.count(F.lit(1)).alias("_den"),
            F.sum(F.col("f") * F.col("q")).alias("_num"),
        )
    return totals.select(_round_half_up_2(F.col("_num"), F.col("_den")).alias("upgrade_rate"))


def score_rank(scores: DataFrame, buckets: int | None = None) -> DataFrame:
    """Descending dense rank of every score without a single-partition window.

    The rank of s is the number of distinct scores >= s. Distinct scores are
    cut into value ranges at quantile points (a few numbers computed once);
    each range ranks its own values, and a per-range offset (one row per
    range, so a bounded broadcast) turns local ranks into global ones.
    """
    spark = scores.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = scores.where(F.col("score").isNotNull()).select("score_id", "score").distinct()
    values = pairs.select("score").distinct()
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(values.approxQuantile("score", probs, 0.001))) if probs else []
    # bucket 0 holds the highest values: count the cut points strictly above the score
    bucket = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: c > F.col("score"))) \
        if cuts else F.lit(0)
    local = values.withColumn("_b", bucket).withColumn(
        "_local", F.dense_rank().over(Window.partitionBy("_b").orderBy(F.col("score").desc()))
    )
    sizes = local.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    ranked = local.join(F.broadcast(offsets), "_b").select(
        "score", (F.col("_local") + F.col("_off")).cast("bigint").alias("score_rank")
    )
    return pairs.join(ranked, "score").select("score_id", "score", "score_rank")


def _basket_counts(lines: DataFrame) -> DataFrame:
    """Rows per (invoice, product): pairs are counted from these, not from raw rows."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("invoice_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def product_pair_counts(lines: DataFrame) -> DataFrame:
    """Co-purchase counts for every pair of product codes found on one invoice.

    Lines are first reduced to one row per (invoice, product) with its row
    count, so a product repeated on an invoice does not multiply the join;
    pair_count is the sum of the products of those counts, and ``invoices``
    counts the invoices holding the pair.
    """
    counts = _basket_counts(lines)
    a = counts.select("invoice_id", F.col("product_id").alias("product_a"), F.col("_c").alias("_ca"))
    b = counts.select("invoice_id", F.col("product_id").alias("product_b"), F.col("_c").alias("_cb"))
    pairs = a.join(b, "invoice_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(
        F.sum(F.col("_ca") * F.col("_cb")).cast("bigint").alias("pair_count"),
        F.count(F.lit(1)).alias("invoices"),
    )


def product_pair_lift(lines: DataFrame) -> DataFrame:
    """Support and lift of every product pair, next to its co-purchase counts.

    support is the share of invoices holding both products. lift compares it with the share that
    independent purchases would give: above 1, the two are bought together more often.
    """
    holding = (
        lines.where(F.col("product_id").isNotNull()).select("invoice_id", "product_id").distinct()
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    baskets = lines.agg(F.count_distinct("invoice_id").alias("n")).scalar()
    a = holding.select(F.col("product_id").alias("product_a"), F.col("_n").alias("_na"))
    b = holding.select(F.col("product_id").alias("product_b"), F.col("_n").alias("_nb"))
    n, both = baskets.cast("double"), F.col("invoices").cast("double")
    return (
        product_pair_counts(lines).join(a, "product_a").join(b, "product_b")
        .select("product_a", "product_b", "pair_count", "invoices", (both / n).alias("support"),
                (both * n / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"))
    )


def product_pairs(lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent product pairs on one invoice, labelled 'name_a name_b'.

    Pairs whose products are both catalogued are labelled by stored names,
    so different pairs sharing both names merge. Ties go to the smallest label.
    """
    names = products.select("product_id", "product_name")
    labelled = (
        product_pair_counts(lines)
        .join(names.withColumnRenamed("product_id", "product_a")
              .withColumnRenamed("product_name", "_na"), "product_a")
        .join(names.withColumnRenamed("product_id", "product_b")
              .withColumnRenamed("product_name", "_nb"), "product_b")
        .select(F.concat(F.col("_na"), F.lit(" "), F.col("_nb")).alias("product_pair"), "pair_count")
    )
    return (
        labelled.groupBy("product_pair")
        .agg(F.sum("pair_count").cast("bigint").alias("purchase_freq"))
        .orderBy(F.col("purchase_freq").desc(), F.col("product_pair").asc())
        .limit(k)
    )


def parse_action_days(actions: DataFrame, column: str = "action_day") -> DataFrame:
    """Parse month-day-year texts ('M-d-yy', 1-2 digit month and day, 2-digit year).

    Years 00-49 are 2000-2049 and 50-99 are 1950-1999. A text is valid only
    when it has exactly that shape and names a real calendar date; the check
    is done on the parts, so no parser error or lenient rollover can occur.
    """
    text = F.col(column)
    # \z is the absolute end: unlike $, it does not allow a trailing newline.
    shape = text.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\z")
    parts = F.split(F.when(shape, text), "-")
    m, d, yy = (parts.getItem(i).cast("int") for i in range(3))
    year = F.when(yy < 50, yy + 2000).otherwise(yy + 1900)
    month_ok = shape & m.between(1, 12)
    first = F.make_date(year, F.when(month_ok, m).otherwise(F.lit(1)), F.lit(1))
    valid = month_ok & (d >= 1) & (d <= F.dayofmonth(F.last_day(first)))
    parsed = F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(valid, F.lit(False)))
    return _once(actions, "action_id").select(
        "action_id",
        text.alias("action_day"),
        F.when(valid, F.date_add(first, d - 1)).alias("action_date"),
        parsed.alias("parsed"),
    )


def approx_monthly_active_users(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active users per UTC month ('yyyy-MM'), HyperLogLog++ sketches."""
    return (
        actions.groupBy(F.trunc(utc_date("action_at"), "month").alias("m"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))
        .select(F.date_format("m", "yyyy-MM").alias("month"), "active_users")
    )


def approx_monthly_customers(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month ('MM-yyyy')."""
    return (
        invoices.groupBy(F.trunc("invoice_date", "month").alias("m"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
        .select(F.date_format("m", "MM-yyyy").alias("month"), "customers")
    )


def start_outcomes(actions: DataFrame) -> DataFrame:
    """How each start ended: with the user's next publish or cancel, unless they start again first.

    So only the next start, publish or cancel matters. It is looked up within the user's day, and
    for the last action of a day in the first one of the user's next active day. A heavy user's
    actions are therefore sorted one day at a time.
    """
    kinds = [F.when(action_is("action", k), k) for k in ("start", "publish", "cancel")]
    events = (
        _once(actions.where(F.col("user_id").isNotNull()), "action_id")
        .select("action_id", "user_id", "action_at", utc_date("action_at").alias("_day"),
                F.coalesce(*kinds).alias("_kind"))
        .where(F.col("_kind").isNotNull())
    )
    event, order = F.struct("_kind", "action_at"), F.struct("action_at", "action_id")
    next_day = (
        events.groupBy("user_id", "_day").agg(F.min_by(event, order).alias("_first"))
        .select("user_id", "_day",
                F.lead("_first").over(Window.partitionBy("user_id").orderBy("_day")).alias("_later"))
    )
    in_day = Window.partitionBy("user_id", "_day").orderBy("action_at", "action_id")
    following = F.coalesce("_next", "_later")
    ended = following["_kind"].isin("publish", "cancel")
    return (
        events.withColumn("_next", F.lead(event).over(in_day))
        .where(F.col("_kind") == "start")
        .join(next_day, ["user_id", "_day"])
        .select("action_id", "user_id", F.col("action_at").alias("started_at"),
                F.when(ended, following["_kind"]).otherwise("open").alias("outcome"),
                F.when(ended, following["action_at"]).alias("ended_at"))
    )


def user_sessions(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each app user: actions with no more than ``gap_minutes`` between one and the next.

    Each action_id counts once, and rows without a user are left out. Actions are first joined into
    pieces within an hour, so a very busy user is sorted one hour at a time, and then their few pieces
    an hour into sessions.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
        begins = F.coalesce(F.col("started_at") > F.lag("ended_at").over(order) + gap, F.lit(True))
        return rows.withColumn("_begins", begins.cast("int")).withColumn("_no", F.sum("_begins").over(order))

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        return numbered(rows, keys).groupBy(*keys, "_no").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.sum("actions").alias("actions"), F.max("purchased").alias("purchased"))

    single = actions.where(F.col("user_id").isNotNull()).dropDuplicates(["action_id"]).select(
        "user_id", F.date_trunc("hour", "action_at").alias("_hour"), F.col("action_at").alias("started_at"),
        F.col("action_at").alias("ended_at"), F.lit(1).cast("bigint").alias("actions"),
        F.coalesce(action_is("action", "P"), F.lit(False)).alias("purchased"))
    pieces = joined(single, ["user_id", "_hour"])
    return joined(pieces.drop("_no"), ["user_id"]).select("user_id", "started_at", "ended_at", "actions", "purchased")
