"""Distinct app users of any range of days, from one small summary per day.

A summary holds three HyperLogLog sketches of the day's users: all of them, those on mobile and those
on the web. Sketches of several days merge into that of their union, and repeated users or rows do not
change them, so a range of days is answered without the event log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import utc_date
from shopflow.sources.store import TableStore

#: 2**15 registers: a standard error of about 0.6%, in at most 16 KB a sketch.
LOG_REGISTERS = 15
SKETCHES = ("users", "mobile", "web")


def daily_users(actions: DataFrame) -> DataFrame:
    """(day, users, mobile, web): sketches of the users of each UTC date of `action_at`.

    A null channel counts for `users` only, and a null user_id for none.
    """
    user = F.col("user_id")
    on = {"users": user, "mobile": F.when(F.col("channel") == "mobile", user),
          "web": F.when(F.col("channel") == "web", user)}
    return actions.groupBy(utc_date("action_at").alias("day")).agg(
        *(F.hll_sketch_agg(who, LOG_REGISTERS).alias(name) for name, who in on.items()))


def _merged(days: DataFrame, *keys: str) -> DataFrame:
    return days.groupBy(*keys).agg(*(F.hll_union_agg(s).alias(s) for s in SKETCHES))


def add_days(store: TableStore, name: str, actions: DataFrame) -> DataFrame:
    """Add actions to the summaries stored in table ``name``; returns the summaries.

    Neither older actions nor the summaries of months without new ones are read. Late actions join the
    day they were made on, and actions that are added again change nothing.
    """
    month = F.date_format("day", "yyyy-MM")
    added = daily_users(actions).where("day is not null").withColumn("month", month)
    if not store.exists(name):
        return store.write(added.repartition("month"), name, partition_by=["month"])
    # Fewer rows than there are months.
    months = {r.month for r in added.select("month").distinct().collect()}
    stored = {r.month for r in store.table(name).select("month").distinct().collect()}
    if months & stored:
        store.change_where(name, F.col("month").isin(months & stored), lambda days: _merged(
            days.unionByName(added.where(F.col("month").isin(months & stored))), "day", "month"))
    if months - stored:
        store.add_partitions(name, added.where(~F.col("month").isin(stored)))
    return store.table(name)


def _counts() -> dict[str, Column]:
    users, mobile, web = (F.hll_sketch_estimate(s) for s in SKETCHES)
    either = F.hll_sketch_estimate(F.hll_union("mobile", "web"))
    return {"users": users, "mobile_users": mobile, "web_users": web,
            "both_users": F.greatest(mobile + web - either, F.lit(0)).cast("bigint")}


def users_between(days: DataFrame, first: str, last: str) -> DataFrame:
    """(users, mobile_users, web_users, both_users) from date ``first`` to ``last``, both included."""
    merged = _merged(days.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    return merged.select(*(F.coalesce(c, F.lit(0).cast("bigint")).alias(name) for name, c in _counts().items()))


def active_users_by_range(days: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """(last_day, days, users, mobile_users, web_users, both_users) for ranges that end on a stored day.

    A range of ``days`` days covers ``last_day`` and the dates before it.
    """
    ends = days.select(F.col("day").alias("last_day")).distinct()

    def covering(n: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                           lambda back: F.struct(F.date_add("day", back).alias("last_day"), F.lit(n).alias("days")))

    # Each summary goes to the ranges that cover it. They are merged before they are sent on.
    ranges = F.explode(F.flatten(F.array(*map(covering, lengths)))).alias("range")
    merged = _merged(days.select(ranges, *SKETCHES).select("range.*", *SKETCHES), "last_day", "days")
    return merged.join(ends, "last_day", "left_semi").select(
        "last_day", "days", *(c.alias(name) for name, c in _counts().items()))
