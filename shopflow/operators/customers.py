"""Who customers are, and whether they will come back."""

from __future__ import annotations

import datetime as _dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.sources.store import ensure_checkpoint_dir


@F.pandas_udf(T.StringType())
def _composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode (NFC), which Spark has no function for."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def _lowest_linked(members: DataFrame, key: str) -> DataFrame:
    """(customer_id, person_id): the smallest customer_id that shared keys lead to, over any number of steps.

    In each round, customers take the lowest person found under their keys, pass it on to the person
    they had, and then follow that person's own. Long chains so shrink by a factor each round.
    """
    people = members.select("customer_id", F.col("customer_id").alias("person_id")).distinct()
    while True:
        known = members.join(people, "customer_id")
        lowest = known.groupBy(key).agg(F.min("person_id").alias("_low"))
        offers = (
            known.join(lowest, key)
            .select(F.explode(F.array("customer_id", "person_id")).alias("customer_id"), "_low")
            .groupBy("customer_id").agg(F.min("_low").alias("_low"))
        )
        lowered = people.join(offers, "customer_id")
        following = lowered.select(F.col("customer_id").alias("_of"), F.col("_low").alias("_next"))
        moved = lowered.join(following, F.col("_low") == F.col("_of")).select(
            "customer_id", "person_id", "_next").checkpoint()
        people = moved.select("customer_id", F.col("_next").alias("person_id"))
        if moved.where("person_id <> _next").isEmpty():
            return people


def resolve_customers(shoppers: DataFrame) -> DataFrame:
    """(customer_id, person_id, ids): customers registered under several ids, as one person each.

    Two ids are one person if any versions of them have the same name and birth date, and so are all
    ids linked through others. Names are compared in composed Unicode, without regard to case and
    white space. Blank names and unknown names or birth dates link nothing. ``person_id`` is the
    smallest id of the person and ``ids`` the number of them.
    """
    ensure_checkpoint_dir(shoppers.sparkSession)
    name = F.trim(F.regexp_replace(F.lower(_composed("full_name")), r"\s+", " "))
    named = (
        shoppers.select("customer_id", "birth_date", "full_name").where("customer_id is not null and birth_date is not null")
        .distinct().withColumn("_name", name).where("_name <> ''")
        .select("customer_id", F.struct("_name", "birth_date").alias("_key")).distinct()
    )
    # Most customers share their name and birth date with nobody, and take no part in the search.
    shared = named.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key")
    linked = _lowest_linked(named.join(shared, "_key").checkpoint(), "_key")
    people = (
        shoppers.select("customer_id").where("customer_id is not null").distinct()
        .join(linked, "customer_id", "left")
        .select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))
    )
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "ids")


def repurchase_probability(
    invoices: DataFrame, month: _dt.date, history: int = 12, prior_weight: float = 5.0
) -> DataFrame:
    """(customer_id, probability): the chance that each earlier customer buys in the month that starts on ``month``.

    It is the share who bought among customers with equally many buying months in the year before,
    over the last ``history`` months. Small groups are drawn towards the share of all customers, as
    if that had been seen ``prior_weight`` times more. Later invoices are not read.
    """
    target = month.year * 12 + month.month
    number = (F.year("invoice_date") * 12 + F.month("invoice_date")).cast("int")
    # A customer's months are bounded by the calendar, however many invoices they have.
    customers = (
        invoices.where(F.col("customer_id").isNotNull() & (F.col("invoice_date") < F.lit(month)))
        .groupBy("customer_id").agg(F.collect_set(number).alias("_months"))
    )

    def active(at: Column) -> Column:
        return F.size(F.filter("_months", lambda m: (m >= at - 12) & (m < at)))

    past = (
        customers.select("_months", F.explode(F.sequence(F.lit(target - history), F.lit(target - 1))).alias("_at"))
        .where(F.array_min("_months") < F.col("_at"))
        .select(active(F.col("_at")).alias("_active"), F.array_contains("_months", F.col("_at")).alias("_bought"))
        .groupBy("_active").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_bought").alias("_buyers"))
    )
    # One more buyer and one more other customer, so that a first month without a past has a chance too.
    overall = past.agg(((F.coalesce(F.sum("_buyers"), F.lit(0)) + 1) / (F.coalesce(F.sum("_n"), F.lit(0)) + 2))
                       .alias("p")).scalar()
    n, buyers = (F.coalesce(c, F.lit(0)) for c in ("_n", "_buyers"))
    return (
        customers.select("customer_id", active(F.lit(target)).alias("_active")).join(past, "_active", "left")
        .select("customer_id", ((buyers + prior_weight * overall) / (n + prior_weight)).alias("probability"))
    )
