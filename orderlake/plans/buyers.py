"""Distinct buyers: exact, with every subtotal, and estimated for any period from stored summaries.

Distinct counts can't be added up: a person who buys in two months is one buyer
of the year.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import month_label, parse_timestamp
from orderlake.operators.dedup import keep_first
from orderlake.operators.joins import hot_keys, split_join
from orderlake.plans.audits import orders_of_persons
from orderlake.plans.star import CATEGORY, ENGLISH, PURCHASE_TIME, with_english
from orderlake.sources.catalog import FILE_ORDER

GROUPINGS = ("year_month", "customer_state", "product_category")
# Registers of a daily summary, as a power of two: estimates then have a standard error of 0.8 %.
SKETCH_SIZE = 14


def bought_categories(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """``person``, ``order_id`` and the month, state and English category of everything bought.

    As in the item fact, but without repeats, and without orders of unknown customers.
    """
    persons = keep_first(customers.select("customer_id", "customer_unique_id", "customer_state", FILE_ORDER), "customer_id").drop(FILE_ORDER)
    placed = orders.select("order_id", "customer_id", month_label(parse_timestamp(PURCHASE_TIME)).alias("year_month")).distinct()
    placed = split_join(placed, persons, "customer_id", hot_keys(orders, "customer_id"), "inner", "order_id")
    names = with_english(keep_first(products.select("product_id", CATEGORY, FILE_ORDER), "product_id").drop(FILE_ORDER), translation)
    held = items.select("order_id", "product_id").distinct()
    held = split_join(held, names.select("product_id", F.col(ENGLISH).alias("product_category")), "product_id", hot_keys(items, "product_id"), spread_by="order_id")
    return held.join(placed, "order_id").select(F.col("customer_unique_id").alias("person"), "order_id", *GROUPINGS).where("person is not null")


def subtotals_of(bought: Column) -> Column:
    """Every subtotal that a set of (month, state, category) belongs to, each once."""
    kept_columns = [kept for n in range(len(GROUPINGS) + 1) for kept in combinations(GROUPINGS, n)]

    def reduced(kept: tuple[str, ...]) -> Column:
        one = lambda row: F.struct(F.lit(",".join(kept)).alias("grouped_by"), *[(row[g] if g in kept else F.lit(None).cast("string")).alias(g) for g in GROUPINGS])
        return F.transform(bought, one)

    return F.array_distinct(F.flatten(F.array(*map(reduced, kept_columns))))


def buyer_subtotals(bought: DataFrame) -> DataFrame:
    """Distinct buyers and orders for every combination of month, state and category, and all subtotals.

    ``bought`` is the table of :func:`bought_categories`. ``grouped_by`` names
    the columns that a row is grouped by, so a missing value is told from a
    column left out.

    Each person is reduced to the set of what they bought, a set no larger than
    the number of combinations, and then counts once for each subtotal that it
    touches; orders likewise. So each row moves once for persons and once for
    orders, not once for each of the eight groupings.
    """
    def touched(who: str) -> DataFrame:
        sets = bought.groupBy(who).agg(F.collect_set(F.struct(*GROUPINGS)).alias("bought"))
        return sets.select(F.lit(who).alias("who"), F.inline(subtotals_of(F.col("bought"))))

    return (
        touched("person")
        .unionByName(touched("order_id"))
        .groupBy("grouped_by", *GROUPINGS)
        .agg(F.count_if(F.col("who") == "person").alias("n_buyers"), F.count_if(F.col("who") == "order_id").alias("n_orders"))
    )


def daily_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One summary of the buying persons for every purchase day: ``day`` and ``buyers``, a mergeable sketch.

    The table is meant to be stored; :func:`buyers_between` and
    :func:`rolling_buyers` answer from it without reading orders again.
    """
    placed = orders_of_persons(orders, customers).where("purchase_time is not null")
    return placed.groupBy(F.col("purchase_time").cast("date").alias("day")).agg(
        F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers")
    )


def buyers_between(daily: DataFrame, first: date, last: date) -> DataFrame:
    """Estimated distinct buyers from the day ``first`` to the day ``last``, both included; 0 without any."""
    merged = daily.where(F.col("day").between(F.lit(first), F.lit(last))).agg(F.hll_union_agg("buyers").alias("buyers"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).cast("double").alias("n_buyers"))


def rolling_buyers(daily: DataFrame, days: int = 28) -> DataFrame:
    """For every day with a buyer, the estimated distinct buyers of that day and the ``days - 1`` before it."""
    reached = daily.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "buyers", F.col("day").alias("bought_on"))
    return (
        reached.groupBy("day")
        .agg(F.hll_union_agg("buyers").alias("buyers"), F.max("bought_on").alias("latest"))
        .where("latest = day")
        .select("day", F.hll_sketch_estimate("buyers").cast("double").alias("n_buyers"))
        .orderBy("day")
    )
