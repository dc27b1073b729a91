"""Metrics over the item fact and the reviews.

Every metric is a grouped aggregate, which Spark computes in two phases: a
partial aggregate inside each map task, then a final one after shuffling the
partial rows by the group key. A month or a seller that holds a third of all
rows therefore ships one partial row per task, not its rows. Sorting happens
on the small aggregated result only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    MICROS_PER_DAY,
    coerce_timestamps,
    elapsed_days,
    exact_money,
    mean_days,
    money_sum,
    month_label,
)
from orderlake.operators.joins import join_keep_order
from orderlake.plans.star import CATEGORY, DELIVERED_TIME, ENGLISH, PURCHASE_TIME
from orderlake.sources.catalog import data_columns

TOP_K = 10
MAX_DELIVERY_DAYS = 365


def category_column(fact: DataFrame) -> str:
    """The English category when the fact has it, else the native name.

    The choice is made once per table, from its columns, never row by row.
    """
    return ENGLISH if ENGLISH in fact.columns else CATEGORY


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue (item totals, freight included) per purchase month, months ascending.

    The missing-time group ``NaT`` sorts after every month.
    """
    return (
        fact.groupBy("year_month")
        .agg(money_sum("item_total").alias("revenue"))
        .orderBy("year_month")
    )


def category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and item count per category (English when available), all categories.

    Rows without a category are left out; sorted by revenue descending, then name.
    """
    cat = category_column(fact)
    return (
        fact.where(F.col(cat).isNotNull())
        .groupBy(F.col(cat).alias("product_category"))
        .agg(money_sum("item_total").alias("revenue"), F.count(F.lit(1)).alias("n_items"))
        .orderBy(F.desc("revenue"), F.asc("product_category"))
    )


def top_categories(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` categories of highest revenue; ties by name ascending.

    Spark plans the ordered limit as a per-task top-k followed by a merge of
    those candidates, never a full sort.
    """
    return category_revenue(fact).select("product_category", "revenue").limit(k)


def delivery_days_items(fact: DataFrame, max_days: int = MAX_DELIVERY_DAYS) -> DataFrame:
    """Delivered fact rows with 0 <= delivery days <= ``max_days``, one per fact row.

    Delivery days are fractional and signed; a null purchase time fails the
    range test. Columns: ``order_id``, ``order_item_id``, ``year_month``,
    ``delivery_days`` and the other fact columns after them.
    """
    days = elapsed_days(PURCHASE_TIME, DELIVERED_TIME)
    kept = fact.where(F.col(DELIVERED_TIME).isNotNull()).withColumn("delivery_days", days)
    kept = kept.where(F.col("delivery_days").between(0, max_days))
    front = [c for c in ("order_id", "order_item_id", "year_month", "delivery_days") if c in kept.columns]
    return kept.select(*front, *[c for c in kept.columns if c not in front])


def delivery_metrics(fact: DataFrame, max_days: int = MAX_DELIVERY_DAYS) -> DataFrame:
    """Mean delivery days per purchase month, item-weighted, outliers removed."""
    return (
        delivery_days_items(fact, max_days)
        .groupBy("year_month")
        .agg(mean_days("delivery_days").alias("avg_delivery_days"))
        .orderBy("year_month")
    )


def month_category_totals(fact: DataFrame) -> DataFrame:
    """Items, revenue and delivery sums per purchase month and category, for a fact with both times.

    At most one row per month and category, from which the row count of the
    fact, its monthly revenue, category ranking and delivery metric all follow.
    """
    days = elapsed_days(PURCHASE_TIME, DELIVERED_TIME)
    counted = F.when(days.between(0, MAX_DELIVERY_DAYS), F.round(days * MICROS_PER_DAY).cast("decimal(20,0)"))
    return (
        fact.select("year_month", F.col(category_column(fact)).alias("product_category"), "item_total", counted.alias("micros"))
        .groupBy("year_month", "product_category")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum(exact_money("item_total")).alias("revenue"),
            F.count("micros").alias("n_delivered"),
            F.sum("micros").alias("micros"),
        )
    )


def metrics_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """Monthly revenue, top categories and delivery metric from :func:`month_category_totals`."""
    revenue = F.sum("revenue").cast("double").alias("revenue")
    days = F.sum("micros").cast("double") / F.sum("n_delivered") / MICROS_PER_DAY
    return {
        "monthly_revenue": totals.groupBy("year_month").agg(revenue),
        "top_categories": totals.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(revenue)
        .orderBy(F.desc("revenue"), "product_category")
        .limit(TOP_K),
        "delivery_metrics": totals.where("n_delivered > 0").groupBy("year_month").agg(days.alias("avg_delivery_days")),
    }


def reviews_with_month(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Every review row with the purchase month of its order.

    A left join on ``order_id``: a review whose order appears twice counts
    twice, and a review without an order, or whose order has no parseable
    purchase time, falls in ``NaT``.
    """
    times = coerce_timestamps(orders.select("order_id", PURCHASE_TIME))
    r = reviews.select(*[F.col(f"`{c}`") for c in data_columns(reviews)])
    joined = join_keep_order(r, times, "order_id", "left")
    return joined.withColumn("year_month", month_label(PURCHASE_TIME))


def reviews_monthly(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean review score per purchase month; null scores skipped, all-null months kept."""
    return (
        reviews_with_month(reviews, orders)
        .groupBy("year_month")
        .agg(F.avg("review_score").alias("avg_review_score"))
        .orderBy("year_month")
    )


def total_revenue(monthly: DataFrame) -> DataFrame:
    """One row: the sum of the monthly revenue, 0 without months."""
    return monthly.agg(F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("total_revenue"))


def mean_delivery(delivery: DataFrame) -> DataFrame:
    """One row: the unweighted mean of the monthly means, null without months."""
    return delivery.agg(F.avg("avg_delivery_days").alias("mean_delivery_days"))


def top_category(top: DataFrame) -> DataFrame:
    """One row: the first of the top categories, or nulls when there is none.

    An aggregate, so the row exists even for an empty table.
    """
    best = F.min_by(F.struct("product_category", "revenue"), F.struct(F.negative("revenue"), "product_category"))
    return top.agg(best.alias("best")).select(
        F.col("best.product_category").alias("product_category"),
        F.col("best.revenue").alias("revenue"),
    )


def monthly_revenue_by_state(fact: DataFrame) -> DataFrame:
    """Revenue per purchase month and customer state; rows without a state left out."""
    return (
        fact.where(F.col("customer_state").isNotNull())
        .groupBy("year_month", "customer_state")
        .agg(money_sum("item_total").alias("revenue"))
        .orderBy("year_month", "customer_state")
    )


def monthly_revenue_by_category(fact: DataFrame) -> DataFrame:
    """Revenue and items per purchase month and English category."""
    cat = category_column(fact)
    return (
        fact.where(F.col(cat).isNotNull())
        .groupBy("year_month", F.col(cat).alias("product_category"))
        .agg(money_sum("item_total").alias("revenue"), F.count(F.lit(1)).alias("n_items"))
        .orderBy("year_month", F.desc("revenue"), "product_category")
    )


def monthly_top_categories(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories of highest revenue in each purchase month.

    The window ranks the aggregated (month, category) rows, partitioned by
    month, so it sorts at most one row per category within a month.
    """
    per_month = monthly_revenue_by_category(fact).select("year_month", "product_category", "revenue")
    rank = F.row_number().over(
        Window.partitionBy("year_month").orderBy(F.desc("revenue"), F.asc("product_category"))
    )
    return (
        per_month.withColumn("category_rank", rank)
        .where(F.col("category_rank") <= k)
        .select("year_month", "category_rank", "product_category", "revenue")
        .orderBy("year_month", "category_rank")
    )


def seller_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, items, distinct orders and revenue share per seller.

    The share divides by the total revenue, a scalar subquery summing the
    per-seller revenues (exact cents), so the fact is aggregated once; it is
    null when that total is 0.
    """
    per_seller = fact.groupBy("seller_id").agg(
        money_sum("item_total").alias("revenue"),
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"),
    )
    total = per_seller.agg(money_sum("revenue")).scalar()
    share = F.when(total != 0, F.col("revenue") / total)
    return per_seller.withColumn("share", share).orderBy(F.desc("revenue"), F.asc("seller_id"))


def seller_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and items per seller and purchase month, for seller statements."""
    return (
        fact.groupBy("seller_id", "year_month")
        .agg(money_sum("item_total").alias("revenue"), F.count(F.lit(1)).alias("n_items"))
        .orderBy("seller_id", "year_month")
    )


def delivery_metrics_by_state(fact: DataFrame, max_days: int = MAX_DELIVERY_DAYS) -> DataFrame:
    """Mean delivery days and item count per purchase month and customer state."""
    return (
        delivery_days_items(fact, max_days)
        .where(F.col("customer_state").isNotNull())
        .groupBy("year_month", "customer_state")
        .agg(mean_days("delivery_days").alias("avg_delivery_days"), F.count(F.lit(1)).alias("n_items"))
        .orderBy("year_month", "customer_state")
    )


def delivery_metrics_by_seller(fact: DataFrame, max_days: int = MAX_DELIVERY_DAYS) -> DataFrame:
    """Mean delivery days and delivered item count per seller."""
    return (
        delivery_days_items(fact, max_days)
        .groupBy("seller_id")
        .agg(mean_days("delivery_days").alias("avg_delivery_days"), F.count(F.lit(1)).alias("n_items"))
        .orderBy("seller_id")
    )


def approx_delivery_quantiles(fact: DataFrame, accuracy: int = 10_000, max_days: int = MAX_DELIVERY_DAYS) -> DataFrame:
    """Exact item count and approximate median and 90th percentile of delivery days per month.

    ``percentile_approx`` keeps a mergeable sketch per group, so a month is
    summarised in every task and only sketches are shuffled; its rank error
    is at most 1/``accuracy`` of the month's items.
    """
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (
        delivery_days_items(fact, max_days)
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("n_items"), q.alias("q"))
        .select("year_month", "n_items", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
        .orderBy("year_month")
    )


def reviews_by_state(reviews: DataFrame, orders: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Mean review score and review count per customer state of the reviewed order."""
    r = reviews.select(*[F.col(f"`{c}`") for c in data_columns(reviews)])
    placed = orders.select("order_id", "customer_id").join(
        customers_dim.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    return (
        r.join(placed, "order_id", "inner")
        .where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.avg("review_score").alias("avg_review_score"), F.count(F.lit(1)).alias("n_reviews"))
        .orderBy("customer_state")
    )
