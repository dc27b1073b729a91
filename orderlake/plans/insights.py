"""Analyses beyond the star schema's metrics: payments, lateness, retention, shipping.

Each takes source tables and returns one small grouped table. Rows are reduced
per order, person or zip prefix before they meet another table, so a busy month
or state ships partial sums, never its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    MISSING_MONTH,
    coerce_timestamps,
    elapsed_days,
    exact_money,
    item_total,
    mean_days,
    money_sum,
    month_label,
    nan_to_null,
    parse_timestamp,
)
from orderlake.operators.dedup import distinct_rows, of_distinct_rows
from orderlake.operators.joins import hot_keys, split_join
from orderlake.plans.audits import orders_of_persons
from orderlake.plans.metrics import MAX_DELIVERY_DAYS, reviews_with_month
from orderlake.plans.star import DELIVERED_TIME, PURCHASE_TIME, dim_customers, dim_sellers

ESTIMATED_TIME = "order_estimated_delivery_date"
EARTH_RADIUS_KM = 6371.0


def payment_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment value and number of payments per purchase month and payment type.

    Payments without an order are left out; repeated rows count each time.
    """
    months = coerce_timestamps(orders.select("order_id", PURCHASE_TIME)).select(
        "order_id", month_label(PURCHASE_TIME).alias("year_month")
    )
    return (
        payments.select("order_id", "payment_type", "payment_value")
        .join(months, "order_id")
        .groupBy("year_month", "payment_type")
        .agg(
            F.coalesce(money_sum("payment_value"), F.lit(0.0)).alias("payment_value"),
            F.count(F.lit(1)).alias("n_payments"),
        )
        .orderBy("year_month", "payment_type")
    )


def review_answer_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean days from a review's creation to its answer, per purchase month of its order.

    Reviews lacking either time are left out; one without an order falls in ``NaT``.
    """
    times = reviews.select("order_id", "review_creation_date", "review_answer_timestamp")
    days = elapsed_days("review_creation_date", "review_answer_timestamp")
    return (
        coerce_timestamps(reviews_with_month(times, orders))
        .select("year_month", days.alias("days"))
        .where(F.col("days").isNotNull())
        .groupBy("year_month")
        .agg(mean_days("days").alias("avg_answer_days"), F.count(F.lit(1)).alias("n_reviews"))
        .orderBy("year_month")
    )


def zip_places(geoloc: DataFrame) -> DataFrame:
    """Points and exact median coordinates per zip prefix; a NaN coordinate is left out of its median.

    Equal values are counted in every task before the shuffle. The middle ones
    are then found from running counts over the sorted values, which Spark
    spills to disk if need be, so no prefix must fit in a task's memory.
    """
    code = F.col("geolocation_zip_code_prefix").cast("bigint").alias("geolocation_zip_code_prefix")
    measured = [F.struct(F.lit(name).alias("of"), value.alias("value")) for name, value in (
        ("points", F.lit(0.0)), ("lat", nan_to_null("geolocation_lat")), ("lng", nan_to_null("geolocation_lng"))
    )]
    counts = geoloc.select(code, F.inline(F.array(*measured))).where("value is not null").groupBy(code, "of", "value").count()
    values = Window.partitionBy("geolocation_zip_code_prefix", "of")
    placed = counts.withColumns({"upto": F.sum("count").over(values.orderBy("value")), "n": F.sum("count").over(values)})

    def half_at(place: Column) -> Column:
        """Half of the value that stands at a place, counted from 1, of all sorted values."""
        return F.when((place > F.col("upto") - F.col("count")) & (place <= F.col("upto")), F.col("value") / 2).otherwise(0)

    middle = half_at(F.floor((F.col("n") + 1) / 2)) + half_at(F.floor((F.col("n") + 2) / 2))
    return placed.groupBy("geolocation_zip_code_prefix").agg(
        F.max(F.when(F.col("of") == "points", F.col("n"))).alias("n_points"),
        F.sum(F.when(F.col("of") == "lat", middle)).alias("median_lat"),
        F.sum(F.when(F.col("of") == "lng", middle)).alias("median_lng"),
    )


def late_delivery_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, late orders, and mean review scores of late and of punctual orders per purchase month.

    An order is late when delivered on a later calendar day than estimated.
    Orders lacking one of the three times are left out; exact repeats count once.
    """
    scores = (
        of_distinct_rows(reviews, "order_id", "review_score")
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("points"), F.count("review_score").alias("n_scores"))
    )
    times = coerce_timestamps(distinct_rows(orders)).dropna(subset=[PURCHASE_TIME, DELIVERED_TIME, ESTIMATED_TIME])
    late = F.col(DELIVERED_TIME).cast("date") > F.col(ESTIMATED_TIME).cast("date")
    judged = times.select("order_id", month_label(PURCHASE_TIME).alias("year_month"), late.alias("late"))

    def mean_score(of: Column) -> Column:
        return F.try_divide(F.sum(F.when(of, F.col("points"))), F.sum(F.when(of, F.col("n_scores")))).cast("double")

    return (
        judged.join(scores, "order_id", "left")
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if("late").alias("n_late"),
            mean_score(F.col("late")).alias("avg_score_late"),
            mean_score(~F.col("late")).alias("avg_score_punctual"),
        )
        .orderBy("year_month")
    )


def customer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the persons who first bought in a month, how many bought in each later month.

    A person is reduced to the set of months they bought in, in one shuffle.
    """
    months = F.year("purchase_time") * 12 + F.month("purchase_time")
    persons = (
        orders_of_persons(orders, customers)
        .where(F.col("purchase_time").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.min(month_label("purchase_time")).alias("cohort_month"), F.collect_set(months).alias("months"))
    )
    since = F.transform("months", lambda m: (m - F.array_min("months")).cast("bigint"))
    active = (
        persons.select("cohort_month", F.explode(since).alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )
    sizes = persons.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("size"))
    return (
        active.join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "n_persons", (F.col("n_persons") / F.col("size")).alias("retention"))
        .orderBy("cohort_month", "months_since")
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order's items cost, what was paid for it, and the difference in cents' precision.

    Exact repeated rows count once. A side without rows is null and counts as 0
    in the difference.
    """
    zero = F.lit(0).cast("decimal(24,6)")
    costs = distinct_rows(items).groupBy("order_id").agg(F.sum(exact_money(item_total())).alias("items_total"))
    paid = distinct_rows(payments).groupBy("order_id").agg(
        F.sum(F.coalesce(exact_money("payment_value"), zero)).alias("paid_total")
    )
    difference = F.round(F.coalesce("paid_total", zero) - F.coalesce("items_total", zero), 2)
    return costs.join(paid, "order_id", "full").select(
        "order_id",
        F.col("items_total").cast("double"),
        F.col("paid_total").cast("double"),
        difference.cast("double").alias("difference"),
    )


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Great-circle distance between two points given in degrees; null if a coordinate is."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng2) - F.radians(lng1)) / 2), 2)
    return F.when(h.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))


def shipping_lanes(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geoloc: DataFrame
) -> DataFrame:
    """Items, mean distance, freight and delivery days per seller state and customer state.

    Exact repeated items and orders count once; items lacking an order, a
    customer, a seller or a state are left out.
    """
    places = zip_places(geoloc)

    def located(people: DataFrame, who: str) -> DataFrame:
        points = places.select(
            F.col("geolocation_zip_code_prefix").alias("zip"),
            F.col("median_lat").alias(f"{who}_lat"),
            F.col("median_lng").alias(f"{who}_lng"),
        )
        state = F.col(f"{who}_state")
        zip_code = F.col(f"{who}_zip_code_prefix").try_cast("bigint").alias("zip")
        return people.where(state.isNotNull()).select(f"{who}_id", state, zip_code).join(points, "zip", "left").drop("zip")

    bought = coerce_timestamps(distinct_rows(orders)).select(
        "order_id", "customer_id", elapsed_days(PURCHASE_TIME, DELIVERED_TIME).alias("days")
    )
    bought = bought.join(located(dim_customers(customers), "customer"), "customer_id")
    sold = distinct_rows(items).select("order_id", "seller_id", "freight_value")
    sold = split_join(sold, located(dim_sellers(sellers), "seller"), "seller_id", hot_keys(items, "seller_id"), "inner", "order_id")
    return (
        sold.join(bought, "order_id")
        .withColumn("km", distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"))
        .withColumn("days", F.when(F.col("days").between(0, MAX_DELIVERY_DAYS), F.col("days")))
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.avg("km").alias("avg_distance_km"),
            F.avg(nan_to_null("freight_value")).alias("avg_freight"),
            mean_days("days").alias("avg_delivery_days"),
        )
        .orderBy("seller_state", "customer_state")
    )


def seller_payouts(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """What customers paid for each seller's items per purchase month, to the cent.

    An order's payments are shared over its items in proportion to price plus
    freight, or equally if all of these are 0. Shares are rounded down, and the
    cents left over go one each to the items that lost most by it, the lower item
    number first. So the sum over all sellers is what was paid for orders with
    items. Exact repeats count once; unpaid items are counted with 0.
    """
    cents = lambda money: (F.round(F.coalesce(exact_money(money), F.lit(0)), 2) * 100).cast("decimal(18,0)")
    zero = F.lit(0).cast("decimal(18,0)")
    paid = of_distinct_rows(payments, "order_id", "payment_value").groupBy("order_id").agg(F.sum(cents("payment_value")).cast("decimal(18,0)").alias("total"))
    months = orders.select("order_id", month_label(parse_timestamp(PURCHASE_TIME)).alias("year_month")).distinct()
    order = Window.partitionBy("order_id")
    shared = (
        of_distinct_rows(items, "order_id", "order_item_id", "seller_id", "price", "freight_value")
        .join(paid, "order_id", "left")
        .withColumn("weight", F.greatest(cents("price") + cents("freight_value"), zero).cast("decimal(18,0)"))
        .withColumn("weight", F.when(F.sum("weight").over(order) > 0, F.col("weight")).otherwise(1).cast("decimal(18,0)"))
        .withColumn("weights", F.sum("weight").over(order).cast("decimal(18,0)"))
        .withColumn("part", F.coalesce("total", zero) * F.col("weight"))
        .withColumn("cut", F.pmod("part", "weights"))
        .withColumn("share", ((F.col("part") - F.col("cut")) / F.col("weights")).cast("decimal(18,0)"))
        .withColumn("left", F.coalesce("total", zero) - F.sum("share").over(order))
        .withColumn("place", F.row_number().over(order.orderBy(F.desc("cut"), "order_item_id")))
    )
    share = F.col("share") + F.when(F.col("place") <= F.col("left"), 1).otherwise(0)
    return (
        shared.join(months, "order_id", "left")
        .groupBy("seller_id", F.coalesce("year_month", F.lit(MISSING_MONTH)).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("n_items"), (F.sum(share) / 100).cast("double").alias("paid"))
    )
