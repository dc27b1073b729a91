"""Questions about what came before or after: earlier prices, addresses, orders under way, purchase funnels.

Each follows one order of time over tables of any size, see
:mod:`orderlake.operators.slices`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import nan_to_null, parse_timestamp
from orderlake.operators.dedup import keep_first
from orderlake.operators.joins import hot_keys, split_join
from orderlake.operators.slices import epoch_micros, with_latest_before, with_running_total
from orderlake.plans.star import DELIVERED_TIME, PURCHASE_TIME
from orderlake.sources.catalog import FILE_ORDER

CARRIER_TIME = "order_delivered_carrier_date"
FUNNEL_HOURS = 24


def previous_prices(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each sold item with the price and time of its product's last earlier sale.

    Exact repeats count once. Items lacking a product, an order or a purchase
    time are left out; those without a price are listed but serve no other. Of
    several sales at the same moment the greatest order id, then item id, counts.
    """
    times = orders.select("order_id", parse_timestamp(PURCHASE_TIME).alias("sold_at")).where("sold_at is not null").distinct()
    listed = items.where("product_id is not null").select("order_id", "order_item_id", "product_id", nan_to_null("price").alias("price"))
    sold = listed.distinct().join(times, "order_id").withColumn("at", epoch_micros("sold_at"))
    sale = F.when(F.col("price").isNotNull(), F.struct("order_id", "order_item_id", "price", "sold_at"))
    return with_latest_before(sold, "product_id", "at", sale, "previous").select(
        "order_id",
        "order_item_id",
        "product_id",
        "sold_at",
        "price",
        F.col("previous.sold_at").alias("previous_sold_at"),
        F.col("previous.price").alias("previous_price"),
    )


def orders_in_transit(orders: DataFrame) -> DataFrame:
    """Orders handed to the carrier and not yet delivered, at every moment at which that changes.

    An order without a delivery time stays in transit. Orders without a carrier
    time, or delivered no later than that, are left out; exact repeats count once.
    """
    times = orders.select("order_id", parse_timestamp(CARRIER_TIME).alias("start"), parse_timestamp(DELIVERED_TIME).alias("end"))
    carried = times.distinct().where("start is not null and (end is null or end > start)")
    moved = F.array(F.struct(F.col("start").alias("moment"), F.lit(1).alias("started")), F.struct(F.col("end").alias("moment"), F.lit(0).alias("started")))
    moments = (
        carried.select(F.inline(moved))
        .where("moment is not null")
        .groupBy("moment")
        .agg(F.sum("started").alias("n_started"), F.sum(1 - F.col("started")).alias("n_ended"))
        .withColumn("change", F.col("n_started") - F.col("n_ended"))
    )
    return with_running_total(moments, "moment", "change", "n_in_transit").drop("change")


def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The periods in which each person ordered from one address, without gaps or overlaps.

    An address is a zip prefix and a state; the city is that of the period's
    first order. A period ends when the next one starts; the last one is open.
    Orders without a known customer or a purchase time are left out, and of a
    person's orders at the same time the one with the greatest id counts.
    """
    address = ("customer_zip_code_prefix", "customer_city", "customer_state")
    persons = keep_first(customers.select("customer_id", "customer_unique_id", *address, FILE_ORDER), "customer_id").drop(FILE_ORDER)
    bought = orders.select("order_id", "customer_id", parse_timestamp(PURCHASE_TIME).alias("time")).where("time is not null").distinct()
    placed = split_join(bought, persons, "customer_id", hot_keys(orders, "customer_id"), "inner", "order_id")
    stays = placed.groupBy("customer_unique_id", "time").agg(F.max(F.struct("order_id", *address)).alias("order"))
    stays = stays.select("customer_unique_id", "time", epoch_micros("time").alias("at"), *[F.col(f"order.{c}") for c in address])

    here = F.struct("customer_zip_code_prefix", "customer_state")
    moved = with_latest_before(stays, "customer_unique_id", "at", here, "before").withColumn("moved", ~F.col("before").eqNullSafe(here))
    period = F.when(F.col("moved"), F.col("at"))
    periods = (
        with_latest_before(moved.drop("before"), "customer_unique_id", "at", period, "since")
        .groupBy("customer_unique_id", (-F.coalesce(period, "since")).alias("ahead"))
        .agg(F.max(F.when(F.col("moved"), F.struct("time", *address))).alias("first"), F.count(F.lit(1)).alias("n_orders"))
    )
    return with_latest_before(periods, "customer_unique_id", "ahead", F.col("first.time"), "valid_to").select(
        "customer_unique_id", F.col("first.time").alias("valid_from"), "valid_to", *[F.col(f"first.{c}") for c in address], "n_orders"
    )


def purchase_funnel(events: DataFrame, hours: int = FUNNEL_HOURS) -> DataFrame:
    """Views per day, and those followed by a click and then a purchase of the same user within ``hours``.

    Every view is an attempt; one click or purchase may serve several. Equal
    times do not follow each other. Repeated rows count once; events lacking a
    time, user or type are ignored.
    """
    steps = events.distinct().where("ts is not null and user_id is not null and event_type in ('view', 'click', 'purchase')")
    steps = steps.select("user_id", "event_type", F.col("ts").cast("timestamp_ntz").alias("ts")).withColumn("ahead", -epoch_micros("ts"))
    # The first purchase after a click is the best that the click can offer a view, and the first click the best click.
    bought = F.when(F.col("event_type") == "purchase", -F.col("ahead"))
    clicks = with_latest_before(steps.where("event_type <> 'view'"), "user_id", "ahead", bought, "purchased_at").where("event_type = 'click'")
    reached = steps.where("event_type = 'view'").withColumn("purchased_at", F.lit(None).cast("long")).unionByName(clicks)
    clicked = F.when(F.col("event_type") == "click", F.struct((-F.col("ahead")).alias("clicked_at"), "purchased_at"))
    views = with_latest_before(reached, "user_id", "ahead", clicked, "next").where("event_type = 'view'")
    limit = F.lit(hours * 3_600_000_000) - F.col("ahead")
    return (
        views.groupBy(F.col("ts").cast("date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_views"),
            F.count_if(F.col("next.clicked_at") <= limit).alias("n_clicked"),
            F.count_if(F.col("next.purchased_at") <= limit).alias("n_purchased"),
        )
        .orderBy("day")
    )
