"""Ready-to-run streaming jobs: stream a source root until drained, return the result table.

Each call runs in a fresh folder below the session's work folder (checkpoint
and sink), processes every file present, and returns the sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import fresh_folder
from orderlake.plans import star
from orderlake.sources.catalog import load_catalog, read_source
from orderlake.streaming import pipelines as p
from orderlake.streaming import sessions
from orderlake.streaming.feeds import source_stream

LOOKUPS = ("purchase_orders", "customers", "products", "category_translation")


def _fact(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The fact stream, joined to dimensions built once and stored in the job folder."""
    ref = load_catalog(spark, root, LOOKUPS)
    customers, products = p.store_dimensions(
        ref["customers"], ref["products"], ref["category_translation"], f"{folder}/dimensions"
    )
    items = source_stream(spark, root, "order_items")
    stored = read_source(spark, root, "order_items", with_order=False)
    return star.fact_order_items(items, ref["purchase_orders"], customers, products, stored)


def stream_fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Append the enriched item fact as item files arrive."""
    folder = fresh_folder(spark, "stream_fact_order_items")
    p.append_fact(_fact(spark, root, folder), f"{folder}/table", f"{folder}/checkpoint")
    return p.read_table(spark, f"{folder}/table")


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Keep monthly revenue up to date as items arrive."""
    folder = fresh_folder(spark, "stream_monthly_revenue")
    p.keep_monthly_revenue(_fact(spark, root, folder), f"{folder}/table", f"{folder}/checkpoint")
    return p.read_table(spark, f"{folder}/table").orderBy("year_month")


def stream_delivery_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Keep the monthly mean delivery days up to date as items arrive."""
    folder = fresh_folder(spark, "stream_delivery_metrics")
    p.keep_delivery_metrics(_fact(spark, root, folder), f"{folder}/table", f"{folder}/checkpoint")
    return p.read_table(spark, f"{folder}/table").orderBy("year_month")


def stream_top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Keep the ten best English categories up to date as items arrive."""
    folder = fresh_folder(spark, "stream_top_categories")
    p.keep_top_categories(_fact(spark, root, folder), f"{folder}/table", f"{folder}/checkpoint")
    return p.read_table(spark, f"{folder}/table").orderBy(F.desc("revenue"), "product_category")


def stream_reviews_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Keep the monthly mean review score up to date as reviews arrive."""
    folder = fresh_folder(spark, "stream_reviews_monthly")
    orders = load_catalog(spark, root, ("purchase_orders",))["purchase_orders"]
    reviews = source_stream(spark, root, "order_reviews")
    p.keep_reviews_monthly(reviews, orders, f"{folder}/table", f"{folder}/checkpoint")
    return p.read_table(spark, f"{folder}/table").orderBy("year_month")


def stream_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the customer dimension from the customer feed, inserting new keys only."""
    folder = fresh_folder(spark, "stream_dim_customers")
    p.merge_dimension(source_stream(spark, root, "customers"), "customer_id", f"{folder}/table", f"{folder}/checkpoint")
    return p.read_table(spark, f"{folder}/table")


def stream_dedup_orders(spark: SparkSession, root: str) -> DataFrame:
    """Pass each order once from the order feed."""
    folder = fresh_folder(spark, "stream_dedup_orders")
    orders = source_stream(spark, root, "purchase_orders", with_order=False)
    p.first_orders(orders, f"{folder}/table", f"{folder}/checkpoint")
    return p.read_table(spark, f"{folder}/table")


def stream_join_items_orders(spark: SparkSession, root: str) -> DataFrame:
    """Join the item and order feeds on order id as either side arrives."""
    folder = fresh_folder(spark, "stream_join_items_orders")
    items = source_stream(spark, root, "order_items", with_order=False)
    orders = source_stream(spark, root, "purchase_orders", with_order=False)
    p.pair_items_orders(items, orders, f"{folder}/table", f"{folder}/checkpoint")
    return p.read_table(spark, f"{folder}/table")


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Group the event feed into user sessions; the delay allowed covers all events present."""
    folder = fresh_folder(spark, "stream_sessions")
    delay = sessions.longest_delay(read_source(spark, root, "events", with_order=False))
    sessions.keep_sessions(source_stream(spark, root, "events", with_order=False), delay, folder, ended=True)
    return sessions.read_sessions(spark, folder)
