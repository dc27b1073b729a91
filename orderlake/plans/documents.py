"""One record per order with everything that belongs to it, stored by order.

Orders and items are written as tables arranged in buckets of ``order_id``. A
join of such tables on that column reads each bucket where it lies and moves no
rows, now and in later jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import parse_timestamp
from orderlake.plans.star import PURCHASE_TIME
from orderlake.sinks.files import replace_table
from orderlake.sources.catalog import data_columns

KEY = "order_id"
ITEM_FIELDS = ("order_item_id", "product_id", "seller_id", "price", "freight_value")
PAYMENT_FIELDS = ("payment_sequential", "payment_type", "payment_installments", "payment_value")
REVIEW_FIELDS = ("review_id", "review_score", "review_comment_title", "review_comment_message")


def distinct_by_order(source: DataFrame, buckets: int) -> DataFrame:
    """The distinct rows of a source, dealt by order into so many parts.

    Dealt first, the rows are compared where they lie and need not move again.
    """
    return source.select(*[F.col(f"`{c}`") for c in data_columns(source)]).repartition(buckets, KEY).dropDuplicates()


def store_by_order(df: DataFrame, name: str, buckets: int) -> DataFrame:
    """Replace the catalog table ``name`` by the rows of ``df``, arranged in buckets of ``order_id``."""
    return replace_table(df.repartition(buckets, KEY), name, buckets=(buckets, KEY))


def listed(rows: DataFrame, fields: tuple[str, ...], name: str) -> DataFrame:
    """The rows of each order as one list, ascending by the fields."""
    return rows.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def order_documents(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with its ``items``, ``payments`` and ``reviews`` as lists, empty if it has none.

    The tables hold distinct rows. Rows of orders that are absent from
    ``orders`` are left out. Should an order come in several versions, the
    smallest row counts.
    """
    rest = [c for c in orders.columns if c != KEY]
    one = orders.groupBy(KEY).agg(F.min(F.struct(*rest)).alias("row")).select(KEY, "row.*")
    documents = one.select(KEY, "customer_id", "order_status", parse_timestamp(PURCHASE_TIME).alias("purchased_at"))
    for rows, fields, name in (items, ITEM_FIELDS, "items"), (payments, PAYMENT_FIELDS, "payments"), (reviews, REVIEW_FIELDS, "reviews"):
        documents = documents.join(listed(rows, fields, name), KEY, "left").withColumn(name, F.coalesce(name, F.array()))
    return documents


def publish_order_documents(spark: SparkSession, sources: dict[str, DataFrame], buckets: int | None = None) -> DataFrame:
    """Store ``orders_by_order``, ``items_by_order`` and ``order_documents`` in buckets of ``order_id``; returns the last.

    ``buckets`` is the number of parts of each table, by default that of a
    shuffle. Tables to be joined without moving rows need the same number.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = store_by_order(distinct_by_order(sources["purchase_orders"], buckets), "orders_by_order", buckets)
    items = store_by_order(distinct_by_order(sources["order_items"], buckets), "items_by_order", buckets)
    payments, reviews = (distinct_by_order(sources[name], buckets) for name in ("order_pymts", "order_reviews"))
    return store_by_order(order_documents(orders, items, payments, reviews), "order_documents", buckets)
