"""Data-quality audits of the sources: orphans, timestamps, duplicates, coverage.

They answer what the star schema silently does with dirty input: which rows
its joins drop or leave unenriched, which timestamps do not parse, which keys
repeat and with how many conflicting versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import is_timestamp_name, month_label, parse_timestamp
from orderlake.operators.dedup import keep_first
from orderlake.operators.joins import hot_keys, join_keep_order, semi_keys, split_join
from orderlake.operators.profile import union_all
from orderlake.plans.star import CATEGORY, PURCHASE_TIME, dim_customers
from orderlake.sources.catalog import FILE_ORDER, data_columns


def _count(name: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("check_name"), "n_rows")


def _unmatched(rows: DataFrame, key: str, referenced: DataFrame, split_hot: bool = False) -> DataFrame:
    """Rows whose key is null or absent from the referenced table (an anti join).

    With ``split_hot`` the frequent keys of ``rows`` (a best-selling product,
    a busy seller, null) are spread over many tasks. The rows then need an ``order_id``.
    """
    keys = semi_keys(referenced, key)
    if split_hot:
        return split_join(rows.select(key, "order_id"), keys, key, hot_keys(rows, key), "left_anti", spread_by="order_id")
    return join_keep_order(rows.select(key), keys, key, "left_anti")


def orphan_audit(
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    translation: DataFrame,
) -> DataFrame:
    """Counts of rows whose references find no match, one row per check.

    Anti joins against the distinct referenced keys; a null key never matches.
    """
    checks = [
        _count("items_without_order", _unmatched(items, "order_id", orders)),
        _count("orders_without_items", _unmatched(orders, "order_id", items)),
        _count("reviews_without_order", _unmatched(reviews, "order_id", orders)),
        _count("orders_without_customer", _unmatched(orders, "customer_id", customers, split_hot=True)),
        _count("items_without_product", _unmatched(items, "product_id", products, split_hot=True)),
        _count("items_without_seller", _unmatched(items, "seller_id", sellers, split_hot=True)),
        _count("products_without_translation", _unmatched(products, CATEGORY, translation)),
    ]
    return union_all(checks)


def timestamp_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per date or time column: null cells, unparseable text and the parsed range."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in data_columns(df) if is_timestamp_name(c)]
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            raw = F.col(f"`{c}`")
            parsed = parse_timestamp(raw.cast("string"))
            aggs += [
                F.count_if(raw.isNull()).alias(f"nn{i}"),
                F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"nu{i}"),
                F.min(parsed).alias(f"lo{i}"),
                F.max(parsed).alias(f"hi{i}"),
            ]
        per_column = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"nn{i}").alias("n_null"),
                    F.col(f"nu{i}").alias("n_unparseable"),
                    F.col(f"lo{i}").alias("min_value"),
                    F.col(f"hi{i}").alias("max_value"),
                )
                for i, c in enumerate(cols)
            ]
        )
        parts.append(
            df.agg(*aggs)
            .select(F.inline(per_column))
            .select(F.lit(name).alias("table_name"), "column_name", "n_null", "n_unparseable", "min_value", "max_value")
        )
    return union_all(parts)


def category_translation_coverage(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Per native category of the product dimension: its products and English names.

    ``n_english`` = 0 means untranslated; 2 means the lookup fans out.
    """
    firsts = keep_first(products.select("product_id", CATEGORY, FILE_ORDER), "product_id")
    per_category = (
        firsts.where(F.col(CATEGORY).isNotNull()).groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("n_products"))
    )
    names = translation.where(F.col(CATEGORY).isNotNull()).groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("n_english"))
    return (
        per_category.join(names, CATEGORY, "left")
        .select(CATEGORY, "n_products", F.coalesce("n_english", F.lit(0)).cast("bigint").alias("n_english"))
        .orderBy(CATEGORY)
    )


def orders_of_persons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows with the buying person, from the first customers row per id.

    Orders with a null or unknown ``customer_id`` are dropped (an inner join).
    """
    persons = dim_customers(customers.select("customer_id", "customer_unique_id", FILE_ORDER))
    picked = orders.select("order_id", "customer_id", PURCHASE_TIME)
    return picked.join(persons, "customer_id", "inner").withColumn("purchase_time", parse_timestamp(PURCHASE_TIME))


def first_order_per_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's first order, its purchase time, and the number of distinct orders.

    Orders without a parseable purchase time are ignored; the earliest time
    wins, ties by ``order_id``. One partial aggregate per person.
    """
    kept = orders_of_persons(orders, customers).where(F.col("purchase_time").isNotNull())
    first = F.min_by(F.struct("order_id", "purchase_time"), F.struct("purchase_time", "order_id"))
    return (
        kept.groupBy("customer_unique_id")
        .agg(first.alias("first"), F.count_distinct("order_id").alias("n_orders"))
        .select(
            "customer_unique_id",
            F.col("first.order_id").alias("first_order_id"),
            F.col("first.purchase_time").alias("first_purchase"),
            "n_orders",
        )
    )


def approx_distinct_customers_monthly(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying persons per purchase month (``NaT`` included).

    HyperLogLog++ sketches are built in every task and merged, so a busy month
    never gathers its rows in one place; ``rsd`` is the relative standard error.
    """
    placed = orders_of_persons(orders, customers).withColumn("year_month", month_label("purchase_time"))
    return (
        placed.groupBy("year_month")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("n_customers"))
        .orderBy("year_month")
    )
