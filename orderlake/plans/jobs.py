"""Ready-to-run jobs: each takes a session and the root folder of the sources.

These are the functions a scheduler calls. Each reads only the sources it
needs, builds its plan from the library's transformations and returns the
result as a lazy DataFrame; nothing runs until the caller acts on it, except
where a job's purpose is to write (exports, catalog tables, streams, runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import functions as columns
from orderlake import sinks
from orderlake.config import fresh_folder, work_root
from orderlake.operators import dedup, profile
from orderlake.plans import audits, buyers, documents, insights, metrics, nearby, pipeline, report, star, timelines
from orderlake.operators.joins import hot_keys, join_keep_order, split_join
from orderlake.operators.slices import stored
from orderlake.sources import catalog, schema
from orderlake.sources import typing as source_types
from orderlake.sources import csv as csv_sources
from orderlake.sources.catalog import SOURCES, data_columns, load_catalog, read_source

FACT_SOURCES = ("order_items", "purchase_orders", "customers", "products", "category_translation")


def _fact(spark: SparkSession, root: str, with_places: bool) -> DataFrame:
    names = FACT_SOURCES if with_places else tuple(n for n in FACT_SOURCES if n != "customers")
    return star.star_from_catalog(load_catalog(spark, root, names), with_places=with_places)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: first row per customer id."""
    return star.dim_customers(read_source(spark, root, "customers"))


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension: first row per seller id."""
    return star.dim_sellers(read_source(spark, root, "sellers"))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with the English category name."""
    return star.dim_products(read_source(spark, root, "products"), read_source(spark, root, "category_translation"))


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Item-grain sales fact, fully enriched."""
    return _fact(spark, root, with_places=True)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per purchase month."""
    return metrics.monthly_revenue(_fact(spark, root, with_places=False))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten English categories of highest revenue."""
    return metrics.top_categories(_fact(spark, root, with_places=False))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and items of every English category."""
    return metrics.category_revenue(_fact(spark, root, with_places=False))


def delivery_days_items(spark: SparkSession, root: str) -> DataFrame:
    """Item-level delivery days kept for the delivery metric."""
    kept = metrics.delivery_days_items(_fact(spark, root, with_places=False))
    return kept.select("order_id", "order_item_id", "year_month", "delivery_days")


def delivery_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery days per purchase month."""
    return metrics.delivery_metrics(_fact(spark, root, with_places=False))


def reviews_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per purchase month."""
    cat = load_catalog(spark, root, ("order_reviews", "purchase_orders"))
    return metrics.reviews_monthly(cat["order_reviews"], cat["purchase_orders"])


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Headline total revenue."""
    return metrics.total_revenue(monthly_revenue(spark, root))


def mean_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Headline mean of the monthly mean delivery days."""
    return metrics.mean_delivery(delivery_metrics(spark, root))


def top_category(spark: SparkSession, root: str) -> DataFrame:
    """Headline best category."""
    fact = _fact(spark, root, with_places=False)
    return metrics.top_category(metrics.category_revenue(fact))


def monthly_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per purchase month and customer state."""
    return metrics.monthly_revenue_by_state(_fact(spark, root, with_places=True))


def monthly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per purchase month and English category."""
    return metrics.monthly_revenue_by_category(_fact(spark, root, with_places=False))


def monthly_top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The three best English categories of each month."""
    return metrics.monthly_top_categories(_fact(spark, root, with_places=False))


def seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, items, orders and share per seller."""
    return metrics.seller_revenue(_fact(spark, root, with_places=False))


def seller_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and items per seller and month."""
    return metrics.seller_monthly_revenue(_fact(spark, root, with_places=False))


def delivery_metrics_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery days per month and customer state."""
    return metrics.delivery_metrics_by_state(_fact(spark, root, with_places=True))


def delivery_metrics_by_seller(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery days and delivered items per seller."""
    return metrics.delivery_metrics_by_seller(_fact(spark, root, with_places=False))


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per month."""
    return metrics.approx_delivery_quantiles(_fact(spark, root, with_places=False))


def reviews_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per customer state."""
    cat = load_catalog(spark, root, ("order_reviews", "purchase_orders", "customers"))
    customers = cat["customers"].select("customer_id", "customer_state", catalog.FILE_ORDER)
    return metrics.reviews_by_state(cat["order_reviews"], cat["purchase_orders"], star.dim_customers(customers))


# Cleaning and audits ------------------------------------------------------


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """One review per order: the first review row of each order in file order."""
    reviews = read_source(spark, root, "order_reviews")
    return dedup.keep_first(reviews, "order_id").select(*data_columns(reviews))


def dedup_full_row(spark: SparkSession, root: str) -> DataFrame:
    """The distinct rows of the orders source, as stored."""
    return dedup.distinct_rows(read_source(spark, root, "purchase_orders"))


def coerce_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """The orders source with its date and time columns parsed; bad values null."""
    return columns.coerce_timestamps(read_source(spark, root, "purchase_orders", with_order=False))


KEYED_SOURCES = (
    ("customers", "customer_id"),
    ("sellers", "seller_id"),
    ("products", "product_id"),
    ("purchase_orders", "order_id"),
    ("order_reviews", "review_id"),
)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by two or more rows in the keyed sources, with their row versions."""
    cat = load_catalog(spark, root, [t for t, _ in KEYED_SOURCES], with_order=False)
    return dedup.duplicate_keys({t: (cat[t], k) for t, k in KEYED_SOURCES})


def dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before, after and removed by the dimension deduplication."""
    keyed = KEYED_SOURCES[:3]
    cat = load_catalog(spark, root, [t for t, _ in keyed], with_order=False)
    return dedup.dedup_audit({t: (cat[t], k) for t, k in keyed})


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose references find no match."""
    names = ("order_items", "purchase_orders", "order_reviews", "customers", "products", "sellers", "category_translation")
    c = load_catalog(spark, root, names, with_order=False)
    return audits.orphan_audit(
        c["order_items"], c["purchase_orders"], c["order_reviews"], c["customers"], c["products"], c["sellers"],
        c["category_translation"],
    )


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing cells and distinct values of every column of every source."""
    cat = load_catalog(spark, root, with_order=False, keep_index=True)
    return profile.union_all([profile.column_profile(name, df) for name, df in cat.items()])


def timestamp_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unparseable values and the parsed range of every time column."""
    return audits.timestamp_audit(load_catalog(spark, root, ("purchase_orders", "order_items", "order_reviews"), with_order=False))


def category_translation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which native categories the translation covers, with their product counts."""
    cat = load_catalog(spark, root, ("products", "category_translation"))
    return audits.category_translation_coverage(cat["products"], cat["category_translation"])


def first_order_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each person's first purchase and number of orders."""
    cat = load_catalog(spark, root, ("purchase_orders", "customers"))
    return audits.first_order_per_customer(cat["purchase_orders"], cat["customers"])


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buying persons per purchase month."""
    cat = load_catalog(spark, root, ("purchase_orders", "customers"))
    return audits.approx_distinct_customers_monthly(cat["purchase_orders"], cat["customers"])


# Sources, typing and the report ---------------------------------------------


def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the nine sources and report their shape; a missing one fails."""
    return catalog.catalog_load(spark, root)


def infer_types(spark: SparkSession, root: str) -> DataFrame:
    """One type per text column of every source, decided from all its values."""
    return source_types.infer_types(load_catalog(spark, root, with_order=False))


def source_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Presence and stored type of every column the ETL names."""
    names = ("customers", "purchase_orders", "products", "sellers", "category_translation", "order_items", "order_reviews")
    return schema.source_schema_check(spark, load_catalog(spark, root, names, with_order=False))


def dim_products_typed(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with its attribute text typed from all values of the source."""
    products = read_source(spark, root, "products")
    attributes = [c for c in source_types.text_columns(products) if c not in ("product_id", star.CATEGORY)]
    verdicts = {r["column_name"]: r["inferred_type"] for r in source_types.type_verdicts(products, attributes).collect()}
    dim = star.dim_products(products, read_source(spark, root, "category_translation"))
    return source_types.apply_types(dim, verdicts)


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and missing cells of every source after timestamp coercion."""
    return report.source_profile(load_catalog(spark, root, with_order=False))


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight published tables of a run, as lazy DataFrames."""
    cat = load_catalog(spark, root, (*FACT_SOURCES, "sellers", "order_reviews"))
    customers_dim = star.dim_customers(cat["customers"])
    products_dim = star.dim_products(cat["products"], cat["category_translation"])
    fact = star.fact_order_items(cat["order_items"], cat["purchase_orders"], customers_dim, products_dim)
    tables = {
        "dim_customers": customers_dim,
        "dim_sellers": star.dim_sellers(cat["sellers"]),
        "dim_products": products_dim,
        "fact_order_items": fact,
    }
    tables.update(metric_tables(fact, cat["order_reviews"], cat["purchase_orders"]))
    return tables


def metric_tables(fact: DataFrame, reviews: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """The four metric tables; those needing a missing time column are left out."""
    out = {}
    has_month = "year_month" in fact.columns
    if has_month:
        out["monthly_revenue"] = metrics.monthly_revenue(fact)
    out["top_categories"] = metrics.top_categories(fact)
    if has_month and star.DELIVERED_TIME in fact.columns:
        out["delivery_metrics"] = metrics.delivery_metrics(fact)
    if star.PURCHASE_TIME in orders.columns:
        out["reviews_monthly"] = metrics.reviews_monthly(reviews, orders)
    return out


def summary_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight published tables as far as the summary needs them.

    The fact is built and read once: its totals per month and category are
    checkpointed, and its row count and three metrics are derived from them.
    """
    cat = load_catalog(spark, root, (*FACT_SOURCES, "sellers", "order_reviews"))
    fact = star.star_from_catalog(cat, with_places=False)
    work_root(spark)
    totals = metrics.month_category_totals(fact).checkpoint()
    return {
        "dim_customers": star.dim_customers(cat["customers"]),
        "dim_sellers": star.dim_sellers(cat["sellers"]),
        "dim_products": star.dim_products(cat["products"], cat["category_translation"]),
        "fact_order_items": totals.select(F.col("n_items").alias("n_grouped")),
        **metrics.metrics_from_totals(totals),
        "reviews_monthly": metrics.reviews_monthly(cat["order_reviews"], cat["purchase_orders"]),
    }


def output_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the eight published tables with the headline figures."""
    return report.output_summary(summary_tables(spark, root))


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The run report as numbered text lines."""
    summary = report.output_summary(summary_tables(spark, root))
    return report.report_lines(source_profile(spark, root), summary, SOURCES)


# Publishing and exports -----------------------------------------------------


def etl_full_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole ETL into the catalog and a fresh output folder; row counts of the published tables."""
    return pipeline.run_etl(spark, root, fresh_folder(spark, "etl_full_run"))


def table_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace the eight catalog tables; their row counts as read back."""
    return pipeline.publish_tables(spark, root)


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the reviews as a CSV folder and return the folder read back."""
    reviews = read_source(spark, root, "order_reviews", with_order=False)
    path = fresh_folder(spark, "csv_export")
    sinks.write_csv(reviews, path)
    return sinks.read_csv_export(spark, path, reviews.schema)


def fact_export_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact partitioned by purchase month; rows and revenue per partition, read back."""
    fact = fact_order_items(spark, root)
    path = fresh_folder(spark, "fact_export_by_month")
    sinks.write_partitioned(fact, path, "year_month")
    stored = spark.read.schema(fact.schema).parquet(path)
    return stored.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n_rows"), columns.money_sum("item_total").alias("revenue")
    )


def csv_scan(spark: SparkSession, csv_root: str) -> DataFrame:
    """Read the nine sources from CSV exports below ``csv_root`` and report their shape."""
    return csv_sources.csv_catalog_shape(spark, csv_root)


def top_categories_of(catalog_tables: dict[str, DataFrame]) -> DataFrame:
    """Top ten categories of the fact built from already loaded sources.

    Without an English column in the translation, the ranking uses the native
    category name.
    """
    return metrics.top_categories(star.star_from_catalog(catalog_tables, with_places=False))


# Single operators of the star schema, over the sources ----------------------


def drop_index(spark: SparkSession, root: str) -> DataFrame:
    """The category translation as loaded: its ``index`` column dropped, other columns kept."""
    return read_source(spark, root, "category_translation", with_order=False)


def customer_places(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension projected to the columns the fact takes from it."""
    return star.dim_customers(read_source(spark, root, "customers")).select("customer_id", "customer_city", "customer_state")


def items_with_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order items with ``item_total``: price plus freight, missing values as 0."""
    items = read_source(spark, root, "order_items")
    return items.withColumn("item_total", columns.item_total("price", "freight_value"))


def orders_with_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their purchase month (``NaT`` without a parseable purchase time)."""
    orders = read_source(spark, root, "purchase_orders")
    return orders.withColumn("year_month", columns.month_label(columns.parse_timestamp(star.PURCHASE_TIME)))


def orders_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    """Orders with signed fractional days from purchase to customer delivery (null when either is missing)."""
    orders = columns.coerce_timestamps(read_source(spark, root, "purchase_orders"))
    return orders.select(
        "order_id", columns.elapsed_days(star.PURCHASE_TIME, star.DELIVERED_TIME).alias("delivery_days")
    )


def items_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every item paired with every order row of its order, values as stored."""
    cat = load_catalog(spark, root, ("order_items", "purchase_orders"))
    return join_keep_order(cat["order_items"], cat["purchase_orders"], "order_id", "inner")


def orders_with_places(spark: SparkSession, root: str) -> DataFrame:
    """Orders with the city and state of their customer (left join; unknown customers keep nulls)."""
    cat = load_catalog(spark, root, ("purchase_orders", "customers"))
    places = star.dim_customers(cat["customers"]).select("customer_id", "customer_city", "customer_state")
    orders = cat["purchase_orders"]
    return split_join(orders, places, "customer_id", hot_keys(orders, "customer_id"), spread_by="order_id")


def items_with_categories(spark: SparkSession, root: str) -> DataFrame:
    """Items with both category names of their product (left join that may fan out)."""
    cat = load_catalog(spark, root, ("order_items", "products", "category_translation"))
    products = star.dim_products(cat["products"], cat["category_translation"])
    names = products.select("product_id", star.CATEGORY, star.ENGLISH)
    return split_join(cat["order_items"], names, "product_id", hot_keys(cat["order_items"], "product_id"), spread_by="order_id")


def delivered_items(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose customer delivery time is known."""
    fact = _fact(spark, root, with_places=True)
    return fact.where(F.col(star.DELIVERED_TIME).isNotNull())


def reviews_with_month(spark: SparkSession, root: str) -> DataFrame:
    """Every review with the purchase month of its order (left join; ``NaT`` without one)."""
    cat = load_catalog(spark, root, ("order_reviews", "purchase_orders"))
    return metrics.reviews_with_month(cat["order_reviews"], cat["purchase_orders"]).drop(star.PURCHASE_TIME)


# Payments, lateness, retention and shipping ----------------------------------


def payment_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Payment value and number of payments per purchase month and payment type."""
    cat = load_catalog(spark, root, ("order_pymts", "purchase_orders"))
    return insights.payment_monthly(cat["order_pymts"], cat["purchase_orders"])


def review_answer_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean days from a review to its answer per purchase month."""
    cat = load_catalog(spark, root, ("order_reviews", "purchase_orders"))
    return insights.review_answer_delay(cat["order_reviews"], cat["purchase_orders"])


def zip_places(spark: SparkSession, root: str) -> DataFrame:
    """Points and median coordinates of every zip prefix."""
    cat = load_catalog(spark, root, ("geoloc",))
    return insights.zip_places(cat["geoloc"])


def late_delivery_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Late orders per purchase month, and review scores of late and punctual ones."""
    cat = load_catalog(spark, root, ("purchase_orders", "order_reviews"))
    return insights.late_delivery_reviews(cat["purchase_orders"], cat["order_reviews"])


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many persons of each first-purchase month bought again in later months."""
    cat = load_catalog(spark, root, ("purchase_orders", "customers"))
    return insights.customer_cohorts(cat["purchase_orders"], cat["customers"])


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What each order's items cost against what was paid for it."""
    cat = load_catalog(spark, root, ("order_items", "order_pymts"))
    return insights.payment_reconciliation(cat["order_items"], cat["order_pymts"])


def shipping_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Distance, freight and delivery time between seller and customer states."""
    cat = load_catalog(spark, root, ("order_items", "purchase_orders", "customers", "sellers", "geoloc"))
    return insights.shipping_lanes(cat["order_items"], cat["purchase_orders"], cat["customers"], cat["sellers"], cat["geoloc"])


def seller_payouts(spark: SparkSession, root: str) -> DataFrame:
    """What customers paid for each seller's items per month, to the cent."""
    cat = load_catalog(spark, root, ("order_items", "order_pymts", "purchase_orders"), with_order=False)
    return insights.seller_payouts(*cat.values())


# What came before and after ---------------------------------------------------


def previous_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each sold item with the price its product fetched at the last earlier sale."""
    cat = load_catalog(spark, root, ("order_items", "purchase_orders"), with_order=False)
    return timelines.previous_prices(cat["order_items"], cat["purchase_orders"])


def customer_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Where each person lived when, from the addresses of their orders."""
    cat = load_catalog(spark, root, ("purchase_orders", "customers"))
    return timelines.address_history(cat["purchase_orders"], cat["customers"])


def orders_in_transit(spark: SparkSession, root: str) -> DataFrame:
    """How many orders are on their way to customers at every moment."""
    return timelines.orders_in_transit(read_source(spark, root, "purchase_orders", with_order=False))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many views lead to a click and then to a purchase within a day, per day of the view."""
    return timelines.purchase_funnel(read_source(spark, root, "events", with_order=False))


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """One record per order with its items, payments and reviews, stored by order."""
    return documents.publish_order_documents(spark, load_catalog(spark, root, with_order=False))


# Buyers and places --------------------------------------------------------------


def buyer_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers and orders by month, state and category, with every subtotal."""
    names = ("order_items", "purchase_orders", "customers", "products", "category_translation")
    return buyers.buyer_subtotals(stored(buyers.bought_categories(*load_catalog(spark, root, names).values()), "bought"))


def rolling_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Active buyers over the last 28 days for every day, from stored daily summaries."""
    cat = load_catalog(spark, root, ("purchase_orders", "customers"))
    return buyers.rolling_buyers(stored(buyers.daily_buyers(cat["purchase_orders"], cat["customers"]), "daily_buyers"))


def nearby_sellers(spark: SparkSession, root: str) -> DataFrame:
    """How many sellers lie within 50 km of each customer zip prefix."""
    cat = load_catalog(spark, root, ("customers", "sellers", "geoloc"))
    return nearby.nearby_sellers(cat["customers"], cat["sellers"], cat["geoloc"])
