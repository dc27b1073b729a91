"""The star schema: customer, seller and product dimensions and the item fact.

Dimensions keep the first row per key in file order. The fact pairs every
order item with every order row of the same ``order_id``; nothing is
deduplicated, so repeated rows on either side multiply, exactly as the metrics
expect.

Plan shape of the fact. By definition the fact is "items inner-join orders, then
left-join customers on ``customer_id`` and products on ``product_id``". The
customer dimension has one row per key, so enriching the *orders* before the
item join gives the same rows while shuffling the narrower orders table
instead of the wide fact; likewise the products are joined to the items before
they meet the orders. The widest table, the items, is shuffled once per key it
joins on and never a third time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import coerce_timestamps, item_total, month_label
from orderlake.operators.dedup import keep_first
from orderlake.operators.joins import hot_keys, join_keep_order, split_join
from orderlake.operators.parallel import run_together
from orderlake.sources.catalog import FILE_ORDER, data_columns

ENGLISH = "product_category_name_english"
CATEGORY = "product_category_name"
PURCHASE_TIME = "order_purchase_timestamp"
DELIVERED_TIME = "order_delivered_customer_date"


def _data(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in data_columns(df)])


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per ``customer_id``: the first row in file order, all columns unchanged."""
    return _data(keep_first(customers, "customer_id"))


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """One row per ``seller_id``: the first row in file order, all columns unchanged."""
    return _data(keep_first(sellers, "seller_id"))


def translation_lookup(translation: DataFrame) -> DataFrame:
    """The native name and, when present, the English name of every translation row.

    The lookup is not deduplicated: a category listed twice makes its products
    appear twice, also when the translation has no English column and the
    join adds no column at all. Its ``index`` column is not carried.
    """
    return translation.select(CATEGORY, ENGLISH) if ENGLISH in translation.columns else translation.select(CATEGORY)


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """First row per ``product_id`` plus the English category name.

    The lookup matches exact text: an upper-cased or blank-padded category
    finds nothing and keeps a null English name. Without an English column in
    the translation the dimension has no English column either, but a category
    listed twice still doubles its products.
    """
    return with_english(_data(keep_first(products, "product_id")), translation)


def with_english(products: DataFrame, translation: DataFrame | None) -> DataFrame:
    """Product rows plus their English category name (no deduplication here)."""
    if translation is None:
        return products
    return join_keep_order(products, translation_lookup(translation), CATEGORY, "left")


def fact_order_items(
    items: DataFrame,
    orders: DataFrame,
    customers_dim: DataFrame | None,
    products_dim: DataFrame,
    stored_items: DataFrame | None = None,
) -> DataFrame:
    """Item-grain sales fact.

    Columns: item columns, ``item_total``, order columns without ``order_id``,
    then ``customer_city`` and ``customer_state`` (omitted when
    ``customers_dim`` is None, for metrics that do not need them, which saves
    one join), both category names and ``year_month`` (omitted when the orders
    have no purchase time). Text columns whose name mentions date or time are
    parsed to timestamps.

    Hot and null keys are joined apart: the products holding at least 1% of
    the items, and the customers holding at least 1% of the orders, are found
    with two passes over the key column, and their rows are spread over many
    tasks of the join, as are rows with a null key. No key, however frequent,
    is shuffled into one task. A stream cannot be counted beforehand:
    ``stored_items``, the items present when it starts, then tell the frequent
    products; without them only the customers are split.
    """
    item_cols = data_columns(items)
    items_t = coerce_timestamps(_data(items)).withColumn(
        "item_total", item_total("price", "freight_value" if "freight_value" in item_cols else None)
    )
    orders_t = coerce_timestamps(_data(orders))
    order_cols = [c for c in orders_t.columns if c != "order_id"]

    # Frequent keys of both lookups, found by two sketch jobs run side by side.
    counted = items if stored_items is None else stored_items
    tasks = {}
    if not counted.isStreaming:
        tasks["product_id"] = lambda: hot_keys(counted, "product_id")
    if customers_dim is not None:
        tasks["customer_id"] = lambda: hot_keys(orders, "customer_id")
    sketches = run_together(tasks)

    place_cols: list[str] = []
    if customers_dim is not None:
        place_cols = ["customer_city", "customer_state"]
        places = customers_dim.select("customer_id", *place_cols)
        orders_t = split_join(orders_t, places, "customer_id", sketches.get("customer_id", []), spread_by="order_id")

    category_cols = [c for c in (CATEGORY, ENGLISH) if c in products_dim.columns]
    products = products_dim.select("product_id", *category_cols)
    items_p = split_join(items_t, products, "product_id", sketches.get("product_id", []), spread_by="order_id")

    fact = join_keep_order(items_p, orders_t, "order_id", "inner")
    ordered = [*item_cols, "item_total", *order_cols, *place_cols, *category_cols]
    fact = fact.select(*[F.col(f"`{c}`") for c in ordered])
    if PURCHASE_TIME in order_cols:
        fact = fact.withColumn("year_month", month_label(PURCHASE_TIME))
    return fact


def _narrow(df: DataFrame, cols: list[str]) -> DataFrame:
    """Only the given columns and the file order, for a deduplication that needs no more.

    Keep-first aggregates whole rows, which stops column pruning at the
    aggregate; narrowing first keeps unused columns out of the scan and the
    shuffle. The first row per key is the same.
    """
    keep = [c for c in cols if c in df.columns]
    return df.select(*keep, FILE_ORDER) if FILE_ORDER in df.columns else df.select(*keep)


def star_from_catalog(catalog: dict[str, DataFrame], with_places: bool = True) -> DataFrame:
    """The fact built from the raw sources of a catalog.

    The dimensions are built from only the columns the fact takes from them.
    """
    customers_dim = (
        dim_customers(_narrow(catalog["customers"], ["customer_id", "customer_city", "customer_state"]))
        if with_places
        else None
    )
    products_dim = dim_products(_narrow(catalog["products"], ["product_id", CATEGORY]), catalog["category_translation"])
    return fact_order_items(catalog["order_items"], catalog["purchase_orders"], customers_dim, products_dim)


def fact_core(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items paired with orders, with ``item_total`` and ``year_month``, not yet enriched.

    The rows of the fact before the customer and product lookups; the
    incremental run stores them by month and enriches them with
    :func:`enrich_fact`.
    """
    item_cols = data_columns(items)
    items_t = coerce_timestamps(_data(items)).withColumn(
        "item_total", item_total("price", "freight_value" if "freight_value" in item_cols else None)
    )
    core = join_keep_order(items_t, coerce_timestamps(_data(orders)), "order_id", "inner")
    if PURCHASE_TIME in core.columns:
        core = core.withColumn("year_month", month_label(PURCHASE_TIME))
    return core


def enrich_fact(
    core: DataFrame, customers_dim: DataFrame, products_dim: DataFrame, hot: dict[str, list], waiting: str
) -> DataFrame:
    """Add customer place and categories to fact core rows, in the fact's column order.

    ``hot`` holds the busy values of ``customer_id`` and ``product_id``. The last
    column, named by ``waiting``, is true where the customer or the product of a
    row is not in its dimension.
    """
    base = [c for c in core.columns if c != "year_month"]
    tail = ["year_month"] if "year_month" in core.columns else []
    place_cols = ["customer_city", "customer_state"]
    category_cols = [c for c in (CATEGORY, ENGLISH) if c in products_dim.columns]
    places = customers_dim.select("customer_id", *place_cols, F.lit(True).alias("_placed"))
    placed = split_join(core, places, "customer_id", hot["customer_id"], spread_by="order_id")
    names = products_dim.select("product_id", *category_cols, F.lit(True).alias("_named"))
    named = split_join(placed, names, "product_id", hot["product_id"], spread_by="order_id")
    absent = (F.col("customer_id").isNotNull() & F.col("_placed").isNull()) | (
        F.col("product_id").isNotNull() & F.col("_named").isNull()
    )
    return named.select(*[F.col(f"`{c}`") for c in [*base, *place_cols, *category_cols, *tail]], absent.alias(waiting))
