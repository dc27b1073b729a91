"""Streaming versions of the fact, the dimensions and the metrics.

Each pipeline takes its feeds as streaming DataFrames and the lookup
tables as batch DataFrames, reuses the batch transformations of
:mod:`orderlake.plans`, and writes to a sink folder with a checkpoint. Once a
feed is drained, every result equals the batch job of the same name over the
same rows.

State: the metric pipelines keep one aggregate row per month or category;
the order de-duplication keeps every order id seen, and the feed-to-feed join
keeps every row of both feeds, because a partner may arrive arbitrarily late.
Spark's state store spills that state to the checkpoint folder, so it is
bounded by storage, not memory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import mean_days, money_sum
from orderlake.operators.dedup import keep_first
from orderlake.operators.joins import join_keep_order
from orderlake.plans import metrics, star
from orderlake.sources.catalog import FILE_ORDER, data_columns
from orderlake.streaming.feeds import append_to_files, for_each_batch, replace_each_batch


def _data(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in data_columns(df)])


def fact_stream(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    stored_items: DataFrame | None = None,
) -> DataFrame:
    """The item fact as a stream: arriving items enriched like the batch fact.

    Orders and the dimensions are batch tables, joined to every micro-batch
    as they stand (stream-static joins). ``stored_items``, a batch table of
    items, names the products whose rows are spread over many tasks.
    """
    return star.fact_order_items(
        items, orders, star.dim_customers(customers), star.dim_products(products, translation), stored_items
    )


def store_dimensions(
    customers: DataFrame, products: DataFrame, translation: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Build the customer and product dimensions once and store them below ``folder``.

    A stream-static join evaluates its static side for every micro-batch;
    joining stored dimensions reads two small tables instead of deduplicating
    the sources again each time.
    """
    spark = customers.sparkSession
    star.dim_customers(customers).write.mode("overwrite").parquet(f"{folder}/dim_customers")
    star.dim_products(products, translation).write.mode("overwrite").parquet(f"{folder}/dim_products")
    return spark.read.parquet(f"{folder}/dim_customers"), spark.read.parquet(f"{folder}/dim_products")


def append_fact(fact: DataFrame, path: str, checkpoint: str) -> None:
    """Append enriched fact rows to a Parquet table, exactly once."""
    append_to_files(fact, path, checkpoint)


def keep_monthly_revenue(fact: DataFrame, path: str, checkpoint: str) -> None:
    """Keep revenue per purchase month up to date; no month is ever closed."""
    agg = fact.groupBy("year_month").agg(money_sum("item_total").alias("revenue"))
    replace_each_batch(agg, path, checkpoint, lambda df: df.orderBy("year_month"))


def keep_delivery_metrics(fact: DataFrame, path: str, checkpoint: str) -> None:
    """Keep the item-weighted mean delivery days per purchase month up to date."""
    agg = (
        metrics.delivery_days_items(fact)
        .groupBy("year_month")
        .agg(mean_days("delivery_days").alias("avg_delivery_days"))
    )
    replace_each_batch(agg, path, checkpoint, lambda df: df.orderBy("year_month"))


def keep_reviews_monthly(reviews: DataFrame, orders: DataFrame, path: str, checkpoint: str) -> None:
    """Keep the mean review score per purchase month up to date as reviews arrive."""
    agg = (
        metrics.reviews_with_month(reviews, orders)
        .groupBy("year_month")
        .agg(F.avg("review_score").alias("avg_review_score"))
    )
    replace_each_batch(agg, path, checkpoint, lambda df: df.orderBy("year_month"))


def keep_top_categories(fact: DataFrame, path: str, checkpoint: str, k: int = metrics.TOP_K) -> None:
    """Keep the ``k`` best-selling English categories up to date.

    The state holds revenue for every category; each batch ranks them and
    writes the current top ``k``.
    """
    cat = metrics.category_column(fact)
    agg = (
        fact.where(F.col(cat).isNotNull())
        .groupBy(F.col(cat).alias("product_category"))
        .agg(money_sum("item_total").alias("revenue"))
    )
    replace_each_batch(
        agg, path, checkpoint, lambda df: df.orderBy(F.desc("revenue"), F.asc("product_category")).limit(k)
    )


def insert_new_keys(batch: DataFrame, path: str, key: str) -> None:
    """Merge a batch into a dimension table at ``path``, inserting only unseen keys.

    The batch is reduced to its first row per key (file order), then rows whose
    key the table already holds are dropped, so an existing row is never
    replaced. Replaying a batch inserts nothing twice.
    """
    spark = batch.sparkSession
    firsts = _data(keep_first(batch, key)) if FILE_ORDER in batch.columns else _data(batch).dropDuplicates([key])
    try:
        held = spark.read.parquet(path).select(F.col(key).alias("_held"))
        fresh = firsts.join(held, firsts[key].eqNullSafe(held["_held"]), "left_anti")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        fresh = firsts
    fresh.write.mode("append").parquet(path)


def merge_dimension(stream: DataFrame, key: str, path: str, checkpoint: str) -> None:
    """Maintain a first-row-per-key dimension from a feed."""
    for_each_batch(stream, lambda batch, _id: insert_new_keys(batch, path, key), checkpoint)


def first_orders(orders: DataFrame, path: str, checkpoint: str) -> None:
    """Pass each order once from a feed with repeats and late rows.

    The state remembers every order id, so a repeat is dropped however late it
    comes; repeated order ids are exact copies, so which copy passes does not
    matter.
    """
    append_to_files(_data(orders).dropDuplicates(["order_id"]), path, checkpoint)


def pair_items_orders(items: DataFrame, orders: DataFrame, path: str, checkpoint: str) -> None:
    """Inner-join two feeds on ``order_id``; a pair is emitted when its second row arrives.

    Both sides are kept in state without a time bound, since a partner may
    arrive arbitrarily late. Values pass as stored.
    """
    pairs = join_keep_order(_data(items), _data(orders), "order_id", "inner")
    append_to_files(pairs, path, checkpoint)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
