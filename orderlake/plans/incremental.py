"""Incremental ETL: apply batches of the sources to earlier published outputs.

A batch is a root folder holding the sources that arrived together. A batch,
the first included, may lack any source; a table is published once all
sources that it needs have arrived.
After the last batch, every published table equals one full run over all
batches taken together, file order being batch order, then row position.

State, below ``<state_root>/state``, every table partitioned by ``_batch``:

* ``items``, ``orders``, ``translation``: the raw rows of every batch, so that
  items of one batch pair with orders of any other; ``reviews``: the order and
  score of every review;
* ``customers``, ``sellers``, ``products``: the first row of every key, in
  the batch that first held it; a later row of a known key is never stored;
* ``fact_rows``: items paired with orders, with customer place and native
  category, in the batch that made the pair. Rows whose customer or product has
  not arrived are marked ``_waiting`` and handed on from batch to batch;
* ``month_totals``: items, revenue and delivery sums per month and category;
* ``review_scores``: score sums per month of the reviews paired with orders;
* ``orderless_reviews``: reviews without any order row, one version per
  applied batch.

Published tables, below ``<state_root>/published``: the three dimensions,
``fact_order_items`` (partitioned by ``_batch``), ``monthly_revenue`` and
``delivery_metrics`` (partitioned by ``year_month``), ``top_categories`` and
``reviews_monthly``.

Every batch replaces its own partitions, so applying it again, or restarting it
after a failure, leaves the same rows. A fact row is written once, when its
customer and product are known; the few rows still waiting are a partition of
their own, replaced by every batch. Only a batch that brings translation rows,
or the first customers or products, publishes the whole fact anew. Months are
rewritten in the month metrics if the batch adds or completes fact rows in them.
A log of applied batches, with their order, lets a rerun skip them. Batches
apply in order; re-applying the last one (a restart) is safe.

Pairing a batch reads all stored orders (for the batch's items) and all
stored items (for the batch's orders). A small batch is broadcast, so the
stored rows do not move.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import PARQUET_OPTIONS
from orderlake.functions.columns import MISSING_MONTH, coerce_timestamps, month_label
from orderlake.operators.dedup import keep_first
from orderlake.operators.parallel import run_together
from orderlake.operators.joins import hot_keys, join_keep_order
from orderlake.operators.profile import union_all
from orderlake.operators.slices import stored as written
from orderlake.plans import metrics, star
from orderlake.sources.catalog import FILE_ORDER, MissingSourceError, data_columns, read_source
from orderlake.sources.schema import require_columns

BATCH = "_batch"
# Marks fact rows whose customer or product has not arrived, and their published partition.
WAITING = "_waiting"
NOT_YET = "waiting"
REVIEW_COLUMNS = ("order_id", "review_score")
RAW = ("order_items", "purchase_orders", "order_reviews", "category_translation")
KEYED = (("customers", "customer_id"), ("sellers", "seller_id"), ("products", "product_id"))
STATE_NAME = {
    "order_items": "items",
    "purchase_orders": "orders",
    "order_reviews": "reviews",
    "category_translation": "translation",
    "customers": "customers",
    "sellers": "sellers",
    "products": "products",
}
PUBLISHED = (
    "dim_customers",
    "dim_sellers",
    "dim_products",
    "fact_order_items",
    "monthly_revenue",
    "top_categories",
    "delivery_metrics",
    "reviews_monthly",
)


class Layout:
    """Paths of the state and published tables."""

    def __init__(self, state_root: str):
        root = state_root.rstrip("/")
        self.state = f"{root}/state"
        self.published = f"{root}/published"
        self.log = f"{root}/state/applied"

    def table(self, name: str) -> str:
        return f"{self.state}/{name}"

    def out(self, name: str) -> str:
        return f"{self.published}/{name}"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None while it has no folder or its folder has no rows."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _overwrite_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Replace only the partitions present in ``df``, each written as a few well-sized files."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def _store(df: DataFrame, path: str, batch: str) -> None:
    """Replace one batch's partition of a table, written by the tasks that hold its rows."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**PARQUET_OPTIONS)
    writer.parquet(f"{path}/{BATCH}={batch}")


def _without_batch(df: DataFrame) -> DataFrame:
    return df.drop(BATCH)


def applied_batches(spark: SparkSession, layout: Layout) -> set[str]:
    """Ids of the batches already applied (a short list, one row per batch)."""
    return set(_applied_sequence(spark, layout))


def _applied_sequence(spark: SparkSession, layout: Layout) -> dict[str, int]:
    """Applied batch ids with their position in the order they were applied."""
    log = _read(spark, layout.log)
    return {} if log is None else {r[BATCH]: r["seq"] for r in log.select(BATCH, "seq").collect()}


def _load_batch(spark: SparkSession, batch_root: str) -> dict[str, DataFrame]:
    found = {}
    for name in STATE_NAME:
        try:
            found[name] = read_source(spark, batch_root, name, with_order=name in dict(KEYED))
        except MissingSourceError:
            continue
    return found


def apply_batch(spark: SparkSession, batch_root: str, batch: str, layout: Layout) -> None:
    """Apply one batch; safe to repeat."""
    src = _load_batch(spark, batch_root)
    require_columns(src)
    if _read(spark, layout.table("fact_core")) is not None:
        raise ValueError(f"{layout.state} has an earlier layout; apply its batches to a new folder")

    # Raw rows of the growing sources, this batch's partition only.
    def store_raw(name: str) -> None:
        df = src[name]
        columns = REVIEW_COLUMNS if name == "order_reviews" else data_columns(df)
        _store(df.select(*columns), layout.table(STATE_NAME[name]), batch)

    # Dimension keys first seen in this batch: the batch's first row per key,
    # minus keys held by other batches.
    def store_new_keys(name: str, key: str) -> None:
        firsts = keep_first(src[name], key)
        held = _read(spark, layout.table(STATE_NAME[name]))
        if held is not None:
            held_keys = held.where(F.col(BATCH) != batch).select(key)
            # The null key is a key like others, but joins never match it.
            if not held_keys.where(F.col(key).isNull()).isEmpty():
                firsts = firsts.where(F.col(key).isNotNull())
            firsts = join_keep_order(firsts, held_keys, key, "left_anti")
        _store(firsts.select(*data_columns(firsts)), layout.table(STATE_NAME[name]), batch)

    tasks = {name: (lambda name=name: store_raw(name)) for name in RAW if name in src}
    tasks.update({name: (lambda name=name, key=key: store_new_keys(name, key)) for name, key in KEYED if name in src})
    run_together(tasks)

    stored = {name: _read(spark, layout.table(STATE_NAME[name])) for name in STATE_NAME}
    dims = {name: _without_batch(stored[name]) for name, _ in KEYED if stored[name] is not None}
    translation = None if stored["category_translation"] is None else _without_batch(stored["category_translation"])
    whole = {f"dim_{name}": dim for name, dim in dims.items()}
    if "products" in dims:
        whole["dim_products"] = star.with_english(dims["products"], translation)

    if stored["order_items"] is not None and stored["purchase_orders"] is not None:
        _store_fact_rows(spark, src, batch, layout, stored["order_items"], stored["purchase_orders"], dims)
        if "customers" in dims and "products" in dims:
            first = any(name in src and stored[name].where(F.col(BATCH) != batch).isEmpty() for name in ("customers", "products"))
            anew = first or "category_translation" in src
            whole["top_categories"] = _publish_fact(spark, batch, layout, translation, anew)
    if stored["order_reviews"] is not None:
        whole["reviews_monthly"] = _review_months(spark, src, batch, layout, stored["purchase_orders"])

    # Tables rewritten whole: they are small (top ten, months) or are
    # dimensions published from their state.
    def publish(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(layout.out(name))

    run_together({name: (lambda name=name, df=df: publish(name, df)) for name, df in whole.items()})

    # Done: record the batch.
    seq = _sequence_of(spark, layout, batch)
    _overwrite_partitions(spark.createDataFrame([(batch, seq)], f"{BATCH} string, seq int"), layout.log, BATCH)


def _store_fact_rows(
    spark: SparkSession,
    src: dict[str, DataFrame],
    batch: str,
    layout: Layout,
    items: DataFrame,
    orders: DataFrame,
    dims: dict[str, DataFrame],
) -> None:
    """Store the fact rows that the batch makes or may complete.

    These are its items with all orders, earlier items with its orders, and the
    rows that were still waiting for their customer or product.
    """
    rows = []
    if "order_items" in src:
        rows.append(star.fact_core(items.where(F.col(BATCH) == batch).drop(BATCH), orders.drop(BATCH)))
    if "purchase_orders" in src:
        rows.append(
            star.fact_core(items.where(F.col(BATCH) != batch).drop(BATCH), orders.where(F.col(BATCH) == batch).drop(BATCH))
        )
    before = _read(spark, layout.table("fact_rows"))
    if before is not None:
        seq = _sequence_of(spark, layout, batch)
        last = [b for b, n in _applied_sequence(spark, layout).items() if n == seq - 1]
        waiting = before.where(F.col(BATCH).isin(last) & F.col(WAITING))
        rows.append(waiting.drop(BATCH, WAITING, "customer_city", "customer_state", star.CATEGORY))
    if not rows:
        return
    customers = dims.get("customers", spark.createDataFrame([], "customer_id string, customer_city string, customer_state string"))
    products = dims.get("products", spark.createDataFrame([], f"product_id string, {star.CATEGORY} string"))
    # Busy keys are counted where they are stored, so that the pairs are made only once.
    hot = run_together(
        {"customer_id": lambda: hot_keys(orders, "customer_id"), "product_id": lambda: hot_keys(items, "product_id")}
    )
    names = products.select("product_id", star.CATEGORY)
    _store(star.enrich_fact(union_all(rows), customers, names, hot, WAITING), layout.table("fact_rows"), batch)


def _publish_fact(spark: SparkSession, batch: str, layout: Layout, translation: DataFrame | None, anew: bool) -> DataFrame:
    """Publish the batch's fact rows, or all rows ``anew``, and the months they touch; the new top categories."""
    stored = _read(spark, layout.table("fact_rows"))
    current = stored.where(F.col(BATCH) == batch)
    done = (stored if anew else current).where(~F.col(WAITING))
    waiting = current.where(F.col(WAITING))

    def english(rows: DataFrame) -> DataFrame:
        # The lookup comes last, as a category listed twice repeats its rows.
        named = star.with_english(rows.drop(BATCH, WAITING), translation)
        return named.select(*[F.col(f"`{c}`") for c in named.columns if c != "year_month"], "year_month")

    def replace(of_rows: Callable[[DataFrame], DataFrame], path: str) -> None:
        if anew:
            writer = of_rows(english(done)).withColumn(BATCH, F.lit(batch)).write.mode("overwrite")
            writer.option("partitionOverwriteMode", "static").options(**PARQUET_OPTIONS).partitionBy(BATCH).parquet(path)
        else:
            _store(of_rows(english(done)), path, batch)
        _store(of_rows(english(waiting)), path, NOT_YET)

    run_together(
        {
            "fact": lambda: replace(lambda rows: rows, layout.out("fact_order_items")),
            "totals": lambda: replace(metrics.month_category_totals, layout.table("month_totals")),
        }
    )
    totals = _without_batch(spark.read.parquet(layout.table("month_totals")))
    touched = (stored if anew else current).select("year_month").distinct()
    changed = metrics.metrics_from_totals(totals.join(touched, "year_month", "left_semi"))
    run_together(
        {
            name: (lambda name=name: _overwrite_partitions(changed[name], layout.out(name), "year_month"))
            for name in ("monthly_revenue", "delivery_metrics")
        }
    )
    return metrics.metrics_from_totals(totals)["top_categories"]


def _sequence_of(spark: SparkSession, layout: Layout, batch: str) -> int:
    """Position of ``batch`` in application order: its logged one, else the next."""
    applied = _applied_sequence(spark, layout)
    return applied.get(batch, len(applied))


def _scores(df: DataFrame) -> DataFrame:
    """Per month: sum and count of non-null scores, and rows."""
    return df.groupBy("year_month").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count(F.lit(1)).alias("rows"),
    )


def _review_months(
    spark: SparkSession, src: dict[str, DataFrame], batch: str, layout: Layout, orders: DataFrame | None
) -> DataFrame:
    """The review metric, maintained from score sums and reviews still without an order.

    A review's rows are its pairs with every order row of its id, or one
    ``NaT`` row while no order row exists. Pairs only ever grow, so every batch
    adds the score sums of its own. Reviews without an order only shrink; that
    small set is kept as one version per applied batch, each derived from the
    previous one, so replaying a batch derives the same version again.
    """
    seq = _sequence_of(spark, layout, batch)
    reviews = spark.read.parquet(layout.table("reviews")).select(*REVIEW_COLUMNS, BATCH)
    if orders is None:
        orders = spark.createDataFrame([], f"order_id string, {star.PURCHASE_TIME} string, {BATCH} string")
    times = coerce_timestamps(orders.select("order_id", star.PURCHASE_TIME, BATCH))
    months = times.select("order_id", month_label(star.PURCHASE_TIME).alias("year_month"), BATCH)

    pairs = []
    if "order_reviews" in src:
        pairs.append(join_keep_order(reviews.where(F.col(BATCH) == batch).drop(BATCH), months.drop(BATCH), "order_id", "left"))
    if "purchase_orders" in src:
        new_orders = months.where(F.col(BATCH) == batch).drop(BATCH)
        pairs.append(join_keep_order(reviews.where(F.col(BATCH) != batch).drop(BATCH), new_orders, "order_id", "inner"))
    before = _read(spark, f"{layout.table('orderless_reviews')}/seq={seq - 1}") if seq else None
    orderless = [] if before is None else [before]
    if before is not None and "purchase_orders" in src:
        orderless = [join_keep_order(before, new_orders.select("order_id"), "order_id", "left_anti")]
    if pairs:
        # Stored, since both the sums and the reviews without an order come from it.
        met = written(union_all(pairs), "review_pairs")
        _store(_scores(met.where("year_month is not null")), layout.table("review_scores"), batch)
        orderless.append(met.where("year_month is null").select(*REVIEW_COLUMNS))
    if not orderless:
        orderless = [reviews.drop(BATCH).limit(0)]
    path = f"{layout.table('orderless_reviews')}/seq={seq}"
    union_all(orderless).write.mode("overwrite").parquet(path)

    columns = ["year_month", "score_sum", "score_n", "rows"]
    parts = [_scores(spark.read.parquet(path).withColumn("year_month", F.lit(MISSING_MONTH))).select(columns)]
    stored = _read(spark, layout.table("review_scores"))
    if stored is not None:
        parts.append(stored.select(columns))
    # A month whose scores are all null keeps its row with a null mean.
    mean = F.when(F.col("score_n") > 0, F.col("score_sum") / F.col("score_n"))
    return (
        union_all(parts)
        .groupBy("year_month")
        .agg(F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"), F.sum("rows").alias("rows"))
        .where(F.col("rows") > 0)
        .select("year_month", mean.cast("double").alias("avg_review_score"))
    )


def published_tables(spark: SparkSession, state_root: str) -> dict[str, DataFrame]:
    """The published tables as they stand, in the column order of the full run."""
    layout = Layout(state_root)
    out = {}
    for name in PUBLISHED:
        df = _read(spark, layout.out(name))
        if df is None:
            continue
        if name == "fact_order_items":
            df = _without_batch(df)
        elif name in ("monthly_revenue", "delivery_metrics"):
            df = df.select("year_month", *[c for c in df.columns if c != "year_month"])
        out[name] = df
    return out


def batch_id(root: str) -> str:
    """Id of the batch in a folder: the folder's name and a hash of its whole path.

    Folders of the same name below different parents are different batches. The
    id never looks like a number or a date, so Spark reads it back from a
    partition folder as the text it is.
    """
    path = root.rstrip("/")
    name = re.sub("[^A-Za-z0-9_-]", "_", os.path.basename(path))
    return f"batch_{name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def apply_batches(spark: SparkSession, batch_roots: Sequence[str], state_root: str) -> DataFrame:
    """Apply the batches not yet applied, in order; ``table_name``, ``n_rows`` of the published tables.

    A batch is identified by its root folder, see :func:`batch_id`.
    """
    layout = Layout(state_root)
    done = applied_batches(spark, layout)
    for root in batch_roots:
        batch = batch_id(root)
        if batch not in done:
            apply_batch(spark, root, batch, layout)
            done.add(batch)
    tables = published_tables(spark, state_root)
    return union_all(
        [df.agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for n, df in tables.items()]
    )


__all__ = ["FILE_ORDER", "Layout", "apply_batch", "apply_batches", "applied_batches", "batch_id", "published_tables"]
