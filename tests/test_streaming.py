"""Streaming pipelines: files arriving over several runs, with restarts in between.

Each test writes a source as several files, streams part of them, adds the
rest and starts the same query again from its checkpoint. The drained result
must equal the batch job over all files: nothing lost, nothing counted twice.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from orderlake.plans import jobs, metrics, star
from orderlake.sources.catalog import load_catalog
from orderlake.streaming import pipelines as p
from orderlake.streaming.feeds import source_stream

LOOKUPS = ("purchase_orders", "customers", "products", "category_translation")


def write_in_files(spark, src_root, dst_root, name, n_files):
    """Copy a source as ``n_files`` files holding consecutive row ranges; return the file writers."""
    df = spark.read.parquet(f"{src_root}/{name}.parquet").select("*", F.col("_metadata.row_index").alias("_pos"))
    total = df.count()
    writers = []
    for i in range(n_files):
        lo, hi = total * i // n_files, total * (i + 1) // n_files
        part = df.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos").coalesce(1)
        writers.append(lambda part=part, i=i: part.write.mode("append").parquet(f"{dst_root}/{name}.parquet"))
    return writers


@pytest.fixture()
def split_root(spark, odd, tmp_path):
    root = str(tmp_path / "src")
    for name in LOOKUPS + ("order_reviews",):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def _fact_stream(spark, root):
    ref = load_catalog(spark, root, LOOKUPS)
    items = source_stream(spark, root, "order_items", max_files_per_trigger=1)
    return p.fact_stream(items, ref["purchase_orders"], ref["customers"], ref["products"], ref["category_translation"])


def test_fact_and_metrics_survive_a_restart(spark, odd, split_root, tmp_path):
    writers = write_in_files(spark, odd, split_root, "order_items", 3)
    writers[0]()
    writers[1]()
    out = str(tmp_path / "out")
    p.append_fact(_fact_stream(spark, split_root), f"{out}/fact", f"{out}/ck_fact")
    p.keep_monthly_revenue(_fact_stream(spark, split_root), f"{out}/monthly", f"{out}/ck_monthly")
    p.keep_top_categories(_fact_stream(spark, split_root), f"{out}/top", f"{out}/ck_top")
    writers[2]()
    # The same queries started again from their checkpoints.
    p.append_fact(_fact_stream(spark, split_root), f"{out}/fact", f"{out}/ck_fact")
    p.keep_monthly_revenue(_fact_stream(spark, split_root), f"{out}/monthly", f"{out}/ck_monthly")
    p.keep_top_categories(_fact_stream(spark, split_root), f"{out}/top", f"{out}/ck_top")
    p.keep_monthly_revenue(_fact_stream(spark, split_root), f"{out}/monthly", f"{out}/ck_monthly")

    batch_fact = jobs.fact_order_items(spark, split_root)
    assert_same_rows(spark.read.parquet(f"{out}/fact").collect(), batch_fact.collect())
    assert_same_rows(spark.read.parquet(f"{out}/monthly").collect(), metrics.monthly_revenue(batch_fact).collect())
    assert_same_rows(spark.read.parquet(f"{out}/top").collect(), metrics.top_categories(batch_fact).collect())


def test_delivery_and_review_metrics_survive_a_restart(spark, odd, split_root, tmp_path):
    out = str(tmp_path / "out")
    reviews_root = str(tmp_path / "reviews")
    item_files = write_in_files(spark, odd, split_root, "order_items", 2)
    review_files = write_in_files(spark, odd, reviews_root, "order_reviews", 2)
    orders = load_catalog(spark, odd, ("purchase_orders",))["purchase_orders"]
    for add_items, add_reviews in zip(item_files, review_files):
        add_items()
        add_reviews()
        p.keep_delivery_metrics(_fact_stream(spark, split_root), f"{out}/delivery", f"{out}/ck_delivery")
        reviews = source_stream(spark, reviews_root, "order_reviews")
        p.keep_reviews_monthly(reviews, orders, f"{out}/reviews", f"{out}/ck_reviews")
    assert_same_rows(spark.read.parquet(f"{out}/delivery").collect(), jobs.delivery_metrics(spark, split_root).collect())
    assert_same_rows(spark.read.parquet(f"{out}/reviews").collect(), jobs.reviews_monthly(spark, odd).collect())


def test_frequent_products_of_a_stream_are_spread(spark, odd, split_root, tmp_path):
    for write in write_in_files(spark, odd, split_root, "order_items", 2):
        write()
    ref = load_catalog(spark, split_root, (*LOOKUPS, "order_items"))
    items = source_stream(spark, split_root, "order_items")
    tables = [ref[name] for name in LOOKUPS]
    fact = p.fact_stream(items, *tables, stored_items=ref["order_items"])
    p.append_fact(fact, str(tmp_path / "fact"), str(tmp_path / "checkpoint"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "fact")).collect(), jobs.fact_order_items(spark, odd).collect())


def test_dimension_merge_keeps_first_rows_across_files(spark, odd, tmp_path):
    root = str(tmp_path / "src")
    writers = write_in_files(spark, odd, root, "customers", 4)
    out = str(tmp_path / "out")
    for w in writers[:2]:
        w()
    p.merge_dimension(source_stream(spark, root, "customers", max_files_per_trigger=1), "customer_id", f"{out}/dim", f"{out}/ck")
    for w in writers[2:]:
        w()
    p.merge_dimension(source_stream(spark, root, "customers", max_files_per_trigger=1), "customer_id", f"{out}/dim", f"{out}/ck")
    expected = star.dim_customers(load_catalog(spark, odd, ("customers",))["customers"])
    assert_same_rows(spark.read.parquet(f"{out}/dim").collect(), expected.collect())


def test_order_dedup_and_feed_join(spark, odd, tmp_path):
    root = str(tmp_path / "src")
    orders_w = write_in_files(spark, odd, root, "purchase_orders", 3)
    items_w = write_in_files(spark, odd, root, "order_items", 3)
    out = str(tmp_path / "out")

    def run():
        orders = source_stream(spark, root, "purchase_orders", max_files_per_trigger=1, with_order=False)
        p.first_orders(orders, f"{out}/orders", f"{out}/ck_orders")
        items = source_stream(spark, root, "order_items", max_files_per_trigger=1, with_order=False)
        orders = source_stream(spark, root, "purchase_orders", max_files_per_trigger=1, with_order=False)
        p.pair_items_orders(items, orders, f"{out}/pairs", f"{out}/ck_pairs")

    # Items arrive before their orders for most of the data.
    items_w[0]()
    items_w[1]()
    orders_w[0]()
    run()
    orders_w[1]()
    items_w[2]()
    run()
    orders_w[2]()
    run()
    assert_same_rows(spark.read.parquet(f"{out}/orders").collect(), jobs.dedup_full_row(spark, odd).collect())
    cat = load_catalog(spark, odd, ("order_items", "purchase_orders"), with_order=False)
    expected = cat["order_items"].join(cat["purchase_orders"], "order_id", "inner")
    got = spark.read.parquet(f"{out}/pairs")
    assert got.count() == expected.count()
    assert_same_rows(got.collect(), expected.select(got.columns).collect())
