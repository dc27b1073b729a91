"""Incremental runs: batches applied one by one equal one full run over all of them.

The test cuts each source of the odd copy into consecutive row ranges, one
folder per batch, so the batches in order hold the original rows in file
order. Items and their orders often land in different batches, and customers
and products may arrive after the items that need them.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from orderlake.plans import incremental, jobs

SOURCES = ("customers", "purchase_orders", "products", "sellers", "order_items", "order_reviews")


def cut_into_batches(spark, src_root, out_root, n):
    # Names that look like dates and numbers, two of them the same.
    roots = [f"{out_root}/{name}" for name in ("01/2024-01-01", "02/2024-01-01", "0001")[:n]]
    for name in (*SOURCES, "category_translation"):
        df = spark.read.parquet(f"{src_root}/{name}.parquet").select("*", F.col("_metadata.row_index").alias("_pos"))
        total = df.count()
        for i, root in enumerate(roots):
            if name == "category_translation":
                if i == 0:
                    df.drop("_pos").coalesce(1).write.parquet(f"{root}/{name}.parquet")
                continue
            lo, hi = total * i // n, total * (i + 1) // n
            part = df.where((F.col("_pos") >= lo) & (F.col("_pos") < hi))
            part.orderBy("_pos").drop("_pos").coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return roots


@pytest.fixture(scope="module")
def batches(spark, odd, tmp_path_factory):
    return cut_into_batches(spark, odd, str(tmp_path_factory.mktemp("batches")), 3)


def test_sources_may_arrive_in_different_batches(spark, odd, tmp_path):
    """The first batch has items and products, the second all that they refer to."""
    arrivals = {"first": ("order_items", "products", "order_reviews"), "second": ("purchase_orders", "customers", "sellers", "category_translation")}
    for batch, names in arrivals.items():
        for name in names:
            spark.read.parquet(f"{odd}/{name}.parquet").coalesce(1).write.parquet(str(tmp_path / batch / f"{name}.parquet"))
    state = str(tmp_path / "state")
    early = incremental.apply_batches(spark, [str(tmp_path / "first")], state).collect()
    assert {r.table_name for r in early} == {"dim_products", "reviews_monthly"}
    incremental.apply_batches(spark, [str(tmp_path / "second")], state)
    assert_equals_full_run(spark, odd, state)


def assert_equals_full_run(spark, odd, state_root):
    full = jobs.published_tables(spark, odd)
    published = incremental.published_tables(spark, state_root)
    assert set(published) == set(full)
    for name, expected in full.items():
        got = published[name]
        assert got.columns == expected.columns, name
        assert_same_rows(got.collect(), expected.collect())


def test_batches_equal_one_full_run(spark, odd, batches, tmp_path):
    state = str(tmp_path / "state")
    counts = {r.table_name: r.n_rows for r in incremental.apply_batches(spark, batches, state).collect()}
    assert_equals_full_run(spark, odd, state)
    assert counts["fact_order_items"] == jobs.fact_order_items(spark, odd).count()


def test_reapplying_and_restarting_change_nothing(spark, odd, batches, tmp_path):
    state = str(tmp_path / "state")
    incremental.apply_batches(spark, batches[:2], state)
    layout = incremental.Layout(state)
    # A restart that runs the second batch again, as after a stop before its log entry.
    incremental.apply_batch(spark, batches[1], incremental.batch_id(batches[1]), layout)
    incremental.apply_batches(spark, batches, state)
    # Applying everything again skips every batch.
    incremental.apply_batches(spark, batches, state)
    assert incremental.applied_batches(spark, layout) == {incremental.batch_id(b) for b in batches}
    assert_equals_full_run(spark, odd, state)


def test_fact_rows_stay_as_written_and_english_names_may_come_late(spark, odd, tmp_path):
    """Later orders leave the rows of the first batch alone; later translations reach them all."""
    first, second, third = (str(tmp_path / name) for name in ("first", "second", "third"))
    for name in SOURCES:
        df = spark.read.parquet(f"{odd}/{name}.parquet").select("*", F.col("_metadata.row_index").alias("_pos"))
        cut = df.count() // 2 if name in ("order_items", "purchase_orders") else df.count()
        df.where(F.col("_pos") < cut).drop("_pos").coalesce(1).write.parquet(f"{first}/{name}.parquet")
        if name in ("order_items", "purchase_orders"):
            df.where(F.col("_pos") >= cut).drop("_pos").coalesce(1).write.parquet(f"{second}/{name}.parquet")
    spark.read.parquet(f"{odd}/category_translation.parquet").coalesce(1).write.parquet(f"{third}/category_translation.parquet")

    state = tmp_path / "state"
    fact = state / "published" / "fact_order_items" / f"_batch={incremental.batch_id(first)}"
    incremental.apply_batches(spark, [first], str(state))
    written = {p.name for p in fact.glob("*.parquet")}
    incremental.apply_batches(spark, [second], str(state))
    assert written and written == {p.name for p in fact.glob("*.parquet")}
    incremental.apply_batches(spark, [third], str(state))
    assert_equals_full_run(spark, odd, str(state))
