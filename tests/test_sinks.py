"""Sinks and publishing: exact CSV round trips, replacing catalog tables, full runs, exports."""

from __future__ import annotations

import glob
import os
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

from row_checks import assert_same_rows
from orderlake.plans import jobs, pipeline
from orderlake.sinks.files import read_csv_export, replace_table, write_csv, write_partitioned
from orderlake.sources.catalog import read_source


def _blank_as_null(df):
    return df.select(
        [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
    )


def test_csv_export_reads_back_every_value(spark, odd, tmp_path):
    reviews = read_source(spark, odd, "order_reviews", with_order=False)
    path = str(tmp_path / "reviews")
    write_csv(reviews, path)
    back = read_csv_export(spark, path, reviews.schema)
    assert back.count() == reviews.count()
    a, b = _blank_as_null(reviews), _blank_as_null(back)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Multi-line text with CR LF, quotes and surrounding blanks is in the data.
    assert reviews.where(F.col("review_comment_message").contains("\r\n")).count() > 0
    # A second export replaces the first.
    write_csv(reviews.limit(5), path)
    assert read_csv_export(spark, path, reviews.schema).count() == 5


def test_replace_table_replaces_and_leaves_others(spark):
    spark.createDataFrame([(1,)], "x int").write.mode("overwrite").saveAsTable("unrelated_table")
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "replaced_table")
    again = replace_table(spark.createDataFrame([(3, "c")], "k int, v string"), "replaced_table")
    assert [tuple(r) for r in again.collect()] == [(3, "c")]
    assert spark.table("unrelated_table").count() == 1


def test_publish_tables_twice_gives_the_same_catalog(spark, sf0001):
    first = {r.table_name: r.n_rows for r in pipeline.publish_tables(spark, sf0001).collect()}
    second = {r.table_name: r.n_rows for r in pipeline.publish_tables(spark, sf0001).collect()}
    assert first == second
    assert set(first) == {
        "dim_customers", "dim_sellers", "dim_products", "fact_order_items",
        "monthly_revenue", "top_categories", "delivery_metrics", "reviews_monthly",
    }
    expected = jobs.monthly_revenue(spark, sf0001)
    assert_same_rows(spark.table("monthly_revenue").collect(), expected.collect())


def test_full_run_outputs_and_report(spark, odd, tmp_path):
    out = str(tmp_path / "run")
    counts = {r.table_name: r.n_rows for r in pipeline.run_etl(spark, odd, out).collect()}
    again = {r.table_name: r.n_rows for r in pipeline.run_etl(spark, odd, out).collect()}
    assert counts == again
    tables = jobs.published_tables(spark, odd)
    for name, df in tables.items():
        assert counts[name] == df.count(), name
    monthly = read_csv_export(spark, f"{out}/monthly_revenue", tables["monthly_revenue"].schema)
    assert [r.year_month for r in monthly.collect()] == sorted(r.year_month for r in monthly.collect())
    report = glob.glob(f"{out}/report/part-*")
    assert len(report) == 1
    text = open(report[0], encoding="utf-8").read().splitlines()
    assert text[0] == "ETL run report"
    assert any(line.startswith("  Total revenue: ") for line in text)


def test_partitioned_export_holds_every_fact_row(spark, odd, tmp_path):
    fact = jobs.fact_order_items(spark, odd)
    path = str(tmp_path / "fact")
    write_partitioned(fact, path, "year_month")
    write_partitioned(fact, path, "year_month")
    parts = {p.split("year_month=")[1] for p in glob.glob(f"{path}/year_month=*")}
    stored = spark.read.schema(fact.schema).parquet(path)
    assert stored.count() == fact.count()
    assert parts == {r.year_month for r in fact.select("year_month").distinct().collect()}
    assert "NaT" in parts


def test_jdbc_replace_uses_an_in_process_database(spark, tmp_path):
    from orderlake.sinks.files import replace_jdbc_table

    # Embedded Derby runs inside the Spark process; no server is started.
    url = f"jdbc:derby:{tmp_path}/store;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    other = spark.createDataFrame([(7,)], "x int")
    replace_jdbc_table(other, url, "OTHER_TABLE", props)
    first = spark.createDataFrame([("2020-01", 1.5), ("2020-02", 2.5)], "year_month string, revenue double")
    replace_jdbc_table(first, url, "MONTHLY_REVENUE", props)
    again = replace_jdbc_table(first.limit(1), url, "MONTHLY_REVENUE", props)
    assert again.count() == 1
    assert spark.read.jdbc(url, "OTHER_TABLE", properties=props).count() == 1


def test_full_run_without_purchase_or_delivery_time(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    for name in ("customers", "geoloc", "products", "sellers", "category_translation", "order_items", "order_pymts", "order_reviews"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    orders = spark.read.parquet(f"{odd}/purchase_orders.parquet")
    orders.drop("order_purchase_timestamp").write.parquet(f"{src}/purchase_orders.parquet")
    counts = {r.table_name for r in pipeline.run_etl(spark, src, str(tmp_path / "out")).collect()}
    assert counts == {"dim_customers", "dim_sellers", "dim_products", "fact_order_items", "top_categories"}
    assert "year_month" not in spark.table("fact_order_items").columns

    src2 = str(tmp_path / "src2")
    for name in ("customers", "geoloc", "products", "sellers", "category_translation", "order_items", "order_pymts", "order_reviews"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{src2}/{name}.parquet")
    orders.drop("order_delivered_customer_date").write.parquet(f"{src2}/purchase_orders.parquet")
    counts = {r.table_name for r in pipeline.run_etl(spark, src2, str(tmp_path / "out2")).collect()}
    assert "delivery_metrics" not in counts
    assert {"monthly_revenue", "reviews_monthly", "top_categories"} <= counts


def test_csv_keeps_fractions_and_plain_digits(spark, tmp_path):
    from orderlake.sinks.files import read_csv_export, write_csv

    df = spark.sql("select timestamp_ntz'2020-01-01 10:00:00.25' t, 15843553.24D m union all select timestamp_ntz'2020-01-01 10:00:00', 0.1D")
    write_csv(df, str(tmp_path / "out"), single_part=True)
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == [
        "t,m", "2020-01-01 10:00:00.25,15843553.24", "2020-01-01 10:00:00,0.1",
    ]
    assert read_csv_export(spark, str(tmp_path / "out"), df.schema).collect() == df.collect()


def test_managed_table_stays_managed_and_can_be_retired(spark):
    from orderlake.sinks.files import replace_table, retire_table, table_detail

    for n in (1, 2, 3):
        assert replace_table(spark.range(n), "managed_example").count() == n
        assert table_detail(spark, "default.managed_example", "Type") == "MANAGED"
    retire_table(spark, "managed_example")
    assert not spark.catalog.tableExists("default.managed_example")


def test_random_ids_take_half_their_text_in_a_catalog_table(spark):
    """Ids of 32 hex digits hold 16 bytes; a stored table comes close to that."""
    ids = spark.range(0, 20000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("order_id"))
    table = replace_table(ids, "compressed_ids")
    stored = sum(os.path.getsize(unquote(urlparse(f).path)) for f in table.inputFiles())
    assert table.count() == 20000
    assert stored < 20000 * 24
