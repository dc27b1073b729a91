"""A small hand-computed set of CSV sources through the whole batch ETL.

The rows cover what is easy to get wrong: which duplicate survives, join
types, missing money, the delivery-range bounds, item weighting and the
``NaT`` month. Expected values were worked out by hand from the rules.
"""

from __future__ import annotations

import os

import pytest

from orderlake.operators.profile import union_all
from orderlake.plans import metrics, report, star
from orderlake.plans.pipeline import run_csv_etl
from orderlake.sources.catalog import MissingSourceError
from orderlake.sources.csv import load_typed_csv_catalog
from orderlake.sources.schema import MissingColumnError, require_columns

# Invented marketplace rows for the test.
FIXTURE = {
    "customers": "index,customer_id,customer_city,customer_state\n0,c1,alpha,AA\n1,c2,beta,BB\n2,c1,gamma,CC\n",
    "sellers": "index,seller_id\n0,s1\n1,s1\n2,s2\n",
    "products": "index,product_id,product_category_name\n0,p1,cat_a\n1,p2,cat_b\n2,p3,cat_untranslated\n3,p4,\n4,p1,cat_b\n",
    "category_translation": "index,product_category_name,product_category_name_english\n0,cat_a,A\n1,cat_b,B\n",
    "purchase_orders": (
        "index,order_id,customer_id,order_purchase_timestamp,order_delivered_customer_date\n"
        "0,o1,c1,2020-01-01 00:00:00,2020-01-02 12:00:00\n"
        "1,o2,c2,2020-01-31 23:59:59,2020-01-31 23:59:59\n"
        "2,o3,c9,2020-02-01 00:00:00,2021-01-31 00:00:00\n"
        "3,o4,c1,2020-02-01 00:00:00,2021-01-31 00:00:01\n"
        "4,o5,c2,2020-03-10 00:00:00,2020-03-09 00:00:00\n"
        "5,o6,c2,2020-03-11 00:00:00,\n"
        "6,o7,c1,not a date,2020-04-01 00:00:00\n"
        "7,o8,c1,2020-05-01 00:00:00,\n"
    ),
    "order_items": (
        "index,order_id,product_id,price,freight_value\n"
        "0,o1,p1,10.00,1.00\n1,o1,p2,20.00,\n2,o2,p1,,2.00\n3,o3,p3,100.00,5.00\n4,o4,p4,40.00,0.00\n"
        "5,o5,p9,7.00,1.00\n6,o6,p2,NA,NA\n7,o7,p1,3.00,0.50\n8,o99,p1,999.00,1.00\n"
    ),
    "order_reviews": (
        'index,order_id,review_score,comment\n0,o1,5,"two\nlines, ""quoted"""\n1,o1,3,\n2,o2,1,\n3,o3,,\n'
        "4,o8,2,\n5,o99,4,\n"
    ),
    "geoloc": "index,geolocation_zip_code_prefix\n0,1000\n",
    "order_pymts": "index,order_id,payment_value\n0,o1,12.5\n",
}


def write_sources(root, tables):
    for name, text in tables.items():
        os.makedirs(root / f"{name}.csv", exist_ok=True)
        (root / f"{name}.csv" / "part-0.csv").write_text(text, encoding="utf-8")


@pytest.fixture()
def fixture_tables(spark, tmp_path):
    write_sources(tmp_path, FIXTURE)
    return load_typed_csv_catalog(spark, str(tmp_path))


def build(tables):
    customers = star.dim_customers(tables["customers"])
    products = star.dim_products(tables["products"], tables["category_translation"])
    fact = star.fact_order_items(tables["order_items"], tables["purchase_orders"], customers, products)
    return customers, products, fact


def test_dimensions_keep_the_first_row(fixture_tables):
    customers, products, _ = build(fixture_tables)
    assert {r.customer_id: r.customer_city for r in customers.collect()} == {"c1": "alpha", "c2": "beta"}
    assert star.dim_sellers(fixture_tables["sellers"]).count() == 2
    got = {r.product_id: r.product_category_name_english for r in products.collect()}
    assert got == {"p1": "A", "p2": "B", "p3": None, "p4": None}


def test_fact_rows_and_metrics(fixture_tables):
    _, _, fact = build(fixture_tables)
    assert fact.count() == 8
    assert fact.where("order_id = 'o99'").count() == 0
    monthly = [tuple(r) for r in metrics.monthly_revenue(fact).collect()]
    assert monthly == [("2020-01", 33.0), ("2020-02", 145.0), ("2020-03", 8.0), ("NaT", 3.5)]
    assert [tuple(r) for r in metrics.top_categories(fact).collect()] == [("B", 20.0), ("A", 16.5)]
    delivery = [tuple(r) for r in metrics.delivery_metrics(fact).collect()]
    assert delivery == [("2020-01", 1.0), ("2020-02", 365.0)]
    reviews = [tuple(r) for r in metrics.reviews_monthly(fixture_tables["order_reviews"], fixture_tables["purchase_orders"]).collect()]
    assert reviews == [("2020-01", 3.0), ("2020-02", None), ("2020-05", 2.0), ("NaT", 4.0)]


def test_profile_summary_and_headlines(fixture_tables):
    customers, products, fact = build(fixture_tables)
    profile = {r.table_name: (r.n_rows, r.n_columns, r.n_missing) for r in report.source_profile(fixture_tables).collect()}
    assert profile["customers"] == (3, 3, 0)
    assert profile["sellers"] == (3, 1, 0)
    assert profile["products"] == (5, 2, 1)
    assert profile["category_translation"] == (2, 2, 0)
    assert profile["purchase_orders"] == (8, 4, 3)
    assert profile["order_items"] == (9, 4, 4)
    assert profile["order_reviews"] == (6, 3, 6)
    tables = {
        "dim_customers": customers,
        "dim_sellers": star.dim_sellers(fixture_tables["sellers"]),
        "dim_products": products,
        "fact_order_items": fact,
        "monthly_revenue": metrics.monthly_revenue(fact),
        "top_categories": metrics.top_categories(fact),
        "delivery_metrics": metrics.delivery_metrics(fact),
        "reviews_monthly": metrics.reviews_monthly(fixture_tables["order_reviews"], fixture_tables["purchase_orders"]),
    }
    summary = {r.table_name: r for r in report.output_summary(tables).collect()}
    assert summary["monthly_revenue"].total_revenue == 189.5
    assert summary["top_categories"].top_category == "B"
    assert summary["delivery_metrics"].mean_delivery_days == 183.0
    assert summary["fact_order_items"].n_rows == 8
    assert summary["dim_sellers"].total_revenue is None
    lines = [r.line for r in report.report_lines(report.source_profile(fixture_tables), report.output_summary(tables), tuple(fixture_tables)).collect()]
    assert lines[0] == "ETL run report"
    assert "  Total revenue: 189.50" in lines
    assert "  Top category: B" in lines
    assert "  Mean delivery time: 183.0 days" in lines


def test_full_run_from_renamed_exports(spark, tmp_path):
    renamed = {"purchase_orders": "orders.csv", "category_translation": "translation.csv"}
    write_sources(tmp_path, {renamed.get(name, name).removesuffix(".csv"): text for name, text in FIXTURE.items()})
    spark.sql("CREATE DATABASE IF NOT EXISTS from_exports")
    run = run_csv_etl(spark, str(tmp_path), str(tmp_path / "out"), renamed, database="from_exports")
    found = {r.table_name: r for r in run.collect()}
    assert {name: r.n_rows for name, r in found.items()} == {
        "dim_customers": 2,
        "dim_sellers": 2,
        "dim_products": 4,
        "fact_order_items": 8,
        "monthly_revenue": 4,
        "top_categories": 2,
        "delivery_metrics": 2,
        "reviews_monthly": 4,
    }
    assert found["monthly_revenue"].total_revenue == 189.5
    assert found["top_categories"].top_category == "B"
    assert found["delivery_metrics"].mean_delivery_days == 183.0
    assert found["dim_products"].n_missing == 3
    assert found["reviews_monthly"].n_missing == 1
    assert "  Total revenue: 189.50" in [r.value for r in spark.read.text(str(tmp_path / "out" / "report")).collect()]
    with pytest.raises(MissingSourceError, match="absent.csv"):
        run_csv_etl(spark, str(tmp_path), str(tmp_path / "out"), {**renamed, "sellers": "absent.csv"})


def test_without_optional_columns(spark, tmp_path):
    tables = dict(FIXTURE)
    tables["category_translation"] = "index,product_category_name\n0,cat_a\n1,cat_b\n"
    tables["order_items"] = "index,order_id,product_id,price\n0,o1,p1,10.00\n1,o1,p2,20.00\n2,o2,p3,5.00\n"
    write_sources(tmp_path, tables)
    cat = load_typed_csv_catalog(spark, str(tmp_path))
    _, products, fact = build(cat)
    assert "product_category_name_english" not in products.columns
    assert [tuple(r) for r in metrics.top_categories(fact).collect()] == [
        ("cat_b", 20.0),
        ("cat_a", 10.0),
        ("cat_untranslated", 5.0),
    ]
    assert [r.item_total for r in fact.orderBy("price").collect()] == [5.0, 10.0, 20.0]


def test_header_only_inputs(spark, tmp_path):
    tables = {name: text.split("\n", 1)[0] + "\n" for name, text in FIXTURE.items()}
    write_sources(tmp_path, tables)
    cat = load_typed_csv_catalog(spark, str(tmp_path))
    _, _, fact = build(cat)
    assert fact.count() == 0
    total = metrics.total_revenue(metrics.monthly_revenue(fact)).collect()[0]
    assert total.total_revenue == 0.0
    best = metrics.top_category(metrics.top_categories(fact)).collect()[0]
    assert (best.product_category, best.revenue) == (None, None)
    assert metrics.mean_delivery(metrics.delivery_metrics(fact)).collect()[0].mean_delivery_days is None


def test_missing_required_column_fails(spark, tmp_path):
    tables = dict(FIXTURE)
    tables["order_items"] = "index,order_id,product_id\n0,o1,p1\n"
    write_sources(tmp_path, tables)
    cat = load_typed_csv_catalog(spark, str(tmp_path))
    with pytest.raises(MissingColumnError, match="order_items.price"):
        require_columns(cat)


def test_union_all_keeps_rows(spark):
    a = spark.createDataFrame([(1,)], "x int")
    assert union_all([a, a, a]).count() == 3


def test_typed_product_dimension_matches_a_plain_parse(spark, odd):
    from orderlake.plans import jobs
    from orderlake.sources.typing import NULL_TOKENS

    typed = jobs.dim_products_typed(spark, odd)
    text = jobs.dim_products(spark, odd)
    types = dict(typed.dtypes)
    attributes = [c for c in text.columns if c.startswith("product_") and c not in ("product_id", "product_category_name", "product_category_name_english")]
    assert all(types[c] in ("bigint", "double", "boolean", "string") for c in attributes)
    assert any(types[c] != "string" for c in attributes)

    def parse(value, kind):
        if value is None or value in NULL_TOKENS:
            return None
        return {"bigint": int, "double": float, "string": str}[kind](value)

    key = ["product_id", "product_category_name_english"]
    expected = sorted(
        ((tuple(r[k] for k in key), tuple(parse(r[c], types[c]) for c in attributes)) for r in text.collect()),
        key=repr,
    )
    got = sorted(((tuple(r[k] for k in key), tuple(r[c] for c in attributes)) for r in typed.collect()), key=repr)
    assert got == expected
