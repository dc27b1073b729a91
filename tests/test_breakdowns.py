"""Breakdowns and audits over a few invented rows, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from orderlake.operators.dedup import duplicate_keys
from orderlake.plans import audits, metrics
from orderlake.sources.catalog import FILE_ORDER


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def fact(spark):
    bought, jan, feb = datetime(2020, 1, 1), "2020-01", "2020-02"
    schema = (
        "order_id string, order_item_id long, seller_id string, item_total double, year_month string, customer_state string, "
        "product_category_name_english string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz"
    )
    return spark.createDataFrame(
        [
            ("o1", 1, "s1", 10.0, jan, "AA", "toys", bought, datetime(2020, 1, 3)),
            ("o1", 2, "s1", 5.0, jan, "AA", "art", bought, datetime(2020, 1, 3)),
            ("o2", 1, "s2", 5.0, jan, "BB", "books", bought, datetime(2020, 1, 2)),
            ("o2", 2, "s2", 1.0, jan, "BB", "tools", bought, datetime(2020, 1, 5)),
            ("o3", 1, "s1", 4.0, feb, None, None, bought, None),
            ("o4", 1, "s1", 0.0, feb, "AA", "toys", bought, datetime(2019, 12, 31)),
        ],
        schema,
    )


def test_revenue_breakdowns(fact):
    assert rows(metrics.seller_revenue(fact)) == [("s1", 19.0, 4, 3, 0.76), ("s2", 6.0, 2, 1, 0.24)]
    assert rows(metrics.seller_monthly_revenue(fact)) == [("s1", "2020-01", 15.0, 2), ("s1", "2020-02", 4.0, 2), ("s2", "2020-01", 6.0, 2)]
    assert rows(metrics.monthly_revenue_by_state(fact)) == [("2020-01", "AA", 15.0), ("2020-01", "BB", 6.0), ("2020-02", "AA", 0.0)]
    by_category = [("toys", 10.0), ("art", 5.0), ("books", 5.0), ("tools", 1.0)]
    assert rows(metrics.monthly_revenue_by_category(fact)) == [("2020-01", c, r, 1) for c, r in by_category] + [("2020-02", "toys", 0.0, 1)]
    assert rows(metrics.monthly_top_categories(fact)) == [
        ("2020-01", 1, "toys", 10.0),
        ("2020-01", 2, "art", 5.0),
        ("2020-01", 3, "books", 5.0),
        ("2020-02", 1, "toys", 0.0),
    ]


def test_delivery_breakdowns(fact):
    assert rows(metrics.delivery_metrics_by_state(fact)) == [("2020-01", "AA", 2.0, 2), ("2020-01", "BB", 2.5, 2)]
    assert rows(metrics.delivery_metrics_by_seller(fact)) == [("s1", 2.0, 2), ("s2", 2.5, 2)]


@pytest.fixture(scope="module")
def sources(spark):
    def table(schema, *values):
        ordered = [(*v, i) for i, v in enumerate(values)]
        return spark.createDataFrame(ordered, f"{schema}, {FILE_ORDER} long")

    return {
        "customers": table("customer_id string, customer_unique_id string, customer_state string", ("c1", "p1", "AA"), ("c2", "p1", "BB"), ("c1", "p2", "BB")),
        "orders": table(
            "order_id string, customer_id string, order_purchase_timestamp string",
            ("o1", "c1", "2020-02-01 00:00:00"),
            ("o2", "c2", "2020-01-01 00:00:00"),
            ("o3", "c9", "2019-01-01 00:00:00"),
            ("o4", None, "n/a"),
        ),
        "items": table("order_id string, product_id string, seller_id string", ("o1", "p1", "s1"), ("o1", None, "s9"), ("o9", "p9", "s1")),
        "reviews": table("order_id string, review_score long", ("o1", 5), ("o1", None), ("o2", 2), ("o3", 1), ("o9", 1)),
        "products": table("product_id string, product_category_name string", ("p1", "a"), ("p2", "b"), ("p3", None), ("p1", "b")),
        "sellers": table("seller_id string", ("s1",)),
        "translation": table("product_category_name string, product_category_name_english string", ("a", "A"), ("a", "AA"), ("c", "C")),
    }


def test_reviews_by_state(sources):
    first_customers = sources["customers"].where(f"{FILE_ORDER} < 2")
    assert rows(metrics.reviews_by_state(sources["reviews"], sources["orders"], first_customers)) == [("AA", 5.0, 2), ("BB", 2.0, 1)]


def test_audits(sources):
    names = ("items", "orders", "reviews", "customers", "products", "sellers", "translation")
    assert dict(rows(audits.orphan_audit(*[sources[n] for n in names]))) == {
        "items_without_order": 1,
        "orders_without_items": 3,
        "reviews_without_order": 1,
        "orders_without_customer": 2,
        "items_without_product": 2,
        "items_without_seller": 1,
        "products_without_translation": 3,
    }
    assert rows(audits.timestamp_audit({"orders": sources["orders"]})) == [
        ("orders", "order_purchase_timestamp", 0, 1, datetime(2019, 1, 1), datetime(2020, 2, 1))
    ]
    assert rows(audits.category_translation_coverage(sources["products"], sources["translation"])) == [("a", 1, 2), ("b", 1, 0)]
    assert rows(audits.first_order_per_customer(sources["orders"], sources["customers"])) == [("p1", "o2", datetime(2020, 1, 1), 2)]


def test_duplicate_keys_tell_versions_apart(spark):
    values = [("k", None, "x"), ("k", "x", None), ("k", "x", None), ("same", "a", "b"), ("same", "a", "b"), ("once", "a", "b"), (None, "a", "b"), (None, "a", "b")]
    table = spark.createDataFrame(values, "id string, first string, second string")
    assert sorted(rows(duplicate_keys({"t": (table, "id")}))) == [("t", "k", 3, 2), ("t", "same", 2, 1)]
