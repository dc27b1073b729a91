"""Payment, review, cohort, zip and shipping analyses over a few rows with results worked out by hand."""

from __future__ import annotations

import math

import pytest

from orderlake.functions.columns import parse_layout
from orderlake.operators.joins import split_join
from orderlake.plans import insights

NAN = float("nan")
ORDERS = [
    ("o1", "c1", "2021-01-05 10:00:00", "2021-01-10 10:00:00", "2021-01-10 00:00:00"),
    ("o1", "c1", "2021-01-05 10:00:00", "2021-01-10 10:00:00", "2021-01-10 00:00:00"),
    ("o2", "c2", "2021-03-01 00:00:00", "2021-03-04 12:00:00", "2021-03-03 00:00:00"),
    ("o3", "c3", "2021-01-20 00:00:00", None, "2021-02-01 00:00:00"),
    ("o4", "c9", "n/a", "2021-02-01 00:00:00", "2021-02-01 00:00:00"),
]
ITEMS = [("o1", "s1", 7.0, 3.0), ("o1", "s1", 7.0, 3.0), ("o3", "s1", 4.005, None)]
PAYMENTS = [("o1", 1, "credit_card", 10.0), ("o1", 1, "credit_card", 10.0), ("o2", 1, "voucher", NAN), ("o9", 1, "boleto", 5.0)]
CUSTOMERS = [("c1", "p1", 1, "RJ", 1), ("c2", "p1", 2, "RJ", 2), ("c3", "p2", 3, "RJ", 3), ("c1", "p7", 9, "XX", 4)]


@pytest.fixture()
def orders(spark):
    return spark.createDataFrame(
        ORDERS,
        "order_id string, customer_id string, order_purchase_timestamp string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string",
    )


@pytest.fixture()
def items(spark):
    return spark.createDataFrame(ITEMS, "order_id string, seller_id string, price double, freight_value double")


@pytest.fixture()
def payments(spark):
    return spark.createDataFrame(
        PAYMENTS, "order_id string, payment_sequential long, payment_type string, payment_value double"
    )


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame(
        CUSTOMERS,
        "customer_id string, customer_unique_id string, customer_zip_code_prefix long, customer_state string, _file_order int",
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_payments_pair_with_every_order_row(payments, orders):
    assert rows(insights.payment_monthly(payments, orders)) == [
        ("2021-01", "credit_card", 40.0, 4),
        ("2021-03", "voucher", 0.0, 1),
    ]


def test_reconciliation_keeps_orders_of_either_side(items, payments):
    assert sorted(rows(insights.payment_reconciliation(items, payments))) == [
        ("o1", 10.0, 10.0, 0.0),
        ("o2", None, 0.0, 0.0),
        ("o3", 4.005, None, -4.01),
        ("o9", None, 5.0, 5.0),
    ]


def test_late_orders_and_their_scores(spark, orders):
    reviews = spark.createDataFrame(
        [("r1", "o1", 4), ("r1", "o1", 4), ("r2", "o2", 1), ("r3", "o2", 2), ("r4", "o2", None)],
        "review_id string, order_id string, review_score long",
    )
    assert rows(insights.late_delivery_reviews(orders, reviews)) == [
        ("2021-01", 1, 0, None, 4.0),
        ("2021-03", 1, 1, 1.5, None),
    ]


def test_answer_delay_is_signed_and_counts_repeated_orders(spark, orders):
    reviews = spark.createDataFrame(
        [
            ("o1", "2021-02-01 00:00:00", "2021-02-02 12:00:00"),
            ("o2", "2021-03-10 00:00:00", "2021-03-09 00:00:00"),
            ("o2", "2021-03-10 00:00:00", None),
            ("o8", "2021-03-10 00:00:00", "2021-03-12 00:00:00"),
        ],
        "order_id string, review_creation_date string, review_answer_timestamp string",
    )
    assert rows(insights.review_answer_delay(reviews, orders)) == [("2021-01", 1.5, 2), ("2021-03", -1.0, 1), ("NaT", 2.0, 1)]


def test_cohorts_count_persons_once_a_month(orders, customers):
    assert rows(insights.customer_cohorts(orders, customers)) == [("2021-01", 0, 2, 1.0), ("2021-01", 2, 1, 0.5)]


def test_zip_places_take_exact_medians(spark):
    geoloc = spark.createDataFrame(
        [(1, 10.0, 20.0), (1, 20.0, NAN), (1, 40.0, 40.0), (1, 30.0, 30.0), (2, NAN, NAN)],
        "geolocation_zip_code_prefix long, geolocation_lat double, geolocation_lng double",
    )
    assert sorted(rows(insights.zip_places(geoloc))) == [(1, 4, 25.0, 30.0), (2, 1, None, None)]


def test_shipping_lane_over_a_quarter_of_the_globe(spark, items, orders, customers):
    sellers = spark.createDataFrame(
        [("s1", 1, "SP", 1)], "seller_id string, seller_zip_code_prefix long, seller_state string, _file_order int"
    )
    geoloc = spark.createDataFrame(
        [(1, 0.0, 0.0), (3, 0.0, 90.0)], "geolocation_zip_code_prefix long, geolocation_lat double, geolocation_lng double"
    )
    (lane,) = rows(insights.shipping_lanes(items, orders, customers, sellers, geoloc))
    assert lane[:3] == ("SP", "RJ", 2)
    assert lane[3] == pytest.approx(6371 * math.pi / 4)
    assert lane[4:] == (3.0, 5.0)


def test_only_text_of_the_given_layout_is_a_time(spark):
    texts = ["03/04/2021 10:05", " 03/04/2021 10:05", "3/4/2021 10:05", "31/02/2021 10:00", "2021-04-03 10:05:00", "03/04/2021 10:05\n", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = df.select("i", parse_layout("t", "dd/MM/yyyy HH:mm").cast("string").alias("t")).orderBy("i")
    assert [r["t"] for r in found.collect()] == ["2021-04-03 10:05:00"] + [None] * 6
    with pytest.raises(ValueError):
        parse_layout("t", "dd/MM HH:mm")


def test_a_hot_key_join_reads_the_big_side_once(spark):
    big = spark.range(3000).selectExpr("if(id % 3 = 0, 'hot', concat('k', id)) k", "id")
    small = spark.createDataFrame([("hot", 1), ("k1", 2)], "k string, v int")
    joined = split_join(big, small, "k", ["hot"], spread_by="id")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Range (") == 1
    assert sorted(r["v"] for r in joined.where("v is not null").collect()) == [1] * 1000 + [2]


def test_payouts_add_up_to_the_cent(spark, orders):
    """Three equal items share 10.00; free items share equally; unpaid items count with 0."""
    items = spark.createDataFrame(
        [("o1", 1, "a", 5.0, 0.0), ("o1", 2, "b", 5.0, None), ("o1", 3, "b", 4.0, 1.0), ("o1", 3, "b", 4.0, 1.0), ("o2", 1, "a", NAN, 0.0), ("o2", 2, "b", 0.0, 0.0), ("o8", 1, "a", 9.0, 1.0)],
        "order_id string, order_item_id long, seller_id string, price double, freight_value double",
    )
    paid = spark.createDataFrame([("o1", 1, 7.5), ("o1", 2, 2.5), ("o1", 2, 2.5), ("o2", 1, 0.05), ("o9", 1, 99.0)], "order_id string, payment_sequential long, payment_value double")
    assert sorted(rows(insights.seller_payouts(items, paid, orders))) == [
        ("a", "2021-01", 1, 3.34), ("a", "2021-03", 1, 0.03), ("a", "NaT", 1, 0.0), ("b", "2021-01", 2, 6.66), ("b", "2021-03", 1, 0.02)
    ]
