"""Steps along an order of time against plain loops, with one very busy key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderlake.operators.slices import in_slices, with_latest_before, with_running_total
from orderlake.plans import timelines

DAY = datetime(2021, 3, 1)


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Small tables would otherwise be joined into one slice."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def busy_rows():
    """Half of all rows have one key; times and values tie."""
    rng = random.Random(1)
    keys = ["busy"] * 5 + ["a", "b", "c", None, "d"]
    return [(i, rng.choice(keys), rng.randrange(400), rng.choice([None, 1, 2, 3])) for i in range(2000)]


def test_latest_before_equals_a_loop(spark):
    rows = busy_rows()
    df = spark.createDataFrame(rows, "id int, k string, at long, v int").repartition(5)
    assert in_slices(df, "k", "at").where("k = 'busy'").select("_slice").distinct().count() > 1
    found = {r.id: r.before for r in with_latest_before(df, "k", "at", F.col("v"), "before").collect()}
    for i, key, at, _ in rows:
        earlier = [(a, v) for _, k, a, v in rows if k == key and a < at and v is not None]
        assert found[i] == (max(earlier)[1] if earlier else None)


def test_running_total_equals_a_sum_and_has_no_window_over_everything(spark):
    rows = [(i, random.Random(i).randrange(-5, 6)) for i in range(0, 3000, 3)]
    total = with_running_total(spark.createDataFrame(rows, "at long, change long").repartition(6), "at", "change", "total")
    assert "SinglePartition" not in total._jdf.queryExecution().executedPlan().toString()
    found = {r["at"]: r.total for r in total.collect()}
    assert found == {at: sum(c for a, c in rows if a <= at) for at, _ in rows}
    assert with_running_total(spark.createDataFrame([], "at long, change long"), "at", "change", "total").count() == 0


def test_previous_prices_break_ties_by_order_and_item(spark):
    orders = spark.createDataFrame(
        [("o1", "2021-01-01 00:00:00"), ("o2", "2021-01-01 00:00:00"), ("o3", "2021-01-02 00:00:00"), ("o3", "2021-01-02 00:00:00"), ("o4", "n/a")],
        "order_id string, order_purchase_timestamp string",
    )
    items = spark.createDataFrame(
        [("o1", 1, "p", 1.0), ("o2", 1, "p", 2.0), ("o2", 2, "p", 3.0), ("o2", 3, "p", float("nan")), ("o3", 1, "p", 4.0), ("o3", 1, "p", 4.0), ("o4", 1, "p", 5.0), ("o3", 2, None, 6.0)],
        "order_id string, order_item_id long, product_id string, price double",
    )
    found = timelines.previous_prices(items, orders).orderBy("order_id", "order_item_id").collect()
    assert [(r.order_id, r.order_item_id, r.price, r.previous_price) for r in found] == [
        ("o1", 1, 1.0, None), ("o2", 1, 2.0, None), ("o2", 2, 3.0, None), ("o2", 3, None, None), ("o3", 1, 4.0, 3.0)
    ]


def test_funnel_of_a_very_active_user_equals_a_loop(spark):
    """Made-up events: one user has most of them, and many fall on the same second or exactly a day apart."""
    rng = random.Random(3)
    rows = [(i, DAY + timedelta(hours=rng.randrange(0, 400), seconds=rng.randrange(2)), rng.choice([1, 1, 1, 2, 3, None]), rng.choice(["view", "click", "purchase", "error", None])) for i in range(700)]
    rows += rows[:20] + [(-1, None, 1, "view")]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string")
    steps = {r for r in rows if None not in r}
    limit = timedelta(hours=24)
    expected: dict = {}
    for _, at, user, kind in steps:
        if kind == "view":
            clicks = [t for _, t, u, k in steps if u == user and k == "click" and at < t <= at + limit]
            bought = any(u == user and k == "purchase" and min(clicks) < t <= at + limit for _, t, u, k in steps) if clicks else False
            day = expected.setdefault(at.date(), [0, 0, 0])
            day[0], day[1], day[2] = day[0] + 1, day[1] + bool(clicks), day[2] + bought
    assert {r.day: [r.n_views, r.n_clicked, r.n_purchased] for r in timelines.purchase_funnel(df).collect()} == expected


def test_someone_who_moves_back_gets_a_new_period(spark):
    homes = [("c1", "p", 1, "Rio", "RJ"), ("c2", "p", 1, "RIO", "RJ"), ("c3", "p", None, "X", "SP"), ("c4", "p", 1, "Rio", "RJ"), ("c5", "q", 2, "Y", None)]
    customers = spark.createDataFrame([(*h, i) for i, h in enumerate(homes)], "customer_id string, customer_unique_id string, customer_zip_code_prefix long, customer_city string, customer_state string, _file_order int")
    sold = [("c1", 1), ("c2", 2), ("c3", 3), ("c3", 4), ("c4", 5), ("c5", 1), (None, 1), ("c9", 1)]
    orders = [(f"o{i}", c, f"2021-01-0{day} 00:00:00") for i, (c, day) in enumerate(sold)] + [("o0", "c1", "2021-01-01 00:00:00"), ("a", "c3", "2021-01-05 00:00:00"), ("b", "c1", "n/a")]
    found = timelines.address_history(spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp string"), customers)
    day = lambda t: t and t.day
    assert sorted((r.customer_unique_id, day(r.valid_from), day(r.valid_to), r.customer_city, r.n_orders) for r in found.collect()) == [
        ("p", 1, 3, "Rio", 2), ("p", 3, 5, "X", 2), ("p", 5, None, "Rio", 1), ("q", 1, None, "Y", 1)
    ]
