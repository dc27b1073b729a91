"""Distinct buyers, places nearby, changes between loads and records by order, each against a plain version."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from orderlake.operators.changes import changed_keys
from orderlake.plans import buyers, documents, jobs
from orderlake.plans import duckdb_sql as ref
from orderlake.plans.nearby import within_distance
from row_checks import duckdb_rows


def kilometres(a, b):
    (lat1, lng1), (lat2, lng2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("centre", [(0.0, 0.0), (-23.5, -46.6), (10.0, 180.0), (89.9, 0.0), (-90.0, 30.0)])
def test_pairs_within_a_distance(spark, centre):
    """Around cell borders, the 180th meridian and the poles."""
    rng = random.Random(5)
    near = lambda: (max(-90.0, min(90.0, centre[0] + rng.uniform(-1, 1))), (centre[1] + rng.uniform(-1, 1) * (180 if abs(centre[0]) > 89 else 1) + 180) % 360 - 180)
    a, b = [near() for _ in range(60)] + [centre], [near() for _ in range(60)] + [centre]
    left = spark.createDataFrame([(i, *p) for i, p in enumerate(a)], "i int, lat double, lng double")
    right = spark.createDataFrame([(j, *p) for j, p in enumerate(b)], "j int, lat double, lng double")
    pairs = within_distance(left, right, 50)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    found = {(r.i, r.j): r.km for r in pairs.collect()}
    expected = {(i, j): kilometres(p, q) for i, p in enumerate(a) for j, q in enumerate(b) if kilometres(p, q) <= 50}
    assert found.keys() == expected.keys() and (60, 60) in found
    assert all(abs(found[k] - expected[k]) < 1e-6 for k in found)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rolling_buyers_are_close(spark, sf001, odd, which):
    root = sf001 if which == "sf0.01" else odd
    exact = dict(duckdb_rows(root, ref.ROLLING_BUYERS_SQL)[1])
    found = {r.day: r.n_buyers for r in jobs.rolling_buyers(spark, root).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_any_period_from_daily_summaries(spark):
    """40,000 made-up persons, a third of whom buy on both days."""
    persons = spark.range(40_000)
    customers = persons.selectExpr("string(id) customer_id", "string(id) customer_unique_id", "id _file_order")
    second = persons.selectExpr("string(id) order_id", "string(id) customer_id", "'2021-01-02 10:00:00' order_purchase_timestamp")
    first = persons.where("id % 3 = 0").selectExpr("string(-id) order_id", "string(id) customer_id", "'2021-01-01 10:00:00' order_purchase_timestamp")
    daily = spark.createDataFrame(buyers.daily_buyers(first.union(second), customers).collect(), "day date, buyers binary")
    count = lambda a, b: buyers.buyers_between(daily, date(2021, 1, a), date(2021, 1, b)).first().n_buyers
    assert count(1, 1) == pytest.approx(13_334, rel=0.05)
    assert [count(1, 2), count(2, 9)] == pytest.approx([40_000, 40_000], rel=0.05)
    assert count(3, 9) == 0


def test_changes_between_loads(spark):
    old = [("same", 1), ("same", 2), ("more", 1), ("gone", None), ("new value", 1), ("null", None)]
    new = [("same", 2), ("same", 1), ("more", 1), ("more", 1), ("here", 1), ("here", 1), ("new value", None), ("null", None)]
    a, b = (spark.createDataFrame(rows, "k string, v int") for rows in (old, new))
    found = lambda x, y: {tuple(r) for r in changed_keys(x, y, "k").collect()}
    assert found(a, b) == {("more", "changed", 1, 2), ("gone", "deleted", 1, 0), ("here", "inserted", 0, 2), ("new value", "changed", 1, 1)}
    swap = {"inserted": "deleted", "deleted": "inserted"}
    assert found(b, a) == {(k, swap.get(c, c), n, o) for k, c, o, n in found(a, b)}
    assert found(a, a) == set()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_order_documents_hold_every_row_once(spark, sf0001, odd, which):
    root = sf0001 if which == "sf0.001" else odd
    found = jobs.order_documents(spark, root).collect()
    plain = lambda v: "NaN" if isinstance(v, float) and math.isnan(v) else v

    def rows(name):
        return {tuple((k, plain(v)) for k, v in r.items()) for r in pq.read_table(f"{root}/{name}.parquet").to_pylist()}

    orders = {dict(r)["order_id"] for r in rows("purchase_orders")}
    assert sorted(r.order_id for r in found) == sorted(orders)
    for name, table, fields in ("items", "order_items", documents.ITEM_FIELDS), ("payments", "order_pymts", documents.PAYMENT_FIELDS), ("reviews", "order_reviews", documents.REVIEW_FIELDS):
        expected = defaultdict(Counter)
        for r in map(dict, rows(table)):
            if r["order_id"] in orders:
                expected[r["order_id"]][tuple(r[f] for f in fields)] += 1
        listed = {r.order_id: [tuple(map(plain, x)) for x in r[name]] for r in found}
        assert {k: Counter(v) for k, v in listed.items() if v} == expected
        assert all([x[0] for x in v] == sorted(x[0] for x in v) for v in listed.values())


def test_joins_of_tables_stored_by_order_move_no_rows(spark, sf0001):
    jobs.order_documents(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("orders_by_order").join(spark.table("items_by_order"), "order_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
