"""Approximate queries against exact answers computed independently."""

from __future__ import annotations

from row_checks import duckdb_rows
from orderlake.plans import jobs
from orderlake.plans.duckdb_sql import DELIVERY_DAYS_ITEMS_SQL, STAR_CTES, _ts


def test_distinct_buyers_within_five_percent(spark, sf001, odd):
    for root in (sf001, odd):
        got = {r.year_month: r.n_customers for r in jobs.approx_distinct_customers_monthly(spark, root).collect()}
        _, exact = duckdb_rows(
            root,
            STAR_CTES
            + f"""SELECT coalesce(strftime({_ts('o.order_purchase_timestamp')}, '%Y-%m'), 'NaT') AS ym,
                         count(DISTINCT c.customer_unique_id)
                  FROM purchase_orders o JOIN dim_customers c ON o.customer_id = c.customer_id GROUP BY 1""",
        )
        exact = dict(exact)
        assert set(got) == set(exact)
        for month, n in exact.items():
            assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_delivery_quantiles_within_rank_bound(spark, sf001):
    got = {r.year_month: r for r in jobs.approx_delivery_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, DELIVERY_DAYS_ITEMS_SQL)
    by_month: dict[str, list[float]] = {}
    for _, _, month, days in rows:
        by_month.setdefault(month, []).append(days)
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month].n_items == n
        slack = max(1, int(0.01 * n))
        for q, value in ((0.5, got[month].p50), (0.9, got[month].p90)):
            lo = sum(v < value for v in values)
            hi = sum(v <= value for v in values)
            target = q * n
            assert lo - slack <= target <= hi + slack, (month, q, value, lo, hi, target)
