"""Plan checks and invariants of the jobs.

The physical plans must stay inside Spark's engine and never pair rows
wholesale; results must not depend on how many partitions Spark uses.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from row_checks import assert_same_rows
from orderlake.plans import jobs

PLANNED = [
    jobs.fact_order_items,
    jobs.monthly_revenue,
    jobs.top_categories,
    jobs.delivery_metrics,
    jobs.reviews_monthly,
    jobs.monthly_top_categories,
    jobs.seller_revenue,
    jobs.first_order_per_customer,
    jobs.duplicate_keys,
    jobs.orphan_audit,
    jobs.column_null_profile,
    jobs.output_summary,
    jobs.approx_delivery_quantiles,
]

# Operators that would mean rows leave the JVM or pairs are enumerated.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plans_stay_in_the_engine(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for name in FORBIDDEN:
        assert name not in text, name


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.monthly_revenue(spark, sf0001))
    # The product attributes never reach the scan of the monthly revenue.
    assert "product_weight_g" not in text
    assert "customer_city" not in text


def test_results_do_not_depend_on_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                [
                    jobs.monthly_revenue(spark, odd).collect(),
                    jobs.top_categories(spark, odd).collect(),
                    jobs.dim_customers(spark, odd).collect(),
                    jobs.seller_revenue(spark, odd).collect(),
                ]
            )
        for other in results[1:]:
            for got, expected in zip(other, results[0]):
                assert_same_rows(got, expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_monthly_revenue_adds_up_to_the_fact(spark, odd):
    monthly = sum(r.revenue for r in jobs.monthly_revenue(spark, odd).collect())
    total = jobs.total_revenue(spark, odd).collect()[0].total_revenue
    fact_total = sum(r.item_total for r in jobs.fact_order_items(spark, odd).select("item_total").collect())
    assert abs(monthly - total) < 1e-6
    assert abs(fact_total - total) < 1e-6


def test_left_joins_to_unique_keys_keep_row_counts(spark, odd):
    orders = spark.read.parquet(f"{odd}/purchase_orders.parquet")
    assert jobs.orders_with_places(spark, odd).count() == orders.count()
