"""Each job against DuckDB SQL stating its result, over the sample sources and the odd copy.

The odd copy holds nulls, repeated rows and repeated keys, so it exercises
the keep-first rule, null keys, NaN money and junk timestamps.
"""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows, duckdb_rows
from orderlake.plans import jobs
from orderlake.plans import duckdb_sql as ref

CASES = [
    ("dim_customers", jobs.dim_customers, ref.DIM_CUSTOMERS_SQL, False),
    ("dim_sellers", jobs.dim_sellers, ref.DIM_SELLERS_SQL, False),
    ("dim_products", jobs.dim_products, ref.DIM_PRODUCTS_SQL, False),
    ("fact_order_items", jobs.fact_order_items, ref.FACT_ORDER_ITEMS_SQL, False),
    ("monthly_revenue", jobs.monthly_revenue, ref.MONTHLY_REVENUE_SQL, True),
    ("category_revenue", jobs.category_revenue, ref.CATEGORY_REVENUE_SQL, True),
    ("top_categories", jobs.top_categories, ref.TOP_CATEGORIES_SQL, True),
    ("top_category", jobs.top_category, ref.TOP_CATEGORY_SQL, True),
    ("total_revenue", jobs.total_revenue, ref.TOTAL_REVENUE_SQL, True),
    ("delivery_days_items", jobs.delivery_days_items, ref.DELIVERY_DAYS_ITEMS_SQL, False),
    ("delivery_metrics", jobs.delivery_metrics, ref.DELIVERY_METRICS_SQL, True),
    ("mean_delivery", jobs.mean_delivery, ref.MEAN_DELIVERY_SQL, True),
    ("reviews_monthly", jobs.reviews_monthly, ref.REVIEWS_MONTHLY_SQL, True),
    ("monthly_revenue_by_state", jobs.monthly_revenue_by_state, ref.MONTHLY_REVENUE_BY_STATE_SQL, True),
    ("monthly_revenue_by_category", jobs.monthly_revenue_by_category, ref.MONTHLY_REVENUE_BY_CATEGORY_SQL, True),
    ("monthly_top_categories", jobs.monthly_top_categories, ref.MONTHLY_TOP_CATEGORIES_SQL, True),
    ("seller_revenue", jobs.seller_revenue, ref.SELLER_REVENUE_SQL, True),
    ("seller_monthly_revenue", jobs.seller_monthly_revenue, ref.SELLER_MONTHLY_REVENUE_SQL, True),
    ("delivery_metrics_by_state", jobs.delivery_metrics_by_state, ref.DELIVERY_METRICS_BY_STATE_SQL, True),
    ("delivery_metrics_by_seller", jobs.delivery_metrics_by_seller, ref.DELIVERY_METRICS_BY_SELLER_SQL, True),
    ("reviews_by_state", jobs.reviews_by_state, ref.REVIEWS_BY_STATE_SQL, True),
    ("catalog_load", jobs.catalog_load, ref.CATALOG_LOAD_SQL, False),
    ("source_profile", jobs.source_profile, ref.SOURCE_PROFILE_SQL, False),
    ("column_null_profile", jobs.column_null_profile, ref.COLUMN_NULL_PROFILE_SQL, False),
    ("timestamp_audit", jobs.timestamp_audit, ref.TIMESTAMP_AUDIT_SQL, False),
    ("infer_types", jobs.infer_types, ref.INFER_TYPES_SQL, False),
    ("dedup_keep_first", jobs.dedup_keep_first, ref.DEDUP_KEEP_FIRST_SQL, False),
    ("dedup_full_row", jobs.dedup_full_row, ref.DEDUP_FULL_ROW_SQL, False),
    ("coerce_timestamps", jobs.coerce_timestamps, ref.COERCE_TIMESTAMPS_SQL, False),
    ("duplicate_keys", jobs.duplicate_keys, ref.DUPLICATE_KEYS_SQL, False),
    ("dedup_audit", jobs.dedup_audit, ref.DEDUP_AUDIT_SQL, False),
    ("orphan_audit", jobs.orphan_audit, ref.ORPHAN_AUDIT_SQL, False),
    ("category_translation_coverage", jobs.category_translation_coverage, ref.CATEGORY_TRANSLATION_COVERAGE_SQL, True),
    ("first_order_per_customer", jobs.first_order_per_customer, ref.FIRST_ORDER_PER_CUSTOMER_SQL, False),
    ("output_summary", jobs.output_summary, ref.OUTPUT_SUMMARY_SQL, False),
    ("drop_index", jobs.drop_index, ref.DROP_INDEX_SQL, False),
    ("customer_places", jobs.customer_places, ref.CUSTOMER_PLACES_SQL, False),
    ("items_with_totals", jobs.items_with_totals, ref.ITEMS_WITH_TOTALS_SQL, False),
    ("orders_with_month", jobs.orders_with_month, ref.ORDERS_WITH_MONTH_SQL, False),
    ("orders_delivery_days", jobs.orders_delivery_days, ref.ORDERS_DELIVERY_DAYS_SQL, False),
    ("delivered_items", jobs.delivered_items, ref.DELIVERED_ITEMS_SQL, False),
    ("items_with_orders", jobs.items_with_orders, ref.ITEMS_ORDERS_PAIRS_SQL, False),
    ("orders_with_places", jobs.orders_with_places, ref.ORDERS_WITH_PLACES_SQL, False),
    ("items_with_categories", jobs.items_with_categories, ref.ITEMS_WITH_CATEGORIES_SQL, False),
    ("reviews_with_month", jobs.reviews_with_month, ref.REVIEWS_WITH_MONTH_SQL, False),
    ("previous_prices", jobs.previous_prices, ref.PREVIOUS_PRICES_SQL, False),
    ("customer_address_history", jobs.customer_address_history, ref.CUSTOMER_ADDRESS_HISTORY_SQL, False),
    ("seller_payouts", jobs.seller_payouts, ref.SELLER_PAYOUTS_SQL, False),
    ("orders_in_transit", jobs.orders_in_transit, ref.ORDERS_IN_TRANSIT_SQL, False),
    ("purchase_funnel", jobs.purchase_funnel, ref.PURCHASE_FUNNEL_SQL, True),
    ("buyer_subtotals", jobs.buyer_subtotals, ref.BUYER_SUBTOTALS_SQL, False),
    ("nearby_sellers", jobs.nearby_sellers, ref.NEARBY_SELLERS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_duckdb_sql(spark, sf001, odd, name, job, sql, ordered, which):
    root = sf001 if which == "sf0.01" else odd
    df = job(spark, root)
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=ordered)
