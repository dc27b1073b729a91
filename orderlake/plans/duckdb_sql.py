"""DuckDB SQL stating what each job returns, used to test the jobs.

Each constant states what one job returns, over views named after the sources
(``customers``, ``purchase_orders``, ``order_items``, ...). They are written
independently of the Spark plans: straightforward SQL with window functions
for "first row in file order" (a view over a Parquet file yields its rows in
file order, so ``row_number() OVER ()`` numbers them in that order).
"""

from __future__ import annotations


def _ts(col: str) -> str:
    """Timestamp text to TIMESTAMP; other layouts and impossible dates to NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, "
        r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') "
        f"THEN TRY_CAST({col} AS TIMESTAMP) END"
    )


def _cents(col: str) -> str:
    """Money as whole cents, NaN and NULL counted as 0."""
    return f"coalesce(CAST(round((CASE WHEN isnan({col}) THEN NULL ELSE {col} END) * 100) AS BIGINT), 0)"


def _money(col: str) -> str:
    """Exact sum of a two-decimal money column."""
    return f"(sum(CAST(round({col} * 100) AS BIGINT)) / 100.0)"


def _first(source: str, key: str) -> str:
    return (
        f"SELECT * EXCLUDE (_pos, _rk) FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _pos) AS _rk "
        f"FROM (SELECT *, row_number() OVER () AS _pos FROM {source})) WHERE _rk = 1"
    )


# Common table expressions building the dimensions and the item fact.
STAR_CTES = f"""
WITH
dim_customers AS ({_first('customers', 'customer_id')}),
dim_sellers AS ({_first('sellers', 'seller_id')}),
dim_products AS (
  SELECT p.*, t.product_category_name_english
  FROM ({_first('products', 'product_id')}) p
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
fact AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id,
         {_ts('i.shipping_limit_date')} AS shipping_limit_date,
         i.price, i.freight_value,
         ({_cents('i.price')} + {_cents('i.freight_value')}) / 100.0 AS item_total,
         o.customer_id, o.order_status,
         {_ts('o.order_purchase_timestamp')} AS order_purchase_timestamp,
         o.order_approved_at,
         {_ts('o.order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {_ts('o.order_delivered_customer_date')} AS order_delivered_customer_date,
         {_ts('o.order_estimated_delivery_date')} AS order_estimated_delivery_date,
         c.customer_city, c.customer_state,
         p.product_category_name, p.product_category_name_english,
         coalesce(strftime({_ts('o.order_purchase_timestamp')}, '%Y-%m'), 'NaT') AS year_month
  FROM order_items i
  JOIN purchase_orders o ON i.order_id = o.order_id
  LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
  LEFT JOIN dim_products p ON i.product_id = p.product_id
),
delivered AS (
  SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0
            AS delivery_days
  FROM fact
  WHERE order_delivered_customer_date IS NOT NULL
    AND (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0
        BETWEEN 0 AND 365
),
reviews_m AS (
  SELECT r.*, coalesce(strftime({_ts('o.order_purchase_timestamp')}, '%Y-%m'), 'NaT') AS year_month
  FROM order_reviews r LEFT JOIN purchase_orders o ON r.order_id = o.order_id
)
"""

DIM_CUSTOMERS_SQL = STAR_CTES + "SELECT * FROM dim_customers"

DIM_SELLERS_SQL = STAR_CTES + "SELECT * FROM dim_sellers"

DIM_PRODUCTS_SQL = STAR_CTES + "SELECT * FROM dim_products"

FACT_ORDER_ITEMS_SQL = STAR_CTES + "SELECT * FROM fact"

MONTHLY_REVENUE_SQL = STAR_CTES + f"""
SELECT year_month, {_money('item_total')} AS revenue FROM fact GROUP BY year_month ORDER BY year_month
"""

CATEGORY_REVENUE_SQL = STAR_CTES + f"""
SELECT product_category_name_english AS product_category, {_money('item_total')} AS revenue, count(*) AS n_items
FROM fact WHERE product_category_name_english IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC, product_category
"""

TOP_CATEGORIES_SQL = STAR_CTES + f"""
SELECT product_category_name_english AS product_category, {_money('item_total')} AS revenue
FROM fact WHERE product_category_name_english IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC, product_category LIMIT 10
"""

TOP_CATEGORY_SQL = STAR_CTES + f"""
SELECT t.product_category, t.revenue FROM (SELECT 1) one LEFT JOIN (
  SELECT product_category_name_english AS product_category, {_money('item_total')} AS revenue
  FROM fact WHERE product_category_name_english IS NOT NULL
  GROUP BY 1 ORDER BY revenue DESC, product_category LIMIT 1) t ON TRUE
"""

TOTAL_REVENUE_SQL = STAR_CTES + f"""
SELECT coalesce({_money('item_total')}, 0) AS total_revenue FROM fact
"""

DELIVERY_DAYS_ITEMS_SQL = STAR_CTES + f"""
SELECT order_id, order_item_id, year_month, delivery_days FROM delivered
"""

DELIVERY_METRICS_SQL = STAR_CTES + f"""
SELECT year_month, avg(delivery_days) AS avg_delivery_days FROM delivered GROUP BY year_month ORDER BY year_month
"""

MEAN_DELIVERY_SQL = STAR_CTES + f"""
SELECT avg(avg_delivery_days) AS mean_delivery_days FROM (
  SELECT year_month, avg(delivery_days) AS avg_delivery_days FROM delivered GROUP BY year_month)
"""

REVIEWS_MONTHLY_SQL = STAR_CTES + f"""
SELECT year_month, avg(review_score) AS avg_review_score FROM reviews_m GROUP BY year_month ORDER BY year_month
"""

MONTHLY_REVENUE_BY_STATE_SQL = STAR_CTES + f"""
SELECT year_month, customer_state, {_money('item_total')} AS revenue
FROM fact WHERE customer_state IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = STAR_CTES + f"""
SELECT year_month, product_category_name_english AS product_category, {_money('item_total')} AS revenue,
       count(*) AS n_items
FROM fact WHERE product_category_name_english IS NOT NULL
GROUP BY 1, 2 ORDER BY year_month, revenue DESC, product_category
"""

MONTHLY_TOP_CATEGORIES_SQL = STAR_CTES + f"""
SELECT year_month, category_rank, product_category, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year_month ORDER BY revenue DESC, product_category) AS INTEGER)
            AS category_rank
  FROM (SELECT year_month, product_category_name_english AS product_category, {_money('item_total')} AS revenue
        FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 1, 2))
WHERE category_rank <= 3 ORDER BY year_month, category_rank
"""

SELLER_REVENUE_SQL = STAR_CTES + f"""
SELECT seller_id, {_money('item_total')} AS revenue, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
       {_money('item_total')} / nullif((SELECT {_money('item_total')} FROM fact), 0) AS share
FROM fact GROUP BY seller_id ORDER BY revenue DESC, seller_id
"""

SELLER_MONTHLY_REVENUE_SQL = STAR_CTES + f"""
SELECT seller_id, year_month, {_money('item_total')} AS revenue, count(*) AS n_items
FROM fact GROUP BY 1, 2 ORDER BY 1, 2
"""

DELIVERY_METRICS_BY_STATE_SQL = STAR_CTES + f"""
SELECT year_month, customer_state, avg(delivery_days) AS avg_delivery_days, count(*) AS n_items
FROM delivered WHERE customer_state IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

DELIVERY_METRICS_BY_SELLER_SQL = STAR_CTES + f"""
SELECT seller_id, avg(delivery_days) AS avg_delivery_days, count(*) AS n_items
FROM delivered GROUP BY 1 ORDER BY 1
"""

REVIEWS_BY_STATE_SQL = STAR_CTES + f"""
SELECT c.customer_state, avg(r.review_score) AS avg_review_score, count(*) AS n_reviews
FROM order_reviews r
JOIN purchase_orders o ON r.order_id = o.order_id
JOIN dim_customers c ON o.customer_id = c.customer_id
WHERE c.customer_state IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


# Columns of the nine sources as stored, with their types ("s" text, "i"
# integer, "d" double), for the queries that go through every column.
SOURCE_COLUMNS = {
    "customers": [("customer_id", "s"), ("customer_unique_id", "s"), ("customer_zip_code_prefix", "i"),
                  ("customer_city", "s"), ("customer_state", "s")],
    "purchase_orders": [("order_id", "s"), ("customer_id", "s"), ("order_status", "s"),
                        ("order_purchase_timestamp", "s"), ("order_approved_at", "s"),
                        ("order_delivered_carrier_date", "s"), ("order_delivered_customer_date", "s"),
                        ("order_estimated_delivery_date", "s")],
    "geoloc": [("geolocation_zip_code_prefix", "i"), ("geolocation_lat", "d"), ("geolocation_lng", "d"),
               ("geolocation_city", "s"), ("geolocation_state", "s")],
    "products": [("product_id", "s"), ("product_category_name", "s"), ("product_name_length", "s"),
                 ("product_description_length", "s"), ("product_photos_qty", "s"), ("product_weight_g", "s"),
                 ("product_length_cm", "s"), ("product_height_cm", "s"), ("product_width_cm", "s")],
    "sellers": [("seller_id", "s"), ("seller_zip_code_prefix", "i"), ("seller_city", "s"), ("seller_state", "s")],
    "category_translation": [("index", "i"), ("product_category_name", "s"), ("product_category_name_english", "s")],
    "order_items": [("order_id", "s"), ("order_item_id", "i"), ("product_id", "s"), ("seller_id", "s"),
                    ("shipping_limit_date", "s"), ("price", "d"), ("freight_value", "d")],
    "order_pymts": [("order_id", "s"), ("payment_sequential", "i"), ("payment_type", "s"),
                    ("payment_installments", "i"), ("payment_value", "d")],
    "order_reviews": [("review_id", "s"), ("order_id", "s"), ("review_score", "i"), ("review_comment_title", "s"),
                      ("review_comment_message", "s"), ("review_creation_date", "s"),
                      ("review_answer_timestamp", "s")],
}


def _is_time(name: str) -> bool:
    return "date" in name.lower() or "time" in name.lower()


def _missing(col: str, kind: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if kind == "d" else f"({col} IS NULL)"


def _loaded(table: str) -> list[tuple[str, str]]:
    return [(c, k) for c, k in SOURCE_COLUMNS[table] if c != "index"]


CATALOG_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, CAST({len(_loaded(t))} AS BIGINT) AS n_columns FROM {t}"
    for t in SOURCE_COLUMNS
)

SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, CAST({len(_loaded(t))} AS BIGINT) AS n_columns, "
    "CAST(" + " + ".join(
        f"count(*) FILTER (WHERE {_ts(c) + ' IS NULL' if _is_time(c) and k == 's' else _missing(c, k)})"
        for c, k in _loaded(t)
    ) + f" AS BIGINT) AS n_missing FROM {t}"
    for t in SOURCE_COLUMNS
)

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {_missing(c, k)}) AS n_null, "
    f"count(DISTINCT {c}) FILTER (WHERE NOT {_missing(c, k)}) AS n_distinct FROM {t}"
    for t in SOURCE_COLUMNS
    for c, k in SOURCE_COLUMNS[t]
)

TIMESTAMP_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_ts(c)} IS NULL) AS n_unparseable, "
    f"min({_ts(c)}) AS min_value, max({_ts(c)}) AS max_value FROM {t}"
    for t in ("purchase_orders", "order_items", "order_reviews")
    for c, k in SOURCE_COLUMNS[t]
    if _is_time(c)
)

_NULL_TOKENS = ", ".join(
    "'" + tok.replace("'", "''") + "'"
    for tok in ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
)


def _verdict(table: str, col: str) -> str:
    v = f"(CASE WHEN {col} IN ({_NULL_TOKENS}) THEN NULL ELSE {col} END)"
    int_ok = f"(regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL)"
    dbl_ok = (f"(regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
              f"AND TRY_CAST({v} AS DOUBLE) IS NOT NULL)")
    bool_ok = f"({v} IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE'))"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CASE "
        f"WHEN count({v}) = 0 THEN 'string' "
        f"WHEN bool_and({v} IS NULL OR {int_ok}) THEN 'bigint' "
        f"WHEN bool_and({v} IS NULL OR {dbl_ok}) THEN 'double' "
        f"WHEN bool_and({v} IS NULL OR {bool_ok}) THEN 'boolean' "
        f"ELSE 'string' END AS inferred_type FROM {table}"
    )


INFER_TYPES_SQL = "\nUNION ALL\n".join(
    _verdict(t, c) for t in SOURCE_COLUMNS for c, k in _loaded(t) if k == "s"
)

DEDUP_KEEP_FIRST_SQL = _first("order_reviews", "order_id")

DEDUP_FULL_ROW_SQL = "SELECT DISTINCT * FROM purchase_orders"

COERCE_TIMESTAMPS_SQL = "SELECT " + ", ".join(
    f"{_ts(c)} AS {c}" if _is_time(c) else c for c, _ in SOURCE_COLUMNS["purchase_orders"]
) + " FROM purchase_orders"

_KEYED = (("customers", "customer_id"), ("sellers", "seller_id"), ("products", "product_id"),
          ("purchase_orders", "order_id"), ("order_reviews", "review_id"))

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(n.{k} AS VARCHAR) AS key_value, n.n_rows, v.n_versions FROM "
    f"(SELECT {k}, count(*) AS n_rows FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2) n "
    f"JOIN (SELECT {k}, count(*) AS n_versions FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k}) v ON n.{k} = v.{k}"
    for t, k in _KEYED
)

DEDUP_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS rows_before, "
    f"count(DISTINCT {k}) + CASE WHEN count(*) FILTER (WHERE {k} IS NULL) > 0 THEN 1 ELSE 0 END AS rows_after, "
    f"count(*) - count(DISTINCT {k}) - CASE WHEN count(*) FILTER (WHERE {k} IS NULL) > 0 THEN 1 ELSE 0 END "
    f"AS rows_removed FROM {t}"
    for t, k in _KEYED[:3]
)


def _orphans(name: str, table: str, key: str, ref: str, ref_key: str) -> str:
    return (
        f"SELECT '{name}' AS check_name, count(*) AS n_rows FROM {table} x "
        f"WHERE NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{ref_key} = x.{key})"
    )


ORPHAN_AUDIT_SQL = "\nUNION ALL\n".join([
    _orphans("items_without_order", "order_items", "order_id", "purchase_orders", "order_id"),
    _orphans("orders_without_items", "purchase_orders", "order_id", "order_items", "order_id"),
    _orphans("reviews_without_order", "order_reviews", "order_id", "purchase_orders", "order_id"),
    _orphans("orders_without_customer", "purchase_orders", "customer_id", "customers", "customer_id"),
    _orphans("items_without_product", "order_items", "product_id", "products", "product_id"),
    _orphans("items_without_seller", "order_items", "seller_id", "sellers", "seller_id"),
    _orphans("products_without_translation", "products", "product_category_name", "category_translation",
             "product_category_name"),
])

CATEGORY_TRANSLATION_COVERAGE_SQL = STAR_CTES + """
SELECT p.product_category_name, count(*) AS n_products,
       coalesce(max(t.n_english), 0) AS n_english
FROM (SELECT DISTINCT product_id, product_category_name FROM (""" + _first("products", "product_id") + """)) p
LEFT JOIN (SELECT product_category_name, count(*) AS n_english FROM category_translation GROUP BY 1) t
  ON p.product_category_name = t.product_category_name
WHERE p.product_category_name IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

FIRST_ORDER_PER_CUSTOMER_SQL = STAR_CTES + f""",
kept AS (
  SELECT o.order_id, c.customer_unique_id, {_ts('o.order_purchase_timestamp')} AS t
  FROM purchase_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
  WHERE {_ts('o.order_purchase_timestamp')} IS NOT NULL
)
SELECT f.customer_unique_id, f.order_id AS first_order_id, f.t AS first_purchase, n.n_orders
FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY t, order_id) AS rk FROM kept) f
JOIN (SELECT customer_unique_id, count(DISTINCT order_id) AS n_orders FROM kept GROUP BY 1) n
  ON f.customer_unique_id = n.customer_unique_id
WHERE f.rk = 1
"""

OUTPUT_SUMMARY_SQL = STAR_CTES + f""",
monthly AS (SELECT year_month, {_money('item_total')} AS revenue FROM fact GROUP BY 1),
cats AS (SELECT product_category_name_english AS product_category, {_money('item_total')} AS revenue
         FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 1
         ORDER BY revenue DESC, product_category LIMIT 10),
delivery AS (SELECT year_month, avg(delivery_days) AS avg_delivery_days FROM delivered GROUP BY 1),
reviews AS (SELECT year_month FROM reviews_m GROUP BY 1)
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS n_rows,
       CAST(NULL AS DOUBLE) AS total_revenue, CAST(NULL AS VARCHAR) AS top_category,
       CAST(NULL AS DOUBLE) AS mean_delivery_days
UNION ALL SELECT 'dim_sellers', (SELECT count(*) FROM dim_sellers), NULL, NULL, NULL
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products), NULL, NULL, NULL
UNION ALL SELECT 'fact_order_items', (SELECT count(*) FROM fact), NULL, NULL, NULL
UNION ALL SELECT 'monthly_revenue', (SELECT count(*) FROM monthly),
                 (SELECT coalesce({_money('revenue')}, 0) FROM monthly), NULL, NULL
UNION ALL SELECT 'top_categories', (SELECT count(*) FROM cats), NULL,
                 (SELECT product_category FROM cats ORDER BY revenue DESC, product_category LIMIT 1), NULL
UNION ALL SELECT 'delivery_metrics', (SELECT count(*) FROM delivery), NULL, NULL,
                 (SELECT avg(avg_delivery_days) FROM delivery)
UNION ALL SELECT 'reviews_monthly', (SELECT count(*) FROM reviews), NULL, NULL, NULL
"""

ITEMS_ORDERS_PAIRS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
       o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date
FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id
"""

DROP_INDEX_SQL = "SELECT product_category_name, product_category_name_english FROM category_translation"

CUSTOMER_PLACES_SQL = STAR_CTES + "SELECT customer_id, customer_city, customer_state FROM dim_customers"

ITEMS_WITH_TOTALS_SQL = f"""
SELECT *, ({_cents('price')} + {_cents('freight_value')}) / 100.0 AS item_total FROM order_items
"""

ORDERS_WITH_MONTH_SQL = f"""
SELECT *, coalesce(strftime({_ts('order_purchase_timestamp')}, '%Y-%m'), 'NaT') AS year_month FROM purchase_orders
"""

ORDERS_DELIVERY_DAYS_SQL = f"""
SELECT order_id, (epoch_us({_ts('order_delivered_customer_date')}) - epoch_us({_ts('order_purchase_timestamp')}))
                 / 86400000000.0 AS delivery_days
FROM purchase_orders
"""

ORDERS_WITH_PLACES_SQL = STAR_CTES + """
SELECT o.*, c.customer_city, c.customer_state
FROM purchase_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
"""

ITEMS_WITH_CATEGORIES_SQL = STAR_CTES + """
SELECT i.*, p.product_category_name, p.product_category_name_english
FROM order_items i LEFT JOIN dim_products p ON i.product_id = p.product_id
"""

DELIVERED_ITEMS_SQL = STAR_CTES + "SELECT * FROM fact WHERE order_delivered_customer_date IS NOT NULL"

REVIEWS_WITH_MONTH_SQL = f"""
SELECT r.*, coalesce(strftime({_ts('o.order_purchase_timestamp')}, '%Y-%m'), 'NaT') AS year_month
FROM order_reviews r LEFT JOIN purchase_orders o ON r.order_id = o.order_id
"""

PREVIOUS_PRICES_SQL = f"""
WITH sold AS (
  SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, o.sold_at,
         CASE WHEN isnan(i.price) THEN NULL ELSE i.price END AS price
  FROM order_items i
  JOIN (SELECT order_id, {_ts('order_purchase_timestamp')} AS sold_at FROM purchase_orders) o ON i.order_id = o.order_id
  WHERE i.product_id IS NOT NULL AND o.sold_at IS NOT NULL
), ranked AS (
  SELECT s.*, p.sold_at AS previous_sold_at, p.price AS previous_price,
         row_number() OVER (PARTITION BY s.order_id, s.order_item_id
                            ORDER BY p.sold_at DESC NULLS LAST, p.order_id DESC, p.order_item_id DESC) AS rk
  FROM sold s LEFT JOIN sold p ON p.product_id = s.product_id AND p.price IS NOT NULL AND p.sold_at < s.sold_at
)
SELECT order_id, order_item_id, product_id, sold_at, price, previous_sold_at, previous_price FROM ranked WHERE rk = 1
"""

ORDERS_IN_TRANSIT_SQL = f"""
WITH carried AS (
  SELECT * FROM (
    SELECT DISTINCT order_id, {_ts('order_delivered_carrier_date')} AS s, {_ts('order_delivered_customer_date')} AS e
    FROM purchase_orders)
  WHERE s IS NOT NULL AND (e IS NULL OR e > s)
), moments AS (SELECT s AS moment FROM carried UNION SELECT e FROM carried WHERE e IS NOT NULL)
SELECT moment,
       (SELECT count(*) FROM carried WHERE s = moment) AS n_started,
       (SELECT count(*) FROM carried WHERE e = moment) AS n_ended,
       (SELECT count(*) FROM carried WHERE s <= moment AND (e IS NULL OR e > moment)) AS n_in_transit
FROM moments
"""

PURCHASE_FUNNEL_SQL = """
WITH steps AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
views AS (SELECT row_number() OVER () AS v, user_id, ts FROM steps WHERE event_type = 'view'),
clicked AS (
  SELECT v, v.user_id, v.ts, c.ts AS clicked_at
  FROM views v JOIN steps c ON c.user_id = v.user_id AND c.event_type = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
), bought AS (
  SELECT DISTINCT v
  FROM clicked c JOIN steps p ON p.user_id = c.user_id AND p.event_type = 'purchase'
       AND p.ts > c.clicked_at AND p.ts <= c.ts + INTERVAL 24 HOUR
)
SELECT ts::DATE AS day, count(*) AS n_views,
       count(*) FILTER (WHERE v IN (SELECT v FROM clicked)) AS n_clicked,
       count(*) FILTER (WHERE v IN (SELECT v FROM bought)) AS n_purchased
FROM views GROUP BY 1 ORDER BY 1
"""

BUYER_SUBTOTALS_SQL = STAR_CTES + """
, bought AS (
  SELECT f.year_month, f.customer_state, f.product_category_name_english AS product_category, c.customer_unique_id, f.order_id
  FROM fact f JOIN dim_customers c ON f.customer_id = c.customer_id
)
SELECT concat_ws(',', CASE WHEN grouping(year_month) = 0 THEN 'year_month' END,
                      CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
                      CASE WHEN grouping(product_category) = 0 THEN 'product_category' END) AS grouped_by,
       year_month, customer_state, product_category,
       count(DISTINCT customer_unique_id) AS n_buyers, count(DISTINCT order_id) AS n_orders
FROM bought GROUP BY CUBE (year_month, customer_state, product_category)
"""

# Exact counts, which the estimates of the job come near.
ROLLING_BUYERS_SQL = STAR_CTES + f"""
, days AS (
  SELECT DISTINCT {_ts('o.order_purchase_timestamp')}::DATE AS day, c.customer_unique_id AS person
  FROM purchase_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
  WHERE {_ts('o.order_purchase_timestamp')} IS NOT NULL
)
SELECT d.day, count(DISTINCT p.person)::DOUBLE AS n_buyers
FROM (SELECT DISTINCT day FROM days) d JOIN days p ON p.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day ORDER BY d.day
"""

NEARBY_SELLERS_SQL = STAR_CTES + """
, places AS (
  SELECT geolocation_zip_code_prefix AS zip,
         median(CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END) AS lat,
         median(CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END) AS lng
  FROM geoloc GROUP BY 1
), buying AS (
  SELECT zip, lat, lng, count(*) AS n FROM dim_customers JOIN places ON customer_zip_code_prefix = zip
  WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY ALL
), selling AS (
  SELECT lat AS lat2, lng AS lng2 FROM dim_sellers JOIN places ON seller_zip_code_prefix = zip
  WHERE lat IS NOT NULL AND lng IS NOT NULL
), pairs AS (
  SELECT zip, n, 2 * 6371 * asin(sqrt(least(1, sin(radians(lat2 - lat) / 2) ** 2
         + cos(radians(lat)) * cos(radians(lat2)) * sin(radians(lng2 - lng) / 2) ** 2))) AS km
  FROM buying LEFT JOIN selling ON true
)
SELECT zip AS customer_zip_code_prefix, n AS n_customers, count(*) FILTER (WHERE km <= 50) AS n_sellers,
       min(km) FILTER (WHERE km <= 50) AS nearest_km
FROM pairs GROUP BY 1, 2
"""

CUSTOMER_ADDRESS_HISTORY_SQL = STAR_CTES + f"""
, placed AS (
  SELECT c.customer_unique_id AS person, {_ts('o.order_purchase_timestamp')} AS t, o.order_id,
         c.customer_zip_code_prefix AS zip, c.customer_city AS city, c.customer_state AS state
  FROM (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM purchase_orders) o
  JOIN dim_customers c ON o.customer_id = c.customer_id
), one AS (
  SELECT * FROM placed WHERE t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY person, t ORDER BY order_id DESC) = 1
), flagged AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NOT NULL AND lag(zip) OVER w IS NOT DISTINCT FROM zip
                  AND lag(state) OVER w IS NOT DISTINCT FROM state THEN 0 ELSE 1 END AS starts
  FROM one WINDOW w AS (PARTITION BY person ORDER BY t)
), runs AS (SELECT *, sum(starts) OVER (PARTITION BY person ORDER BY t) AS run FROM flagged)
SELECT person AS customer_unique_id, min(t) AS valid_from, lead(min(t)) OVER (PARTITION BY person ORDER BY run) AS valid_to,
       arg_min(struct_pack(v := zip), t).v AS customer_zip_code_prefix, arg_min(struct_pack(v := city), t).v AS customer_city,
       arg_min(struct_pack(v := state), t).v AS customer_state, count(*) AS n_orders
FROM runs GROUP BY person, run
"""

SELLER_PAYOUTS_SQL = f"""
WITH paid AS (
  SELECT order_id, sum({_cents('payment_value')})::HUGEINT AS total FROM (SELECT DISTINCT * FROM order_pymts) GROUP BY 1
), weighed AS (
  SELECT i.*, coalesce(total, 0) AS total, greatest({_cents('price')} + {_cents('freight_value')}, 0)::HUGEINT AS w
  FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN paid USING (order_id)
), fair AS (
  SELECT * EXCLUDE (w), CASE WHEN sum(w) OVER (PARTITION BY order_id) > 0 THEN w ELSE 1 END::HUGEINT AS w FROM weighed
), parts AS (
  SELECT *, (total * w) // (sum(w) OVER o)::HUGEINT AS share, (total * w) % (sum(w) OVER o)::HUGEINT AS cut
  FROM fair WINDOW o AS (PARTITION BY order_id)
), shares AS (
  SELECT *, share + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY cut DESC, order_item_id)
                           <= total - sum(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS cents
  FROM parts
)
SELECT seller_id, coalesce(strftime(t, '%Y-%m'), 'NaT') AS year_month, count(*) AS n_items, (sum(cents) / 100.0)::DOUBLE AS paid
FROM shares LEFT JOIN (SELECT DISTINCT order_id, {_ts('order_purchase_timestamp')} AS t FROM purchase_orders) USING (order_id)
GROUP BY 1, 2
"""
