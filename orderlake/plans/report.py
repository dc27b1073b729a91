"""The run report: profiles of the sources and a summary of the published tables.

Both are DataFrames of statistics; ``report_lines`` renders them as numbered
text lines, which a sink writes as one UTF-8 file. Numbers are formatted by
Spark (``format_number``), so the only work on the Spark driver is writing a
few dozen lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import coerce_timestamps, money_sum
from orderlake.operators.profile import table_shape, union_all

# Published tables, in publishing order.
PUBLISHED = (
    "dim_customers",
    "dim_sellers",
    "dim_products",
    "fact_order_items",
    "monthly_revenue",
    "top_categories",
    "delivery_metrics",
    "reviews_monthly",
)


def source_profile(catalog: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and missing cells of every source, after timestamp coercion.

    Measured before deduplication, so repeated rows count; an unparseable
    date counts as missing, a null token such as ``NA`` in text does not.
    """
    return union_all([table_shape(name, coerce_timestamps(df)) for name, df in catalog.items()])


def output_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every published table plus the headline figures.

    ``total_revenue`` sits on the monthly revenue row, ``top_category`` on the
    top categories row and ``mean_delivery_days`` on the delivery row; all
    other cells are null. Tables that were not published get no row. Each row
    is one aggregate over its table. A table with an ``n_grouped`` column holds
    that many rows per row.
    """
    null_double = F.lit(None).cast("double")
    null_text = F.lit(None).cast("string")
    parts = []
    for name in PUBLISHED:
        if name not in tables:
            continue
        df = tables[name]
        rows = F.coalesce(F.sum("n_grouped"), F.lit(0)) if "n_grouped" in df.columns else F.count(F.lit(1))
        revenue, best, delay = null_double, null_text, null_double
        if name == "monthly_revenue":
            revenue = F.coalesce(money_sum("revenue"), F.lit(0.0))
        elif name == "top_categories":
            best = F.min_by("product_category", F.struct(F.negative("revenue"), "product_category"))
        elif name == "delivery_metrics":
            delay = F.avg("avg_delivery_days")
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                rows.alias("n_rows"),
                revenue.alias("total_revenue"),
                best.alias("top_category"),
                delay.alias("mean_delivery_days"),
            )
        )
    return union_all(parts)


def _position(col: str, names: tuple[str, ...]) -> Column:
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.col(col))


def report_lines(profile: DataFrame, summary: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """The report as ``(line_no, line)``: a sources section, then a tables section.

    Integers are grouped by thousands, revenue has two decimals and the mean
    delivery time one.
    """
    header = profile.sparkSession.createDataFrame(
        [
            (0, "ETL run report"),
            (1, ""),
            (2, "Sources (after timestamp coercion, before deduplication)"),
            (1000, ""),
            (1001, "Published tables"),
            (3000, ""),
            (3001, "Headline figures"),
        ],
        "line_no int, line string",
    )
    source_lines = profile.select(
        (F.lit(10) + _position("table_name", sources)).cast("int").alias("line_no"),
        F.format_string(
            "  %s: %s rows, %s columns, %s missing cells",
            "table_name",
            F.format_number("n_rows", 0),
            F.col("n_columns").cast("string"),
            F.format_number("n_missing", 0),
        ).alias("line"),
    )
    table_lines = summary.select(
        (F.lit(1010) + _position("table_name", PUBLISHED)).cast("int").alias("line_no"),
        F.format_string("  %s: %s rows", "table_name", F.format_number("n_rows", 0)).alias("line"),
    )
    headline = summary.select(
        F.explode(
            F.array(
                F.when(
                    F.col("table_name") == "monthly_revenue",
                    F.struct(
                        F.lit(3010).alias("line_no"),
                        F.format_string("  Total revenue: %s", F.format_number(F.coalesce("total_revenue", F.lit(0.0)), 2)).alias("line"),
                    ),
                ),
                F.when(
                    F.col("table_name") == "top_categories",
                    F.struct(
                        F.lit(3011).alias("line_no"),
                        F.format_string("  Top category: %s", F.coalesce("top_category", F.lit("none"))).alias("line"),
                    ),
                ),
                F.when(
                    F.col("table_name") == "delivery_metrics",
                    F.struct(
                        F.lit(3012).alias("line_no"),
                        F.format_string(
                            "  Mean delivery time: %s days",
                            F.coalesce(F.format_number("mean_delivery_days", 1), F.lit("n/a")),
                        ).alias("line"),
                    ),
                ),
            )
        ).alias("h")
    ).where(F.col("h").isNotNull()).select("h.line_no", "h.line")
    return union_all([header, source_lines, table_lines, headline]).orderBy("line_no")
