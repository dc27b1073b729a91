"""Checking, before a run, that the sources hold the columns the ETL names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# The columns the ETL reads, per source, with whether a run needs them.
# Optional columns only narrow the outputs: without the English category the
# ranking uses the native name, without freight the item total is the price,
# and without the purchase or delivery time the monthly tables are skipped.
NAMED_COLUMNS = (
    ("customers", "customer_id", "required"),
    ("customers", "customer_city", "required"),
    ("customers", "customer_state", "required"),
    ("sellers", "seller_id", "required"),
    ("products", "product_id", "required"),
    ("products", "product_category_name", "required"),
    ("category_translation", "product_category_name", "required"),
    ("category_translation", "product_category_name_english", "optional"),
    ("purchase_orders", "order_id", "required"),
    ("purchase_orders", "customer_id", "required"),
    ("purchase_orders", "order_purchase_timestamp", "optional"),
    ("purchase_orders", "order_delivered_customer_date", "optional"),
    ("order_items", "order_id", "required"),
    ("order_items", "product_id", "required"),
    ("order_items", "price", "required"),
    ("order_items", "freight_value", "optional"),
    ("order_reviews", "order_id", "required"),
    ("order_reviews", "review_score", "required"),
)

SCHEMA_CHECK = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("needed", StringType(), False),
        StructField("present", BooleanType(), False),
        StructField("stored_type", StringType(), True),
    ]
)


class MissingColumnError(ValueError):
    """A source lacks a column the run cannot do without."""


def schema_rows(catalog: dict[str, DataFrame]) -> list[tuple]:
    rows = []
    for table, column, needed in NAMED_COLUMNS:
        fields = {f.name: f.dataType for f in catalog[table].schema.fields} if table in catalog else {}
        present = column in fields
        rows.append((table, column, needed, present, fields[column].simpleString() if present else None))
    return rows


def require_columns(catalog: dict[str, DataFrame]) -> None:
    """Fail when a source of the catalog lacks a required column, naming every one missing."""
    rows = [r for r in schema_rows(catalog) if r[0] in catalog]
    absent = [f"{t}.{c}" for t, c, needed, present, _ in rows if needed == "required" and not present]
    if absent:
        raise MissingColumnError("required columns are missing: " + ", ".join(absent))


def source_schema_check(spark: SparkSession, catalog: dict[str, DataFrame]) -> DataFrame:
    """One row per named column: whether its source has it (case-sensitive) and its stored type.

    Built from the sources' schemas only; no data is read.
    """
    return spark.createDataFrame(schema_rows(catalog), SCHEMA_CHECK)
