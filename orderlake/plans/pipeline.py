"""The whole batch ETL: load, clean, build the star schema, publish, report.

Plan of a run:

1. Read the nine sources from the input root (a missing one fails the run)
   and check the columns the ETL names.
2. Build and publish the three dimensions. Publishing writes each table to
   the catalog and re-reads it, so later steps start from stored data instead
   of recomputing the dimension's lineage: the fact and all metrics reuse the
   stored tables, and a lost executor recomputes from files, not from the
   sources.
3. Build the fact from the stored dimensions, publish it, and compute the
   four metrics from the stored fact.
4. Write every published table as a CSV folder below the output root.
5. Profile the sources, summarise the published tables and write the report.

Every write replaces its target, so a rerun, or a restart after a failure,
leaves exactly the outputs of one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import PARQUET_OPTIONS, fresh_folder
from orderlake.functions.columns import coerce_timestamps
from orderlake.operators.parallel import run_together
from orderlake.operators.profile import table_shape, union_all
from orderlake.plans import metrics, report, star
from orderlake.sinks.files import clear_csv, replace_table, retire_table, write_csv, write_report
from orderlake.sources.catalog import SOURCES, load_catalog
from orderlake.sources.csv import load_typed_csv_catalog
from orderlake.sources.schema import require_columns

# Metric tables small enough to publish as one ordered CSV part (one row per
# month or per top category).
ORDERED_METRICS = ("monthly_revenue", "top_categories", "delivery_metrics", "reviews_monthly")

def build_and_store(catalog: dict[str, DataFrame], database: str | None = None) -> dict[str, DataFrame]:
    """Build the eight published tables, storing each in the catalog as it is built.

    Returns the tables as read back from the catalog. Tables that need a
    missing time column are not built, and tables that an earlier run left
    under their names are retired.
    """
    dims = {
        "dim_customers": star.dim_customers(catalog["customers"]),
        "dim_sellers": star.dim_sellers(catalog["sellers"]),
        "dim_products": star.dim_products(catalog["products"], catalog["category_translation"]),
    }
    stored: dict[str, DataFrame] = run_together(
        {name: (lambda df=df, name=name: replace_table(df, name, database)) for name, df in dims.items()}
    )
    fact = star.fact_order_items(
        catalog["order_items"], catalog["purchase_orders"], stored["dim_customers"], stored["dim_products"]
    )
    stored["fact_order_items"] = replace_table(fact, "fact_order_items", database)
    fact = stored["fact_order_items"]
    orders = catalog["purchase_orders"]
    candidates = {}
    if "year_month" in fact.columns:
        candidates["monthly_revenue"] = metrics.monthly_revenue(fact)
    candidates["top_categories"] = metrics.top_categories(fact)
    if "year_month" in fact.columns and star.DELIVERED_TIME in fact.columns:
        candidates["delivery_metrics"] = metrics.delivery_metrics(fact)
    if star.PURCHASE_TIME in orders.columns:
        candidates["reviews_monthly"] = metrics.reviews_monthly(catalog["order_reviews"], orders)
    stored.update(
        run_together({name: (lambda df=df, name=name: replace_table(df, name, database)) for name, df in candidates.items()})
    )
    for name in report.PUBLISHED:
        if name not in stored:
            retire_table(fact.sparkSession, name, database)
    return {name: stored[name] for name in report.PUBLISHED if name in stored}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``n_rows`` of each table, in one job."""
    return union_all(
        [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for name, df in tables.items()]
    )


def run_etl(spark: SparkSession, input_root: str, output_root: str, database: str | None = None) -> DataFrame:
    """Run the whole ETL from ``input_root`` into the catalog and ``output_root``.

    Writes ``<output_root>/<table>`` CSV folders and ``<output_root>/report``,
    replaces the catalog tables, and returns ``table_name``, ``n_rows`` of the
    published tables as stored.
    """
    return row_counts(publish_run(load_catalog(spark, input_root, SOURCES), output_root, database))


def run_csv_etl(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    file_names: dict[str, str] | None = None,
    database: str | None = None,
    time_layout: str | None = None,
) -> DataFrame:
    """Run the whole ETL from nine CSV exports; the published tables with their headline figures.

    A source is read from ``<name>.csv`` unless ``file_names`` names its file.
    Null tokens are missing values in every column, and each column takes the
    type that all its values support. Times are read by ``time_layout``, if
    given. Every export is parsed and typed once and then stored as Parquet in
    the session's shared folder, where the run reads it. The result has the
    columns of the output summary and ``n_missing``, the missing cells of each
    table.
    """
    typed = load_typed_csv_catalog(spark, input_root, file_names=file_names, null_text=True)
    landing = fresh_folder(spark, "csv-sources")

    def land(name: str, df: DataFrame) -> DataFrame:
        coerce_timestamps(df, layout=time_layout).write.options(**PARQUET_OPTIONS).parquet(f"{landing}/{name}")
        return spark.read.parquet(f"{landing}/{name}")

    catalog = run_together({name: (lambda name=name, df=df: land(name, df)) for name, df in typed.items()})
    stored = publish_run(catalog, output_root, database)
    cells = union_all([table_shape(name, df).select("table_name", "n_missing") for name, df in stored.items()])
    figures = report.output_summary(stored).join(cells, "table_name")
    return figures.select("table_name", "n_rows", "n_missing", "total_revenue", "top_category", "mean_delivery_days")


def publish_run(catalog: dict[str, DataFrame], output_root: str, database: str | None = None) -> dict[str, DataFrame]:
    """Build, store, export and report everything from loaded sources; the tables as stored."""
    spark = catalog["order_items"].sparkSession
    require_columns(catalog)
    stored = build_and_store(catalog, database)
    out = output_root.rstrip("/")

    def export(name: str, df: DataFrame) -> None:
        if name in ORDERED_METRICS:
            order = ["year_month"] if name != "top_categories" else [F.desc("revenue"), F.asc("product_category")]
            write_csv(df.orderBy(*order), f"{out}/{name}", single_part=True)
        else:
            write_csv(df, f"{out}/{name}")

    run_together({name: (lambda name=name, df=df: export(name, df)) for name, df in stored.items()})
    for name in report.PUBLISHED:
        if name not in stored:
            clear_csv(spark, f"{out}/{name}")
    profile = report.source_profile(catalog)
    summary = report.output_summary(stored)
    write_report(report.report_lines(profile, summary, SOURCES), f"{out}/report")
    return stored


def publish_tables(spark: SparkSession, input_root: str, database: str | None = None) -> DataFrame:
    """Replace the eight catalog tables from the sources; return their stored row counts."""
    names = ("customers", "purchase_orders", "products", "sellers", "category_translation", "order_items", "order_reviews")
    catalog = load_catalog(spark, input_root, names)
    require_columns(catalog)
    return row_counts(build_and_store(catalog, database))
