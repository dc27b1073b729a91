"""Publishing results: CSV folders, catalog tables, partitioned exports, report text.

Every sink overwrites its target, so running a job again, or restarting it
after a failure, leaves the same output as one clean run.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType, TimestampNTZType

from orderlake.config import PARQUET_OPTIONS
from orderlake.sources.csv import CSV_READ_OPTIONS

# Writer options that read back to the same values: doubled quotes, blanks
# kept, empty text quoted so it differs from null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def plain_text(df: DataFrame) -> DataFrame:
    """Times and amounts as the text a CSV file holds.

    Times keep their fractions of a second, if any. Amounts of ten million and
    more are written in plain digits instead of with an exponent.
    """

    def digits(c: Column) -> Column:
        exact = F.regexp_replace(c.cast("string").try_cast("decimal(38,12)").cast("string"), r"0+\z", "")
        return F.when(F.abs(c).between(1e7, 1e25), F.regexp_replace(exact, r"\.\z", ".0")).otherwise(c.cast("string"))

    texts = {f.name: F.col(f"`{f.name}`").cast("string") for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    texts |= {f.name: digits(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, DoubleType)}
    return df.withColumns(texts) if texts else df


def write_csv(df: DataFrame, path: str, single_part: bool = False) -> None:
    """Write a CSV folder with a header, replacing an earlier one.

    ``single_part`` writes one part file in the frame's order; use it only for
    small, bounded tables such as the monthly metrics.
    """
    out = df.coalesce(1) if single_part else df
    plain_text(out).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with the given schema."""
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )


def replace_table(df: DataFrame, name: str, database: str | None = None, buckets: tuple[int, str] | None = None) -> DataFrame:
    """Save ``df`` as catalog table ``name``, replacing any table of that name.

    Other tables are untouched. When no table has the name but files of an
    earlier session occupy its default location, those files are left alone
    and the table is created at a fresh location in the database's folder.
    ``buckets``, a number and a column, arranges the rows for joins on that column.
    Returns the table as read back from the catalog.
    """
    spark = df.sparkSession
    db = database or spark.catalog.currentDatabase()
    full = f"{db}.{name}"
    writer = df.write.mode("overwrite").format("parquet").options(**PARQUET_OPTIONS)
    if buckets:
        writer = writer.bucketBy(*buckets).sortBy(buckets[1])
    if spark.catalog.tableExists(full):
        # A table kept at its own location stays there; a managed one stays managed.
        if table_detail(spark, full, "Type") == "EXTERNAL":
            writer = writer.option("path", table_detail(spark, full, "Location"))
        writer.saveAsTable(full)
    else:
        try:
            writer.saveAsTable(full)
        except SparkRuntimeException as exc:
            if "LOCATION_ALREADY_EXISTS" not in str(exc):
                raise
            location = f"{spark.catalog.getDatabase(db).locationUri.rstrip('/')}/{name}-{uuid.uuid4().hex}"
            writer.option("path", location).saveAsTable(full)
    return spark.table(full)


def replace_jdbc_table(df: DataFrame, url: str, name: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace table ``name`` in a database reached over JDBC; other tables are untouched.

    Spark writes from every task over its own connection. Returns the table
    as read back from the database.
    """
    props = dict(properties or {})
    df.write.mode("overwrite").jdbc(url, name, properties=props)
    return df.sparkSession.read.jdbc(url, name, properties=props)


def table_detail(spark: SparkSession, full_name: str, detail: str) -> str:
    """One detail of a catalog table, such as its location, from its extended description."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").where(F.col("col_name") == detail).first()["data_type"]


def retire_table(spark: SparkSession, name: str, database: str | None = None) -> None:
    """Take a table's name out of use, if it exists; its rows stay under a dated name."""
    full = f"{database or spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(full):
        spark.sql(f"ALTER TABLE {full} RENAME TO {full}_until_{datetime.now():%Y%m%d_%H%M%S_%f}")


def clear_csv(spark: SparkSession, path: str) -> None:
    """Replace an earlier CSV folder by one without rows; without one, nothing happens."""
    try:
        earlier = spark.read.option("header", "true").csv(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    if earlier.columns:
        write_csv(spark.createDataFrame([], earlier.schema), path)


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Write Parquet partitioned by one column, one sub-folder per value, replacing an earlier export.

    The rebalance hint lets adaptive execution gather each value's rows into
    partitions of the advisory size, splitting a value that holds a large
    share of the rows over several tasks, so each sub-folder gets a few
    well-sized files and no value is gathered into a single task.
    """
    df.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(path)


def write_report(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` rows as one UTF-8 text file, lines in order.

    The report has a few dozen lines, so gathering them in one task is bounded.
    """
    (
        lines.repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )
