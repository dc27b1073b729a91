"""Loading the nine marketplace sources from one root folder.

Each source is read lazily. The loader attaches one hidden column,
``_file_order``, captured at the scan from the file metadata: the file path and
the row position within the file. It is the only reliable notion of "the first
row in the file" once Spark has shuffled the data, and deduplication keeps the
row with the smallest value. Column pruning drops it from every plan that does
not use it, so it costs nothing otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the nine sources, as stored below the root folder.
SOURCES = (
    "customers",
    "purchase_orders",
    "geoloc",
    "products",
    "sellers",
    "category_translation",
    "order_items",
    "order_pymts",
    "order_reviews",
)

# Hidden column holding a row's place in its source files.
FILE_ORDER = "_file_order"

# Sources whose rows are deduplicated by key, keeping the first in file order;
# only these get the file-order column by default.
ORDERED_SOURCES = frozenset({"customers", "sellers", "products", "order_reviews"})

# A column with exactly this name is the row number of an export; it is dropped.
INDEX_COLUMN = "index"


class MissingSourceError(FileNotFoundError):
    """A source the job needs is absent from the root folder."""


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def data_columns(df: DataFrame) -> list[str]:
    """The columns of a source without the hidden file-order column."""
    return [c for c in df.columns if c != FILE_ORDER]


def drop_index(df: DataFrame) -> DataFrame:
    """Drop a column named exactly ``index``; the match is case-sensitive."""
    names = df.columns
    if INDEX_COLUMN not in names:
        return df
    # Columns are picked by position: name resolution is case-insensitive by
    # default, so a name such as Index would be ambiguous next to index.
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    return positional.select([F.col(f"_c{i}").alias(n) for i, n in enumerate(names) if n != INDEX_COLUMN])


def parquet_file_order() -> Column:
    """File order of a Parquet scan: file path, then row position in the file."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.lit(0).cast("bigint").alias("block"),
        F.col("_metadata.row_index").alias("row"),
    )


def split_file_order() -> Column:
    """File order of a text scan: file path, split start, then position in the split.

    Text formats have no row index, but every split is read in order by one
    task, so the monotonically increasing id orders the rows of a split.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def read_source(
    spark: SparkSession, root: str, name: str, with_order: bool | None = None, keep_index: bool = False
) -> DataFrame:
    """Read one Parquet source, dropping ``index`` and attaching its file order.

    ``with_order`` defaults to the sources that are deduplicated by key.
    ``keep_index`` keeps a stored ``index`` column, for profiles of the data
    exactly as stored.
    """
    if with_order is None:
        with_order = name in ORDERED_SOURCES
    path = source_path(root, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingSourceError(f"source '{name}' is missing: no data at {path}") from exc
    if with_order:
        df = df.select("*", parquet_file_order().alias(FILE_ORDER))
    return df if keep_index else drop_index(df)


def load_catalog(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = SOURCES,
    with_order: bool | None = None,
    keep_index: bool = False,
) -> dict[str, DataFrame]:
    """Read the named sources from one root; a missing one fails, naming it."""
    return {name: read_source(spark, root, name, with_order, keep_index) for name in names}


def catalog_shape(catalog: dict[str, DataFrame]) -> DataFrame:
    """One row per source: ``table_name``, ``n_rows`` (repeats included), ``n_columns``.

    All counts run as one Spark job: a union of one-row aggregates.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            "n_rows",
            F.lit(len(data_columns(df))).cast("bigint").alias("n_columns"),
        )
        for name, df in catalog.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the nine sources from ``root`` and report their shape."""
    return catalog_shape(load_catalog(spark, root, with_order=False))
