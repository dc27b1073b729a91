"""Reading sources that arrive as CSV exports.

Exports hold quoted text with doubled quotes and line breaks inside quotes, a
header, and often a leading ``index`` column of row numbers. Every column is
read as text unless a schema is given; :mod:`orderlake.sources.typing` then
decides types from all values.

Quoted line breaks force ``multiLine`` parsing, which reads each file in one
task; parallelism then comes from the number of files. Callers whose exports
are known to hold no quoted line breaks pass ``multiline=False`` and get
splittable files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources.catalog import (
    FILE_ORDER,
    SOURCES,
    MissingSourceError,
    catalog_shape,
    drop_index,
    source_path,
    split_file_order,
)
from orderlake.sources.typing import text_columns, typed, without_null_tokens

# Reader options matching the exports: doubled quotes, blanks kept.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
    with_order: bool = True,
) -> DataFrame:
    """Read one CSV file or folder, dropping ``index`` and attaching its file order."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if with_order:
        df = df.select("*", split_file_order().alias(FILE_ORDER))
    return drop_index(df)


def load_csv_catalog(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = SOURCES,
    multiline: bool = True,
    with_order: bool = True,
    file_names: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read ``<root>/<name>.csv``, or the file that ``file_names`` gives, for every name.

    A missing source fails, naming it.
    """
    out = {}
    for name in names:
        named = (file_names or {}).get(name)
        path = f"{root.rstrip('/')}/{named}" if named else source_path(root, name, "csv")
        try:
            out[name] = read_csv_table(spark, path, multiline=multiline, with_order=with_order)
        except AnalysisException as exc:
            raise MissingSourceError(f"source '{name}' is missing: no data at {path}") from exc
    return out


def csv_catalog_shape(spark: SparkSession, root: str, multiline: bool = True) -> DataFrame:
    """Read the nine CSV sources below ``root`` and report ``table_name``, ``n_rows``, ``n_columns``."""
    return catalog_shape(load_csv_catalog(spark, root, multiline=multiline, with_order=False))


def load_typed_csv_catalog(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = SOURCES,
    multiline: bool = True,
    file_names: dict[str, str] | None = None,
    null_text: bool = False,
) -> dict[str, DataFrame]:
    """Read CSV sources and give every text column the type its values support.

    Null tokens become null in typed columns; columns that stay text keep
    their values as read, unless ``null_text`` makes null tokens null there too.
    """
    tables = load_csv_catalog(spark, root, names, multiline, file_names=file_names)
    if null_text:
        tables = {
            name: df.withColumns({c: without_null_tokens(F.col(f"`{c}`")) for c in text_columns(df)})
            for name, df in tables.items()
        }
    return {name: typed(df) for name, df in tables.items()}
