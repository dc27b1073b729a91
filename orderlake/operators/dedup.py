"""Deduplication: keep the first row per key, distinct rows, and their audits.

Keep-first is an aggregation, not a window: ``min_by`` of the whole row by its
file order. Spark plans it as a partial aggregate on the map side followed by a
final one after the shuffle, so a key that holds a third of all rows is reduced
to one row per map task before it moves; a window would ship every row of that
key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.catalog import FILE_ORDER, data_columns


def _cols(names: Sequence[str]):
    return [F.col(f"`{c}`") for c in names]


def row_hash(names: Sequence[str]) -> Column:
    """SHA-256 of a row's values in the given columns; rows with a differing value differ.

    JSON names every value and leaves out nulls, so different rows never give the same text.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*_cols(names))), 256))


def keep_first(df: DataFrame, keys: Sequence[str] | str, order: str = FILE_ORDER) -> DataFrame:
    """The whole first row per key, by ``order`` (the file order by default).

    Rows are never mixed: every value of a kept row comes from one input row.
    A null key forms one group of its own. The column order is kept, the
    order column included, so the result can be deduplicated again.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    names = df.columns
    if order not in names:
        raise ValueError(f"keep_first needs the order column '{order}'")
    others = [c for c in names if c not in keys]
    picked = df.groupBy(*_cols(keys)).agg(F.min_by(F.struct(*_cols(others)), F.col(order)).alias("_first"))
    # The keys come straight from the grouping, so the result stays known to be
    # hash-partitioned by them and a join on the key needs no second shuffle.
    return picked.select(*[F.col(f"`{c}`") if c in keys else F.col("_first").getField(c).alias(c) for c in names])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all data columns; a null equals a null.

    The hidden file-order column is dropped first, since it differs between
    copies. Spark de-duplicates with a partial aggregate before the shuffle.
    """
    return df.select(*_cols(data_columns(df))).dropDuplicates()


def of_distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """The given columns of every distinct row, told apart by their hashes, so other values need not move."""
    return df.select(*columns, row_hash(data_columns(df)).alias("_row")).dropDuplicates().drop("_row")


def dedup_audit(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows before and after deduplicating each source by its key.

    ``sources`` maps a table name to (table, key column). ``rows_after`` is the
    number of distinct keys, a null key counting as one value.
    """
    parts = []
    for name, (df, key) in sources.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_before"),
                F.count_distinct(F.struct(F.col(f"`{key}`"))).alias("rows_after"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                "rows_before",
                "rows_after",
                (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_keys(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys held by two or more rows, with how many distinct row versions each has.

    Null keys are skipped. ``n_versions`` = 1 means exact repeats only. Rows
    are told apart by the SHA-256 of their values, so long texts never leave
    the task that reads them. The distinct count is planned on (key, hash), so
    a hot key is spread over many tasks before its versions are counted.
    """
    parts = []
    for name, (df, key) in sources.items():
        row = row_hash(data_columns(df))
        parts.append(
            df.where(F.col(f"`{key}`").isNotNull())
            .groupBy(F.col(f"`{key}`").cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("n_versions"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(name).alias("table_name"), "key_value", "n_rows", "n_versions")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
