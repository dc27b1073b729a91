"""Profiling: table shape, missing cells and per-column statistics.

Each profile of a table is a single aggregate, so one scan answers every
column; profiles of several tables are unioned into one Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from orderlake.functions.columns import missing
from orderlake.sources.catalog import data_columns


HASH_BYTES = 32


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _field_types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: ``table_name``, ``n_rows``, ``n_columns``, ``n_missing``.

    A cell is missing when it is null, or NaN in a float column.
    """
    cols = data_columns(df)
    types = _field_types(df)
    missing_cells = [F.count_if(missing(F.col(f"`{c}`"), types[c])) for c in cols]
    total = reduce(lambda a, b: a + b, missing_cells) if missing_cells else F.lit(0)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), total.cast("bigint").alias("n_missing")).select(
        F.lit(name).alias("table_name"),
        "n_rows",
        F.lit(len(cols)).cast("bigint").alias("n_columns"),
        "n_missing",
    )


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column: rows, missing cells and exact distinct values.

    Distinct values skip nulls and float NaN; text compares exactly. All
    distinct counts of a table are answered by one aggregate, which Spark
    expands into one shuffle keyed by (column, value). Long texts are counted
    by their hashes and stay where they are read.
    """
    cols = data_columns(df)
    types = _field_types(df)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        value = col
        if isinstance(types[c], (DoubleType, FloatType)):
            value = F.nanvl(col, F.lit(None).cast(types[c]))
        elif isinstance(types[c], StringType):
            # A short text is shorter than any hash, so the two never meet.
            value = F.when(F.octet_length(col) < HASH_BYTES, col.cast("binary")).otherwise(F.unhex(F.sha2(col, 256)))
        aggs.append(F.count_if(missing(col, types[c])).alias(f"n_null_{i}"))
        aggs.append(F.count_distinct(value).alias(f"n_distinct_{i}"))
    stats = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_null_{i}").alias("n_null"),
                F.col(f"n_distinct_{i}").alias("n_distinct"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return stats.select(F.col("n_rows"), F.inline(per_column)).select(
        F.lit(name).alias("table_name"), "column_name", "n_rows", "n_null", "n_distinct"
    )
