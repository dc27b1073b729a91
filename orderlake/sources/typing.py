"""Deciding one type per raw text column from all its values.

Sources arrive with numbers stored as text and a zoo of null tokens. The
verdict for every text column of a table comes from one aggregate over the
whole table (a ``bool_and`` per candidate type), so typing costs one scan and
only a one-row verdict per table reaches the Spark driver. Values are then
cast with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.operators.profile import union_all
from orderlake.sources.catalog import data_columns

# Text values read as missing: the default null tokens of common CSV readers.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# An optional sign and digits (leading zeros allowed).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number with an optional point and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Text taken as a boolean.
BOOLEAN_TEXT = ("true", "True", "TRUE", "false", "False", "FALSE")

# Inferred types, in the order they are tried.
CANDIDATES = ("bigint", "double", "boolean")


def without_null_tokens(col: Column | str) -> Column:
    """The text, or null where it is a null token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*NULL_TOKENS), c)


def _fits(value: Column, kind: str) -> Column:
    if kind == "bigint":
        return value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull()
    if kind == "double":
        return value.rlike(DECIMAL_TEXT) & value.try_cast("double").isNotNull()
    return value.isin(*BOOLEAN_TEXT)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.name in data_columns(df) and isinstance(f.dataType, StringType)]


def type_verdicts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per text column: ``column_name`` and ``inferred_type``.

    bigint if every remaining value is an integer within 64 bits; else double
    if every one is a decimal number; else boolean if every one is a boolean
    word; else string. A column without any remaining value is string.
    """
    cols = text_columns(df) if columns is None else columns
    aggs = []
    for i, c in enumerate(cols):
        value = without_null_tokens(F.col(f"`{c}`"))
        aggs.append(F.count(value).alias(f"n{i}"))
        for kind in CANDIDATES:
            aggs.append(F.bool_and(value.isNull() | _fits(value, kind)).alias(f"{kind}{i}"))
    stats = df.agg(*aggs)
    verdicts = []
    for i, c in enumerate(cols):
        verdict = F.when(F.col(f"n{i}") == 0, F.lit("string"))
        for kind in CANDIDATES:
            verdict = verdict.when(F.col(f"{kind}{i}"), F.lit(kind))
        verdicts.append(F.struct(F.lit(c).alias("column_name"), verdict.otherwise(F.lit("string")).alias("inferred_type")))
    return stats.select(F.inline(F.array(*verdicts)))


def infer_types(catalog: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``column_name``, ``inferred_type`` for every text column of every source."""
    parts = [
        type_verdicts(df).select(F.lit(name).alias("table_name"), "column_name", "inferred_type")
        for name, df in catalog.items()
        if text_columns(df)
    ]
    return union_all(parts)


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the given text columns to their verdicts, null tokens becoming null."""
    casts = {
        c: without_null_tokens(F.col(f"`{c}`")).try_cast(t)
        for c, t in types.items()
        if t != "string" and c in df.columns
    }
    return df.withColumns(casts) if casts else df


def typed(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Infer and apply the types of ``columns`` (default: every text column).

    Runs the verdict aggregate once; its one row is the only data brought to
    the Spark driver.
    """
    verdicts = {r["column_name"]: r["inferred_type"] for r in type_verdicts(df, columns).collect()}
    return apply_types(df, verdicts)
