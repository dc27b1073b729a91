"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Timestamp text the sources use: yyyy-MM-dd HH:mm:ss, optionally with a T
# separator and fractional seconds. Anything else (blanks, NaT, n/a,
# 31/12/2020 10:00, surrounding blanks) is not a timestamp.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"

# Label of the month group of rows without a purchase time.
MISSING_MONTH = "NaT"

MICROS_PER_DAY = 86_400_000_000.0

# Fields of a time layout given by the caller.
LAYOUT_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")


def is_timestamp_name(name: str) -> bool:
    """Columns whose lower-cased name contains ``date`` or ``time`` hold times."""
    lowered = name.lower()
    return "date" in lowered or "time" in lowered


def parse_timestamp(col: Column | str) -> Column:
    """Timestamp text to a zone-less timestamp; anything unparseable is null.

    The layout check comes first, and ``try_cast`` then rejects impossible
    dates such as 2021-02-30 or 0000-00-00 00:00:00.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_layout(col: Column | str, layout: str) -> Column:
    """Text of exactly the given layout, such as ``dd/MM/yyyy HH:mm``, to a zone-less timestamp.

    Every field has its full number of digits; a time field the layout lacks
    is 0. Other text and impossible dates are null.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = [p for p in re.split("(" + "|".join(LAYOUT_FIELDS) + ")", layout) if p]
    fields = [p for p in parts if p in LAYOUT_FIELDS]
    if len(set(fields)) != len(fields) or not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"a time layout names year, month and day once each, unlike '{layout}'")
    pattern = "^" + "".join(f"([0-9]{{{len(p)}}})" if p in fields else re.escape(p) for p in parts) + r"\z"
    year, month, day, hour, minute, second = (f"${fields.index(f) + 1}" if f in fields else "00" for f in LAYOUT_FIELDS)
    text = F.regexp_replace(c, pattern, f"{year}-{month}-{day} {hour}:{minute}:{second}")
    return F.when(c.rlike(pattern), text.try_cast("timestamp_ntz"))


def coerce_timestamps(df: DataFrame, exclude: Iterable[str] = (), layout: str | None = None) -> DataFrame:
    """Parse every text column whose name mentions date or time, by ``layout`` if one is given.

    Other columns, and columns that are not text, are left as they are. The
    column order does not change.
    """
    skip = set(exclude)
    targets = {
        f.name: parse_layout(f.name, layout) if layout else parse_timestamp(f.name)
        for f in df.schema.fields
        if f.name not in skip and is_timestamp_name(f.name) and isinstance(f.dataType, StringType)
    }
    return df.withColumns(targets) if targets else df


def nan_to_null(col: Column | str) -> Column:
    """A float NaN becomes null; other values pass."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def missing(col: Column | str, data_type=None) -> Column:
    """True where a cell is missing: null, or NaN in a float column."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def zero_if_missing(col: Column | str) -> Column:
    """Null or NaN counted as 0."""
    return F.coalesce(nan_to_null(col), F.lit(0.0))


def exact_money(col: Column | str) -> Column:
    """Money as a decimal with six places; null, NaN or an infinite amount is null.

    Sums of decimals are exact and do not depend on how Spark partitions the
    rows, so equal revenues compare equal and ties break by name as intended.
    """
    return nan_to_null(col).try_cast("decimal(24,6)")


def money_sum(col: Column | str = "item_total") -> Column:
    """Exact sum of a money column, as a double; null for no rows."""
    return F.sum(exact_money(col)).cast("double")


def item_total(price: Column | str = "price", freight: Column | str | None = "freight_value") -> Column:
    """Price plus freight, each missing value counted as 0; price alone without freight.

    Added as decimals, so the total is the exact amount, fractions of a cent included.
    """
    total = F.coalesce(exact_money(price), F.lit(0).cast("decimal(24,6)"))
    if freight is not None:
        total = total + F.coalesce(exact_money(freight), F.lit(0).cast("decimal(24,6)"))
    return total.cast("double")


def month_label(ts: Column | str, missing_label: str | None = MISSING_MONTH) -> Column:
    """The ``yyyy-MM`` month of a zone-less timestamp.

    The month is cut from the timestamp's text form, which for a zone-less
    timestamp does not depend on the session time zone. A null time gets
    ``missing_label`` (``NaT``, which sorts after every month), or stays null.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    label = F.substring(c.cast("string"), 1, 7)
    return label if missing_label is None else F.coalesce(label, F.lit(missing_label))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Signed fractional days from ``start`` to ``end``, to the microsecond."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(MICROS_PER_DAY)


def mean_days(days: str) -> Column:
    """Mean of fractional days from their exact sum, whatever the row order; null over nothing."""
    micros = F.round(F.col(days) * MICROS_PER_DAY).cast("decimal(20,0)")
    return F.try_divide(F.sum(micros).cast("double"), F.count(days)) / MICROS_PER_DAY
