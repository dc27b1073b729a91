"""Column expressions: timestamp parsing, missing values, item totals, months, elapsed days."""

from orderlake.functions.columns import (
    MISSING_MONTH,
    TIMESTAMP_TEXT,
    coerce_timestamps,
    elapsed_days,
    exact_money,
    is_timestamp_name,
    item_total,
    mean_days,
    missing,
    money_sum,
    month_label,
    nan_to_null,
    parse_layout,
    parse_timestamp,
    zero_if_missing,
)

__all__ = [
    "MISSING_MONTH",
    "TIMESTAMP_TEXT",
    "coerce_timestamps",
    "elapsed_days",
    "exact_money",
    "is_timestamp_name",
    "item_total",
    "mean_days",
    "missing",
    "money_sum",
    "month_label",
    "nan_to_null",
    "parse_layout",
    "parse_timestamp",
    "zero_if_missing",
]
