"""Joins of the star schema.

All joins are single-key equi-joins. A null key never matches. The joins
carry no broadcast hints: Spark's planner broadcasts a side only when its size
is checked to be below ``spark.sql.autoBroadcastJoinThreshold``, first from
the file statistics of the scan (which is how the fixed-size category
translation is broadcast) and again under adaptive execution from the measured
shuffle output. Tables that grow with the data (orders, customer and product
dimensions) therefore join by shuffle at scale, and adaptive execution splits
skewed partitions (a hot product, a busy seller) of the streamed side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A join key holding at least this share of a table's rows is hot.
HOT_KEY_SHARE = 0.01

# Parts that the rows of a hot key are dealt over, and the column naming the part.
SPREAD = 256
PART = "_part"


def join_keep_order(
    left: DataFrame,
    right: DataFrame,
    key: str | list[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on one column (or several), keeping the left columns first, in their order.

    The key appears once, where it stands in the left table. Other columns
    present on both sides get the suffixes. Right columns follow in their own
    order. A null key matches nothing, unless ``null_safe`` makes null keys
    match each other (still planned as a hash or sort-merge join; many null
    keys on both sides then multiply, so it is off by default).
    """
    keys = [key] if isinstance(key, str) else key
    rcols = [c for c in right.columns if c not in keys]
    clash = set(left.columns) & set(rcols)
    if clash:
        left = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
        right = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
        rcols = [c + suffixes[1] if c in clash else c for c in rcols]
    if null_safe:
        r = right.withColumnRenamed(key, "_right_key")
        joined = left.join(r, left[key].eqNullSafe(r["_right_key"]), how)
    else:
        joined = left.join(right, on=key, how=how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined.select(*[F.col(f"`{c}`") for c in left.columns])
    return joined.select(*[F.col(f"`{c}`") for c in left.columns], *[F.col(f"`{c}`") for c in rcols])


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Key values that hold at least ``share`` of the rows; None stands for the null key."""
    return hot_keys_of(df, [key], share)[key]


def hot_keys_of(df: DataFrame, keys: Sequence[str], share: float = HOT_KEY_SHARE) -> dict[str, list]:
    """The hot values of several key columns of one type, found together.

    Spark's frequent-items sketch names at most ``1 / share`` candidates for
    each key and misses none; their rows are then counted exactly, so a table
    without a hot key gives empty lists and joins plainly. Both passes read only
    the key columns, and what is brought to the Spark driver is bounded whatever
    the data size.
    """
    names = [f"k{i}" for i in range(len(keys))]
    columns = df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)])
    candidates = columns.freqItems(names, support=share).collect()[0]
    counted = []
    for i, n in enumerate(names):
        known = [k for k in candidates[i] if k is not None]
        value = F.when(F.col(n).isin(known), F.col(n)) if known else F.lit(None).cast(columns.schema[n].dataType)
        counted.append(F.struct(F.lit(i).alias("i"), value.alias("k"), F.col(n).isNull().alias("is_null")))
    counts = columns.select(F.inline(F.array(*counted))).groupBy("i", "k", "is_null").count().collect()
    total = sum(r["count"] for r in counts if r["i"] == 0)
    return {
        key: [r["k"] for r in counts if r["i"] == i and r["count"] >= share * total and (r["k"] is not None or r["is_null"])]
        for i, key in enumerate(keys)
    }


def split_join(
    big: DataFrame, small: DataFrame, key: str, hot: list, how: str = "left", spread_by: str | None = None
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` with the rows of hot keys spread over many tasks.

    ``how`` is ``left``, ``inner`` or ``left_anti``; ``hot`` comes from
    :func:`hot_keys`. Rows of ``big`` with a hot or null key are dealt over
    :data:`SPREAD` parts, and the ``small`` rows of the hot keys are repeated
    for each part, so both sides are read once and the result is that of the
    plain join. The part is a hash of ``spread_by`` (by default of the whole
    row), which a repeated task computes alike. Without hot keys it is the
    plain join.
    """
    if not hot:
        return join_keep_order(big, small, key, how)
    known = [k for k in hot if k is not None]
    is_hot = F.coalesce(F.col(key).isin(known), F.lit(False))
    row = [F.col(f"`{c}`") for c in ([spread_by] if spread_by else big.columns)]
    part = F.when(is_hot | F.col(key).isNull(), F.pmod(F.xxhash64(*row), F.lit(SPREAD)).cast("int")).otherwise(0)
    parts = F.when(is_hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    left, right = big.withColumn(PART, part), small.withColumn(PART, F.explode(parts))
    return join_keep_order(left, right, [key, PART], how).drop(PART)


def semi_keys(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Distinct non-null key values, for anti and semi joins."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.select(*keys).where(cond).distinct()
