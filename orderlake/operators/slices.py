"""Steps that follow an order over tables of any size: last earlier value and running total.

Rows are dealt over tasks by ranges of the order, so each task holds one slice of
it and no key, however busy, is gathered in one task. What a slice must know of
the ones before it is one small row for each key, carried forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.config import fresh_folder

SLICE = "_slice"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the session's shared folder once and read it back.

    Later steps then read files, so a lost executor costs a reread of its part
    and never the work that made the table.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def epoch_micros(time: Column | str) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col(time) if isinstance(time, str) else time)


def in_slices(df: DataFrame, *order: str) -> DataFrame:
    """The rows in slices by ranges of ``order``, numbered in the column ``_slice``, and stored.

    Rows that are equal in ``order`` share a slice. The table is stored since
    Spark may cut the ranges anew each time it plans them.
    """
    return stored(df.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id()), "slices")


def with_latest_before(df: DataFrame, key: str, at: str, value: Column, name: str) -> DataFrame:
    """Add ``name``, the value of the latest row of the same ``key`` with a smaller ``at``.

    ``at`` is a whole number, such as :func:`epoch_micros`; negate it to look
    ahead. Rows whose ``value`` is null are passed over. Of several rows at the
    same moment the greatest value counts, so a struct states how ties break.
    Rows at the same moment never see each other; without an earlier row the
    result is null. A null key is a key of its own.
    """
    rows = in_slices(df.withColumn("_value", value), key, at)
    candidate = F.when(F.col("_value").isNotNull(), F.struct(F.col(at).alias("at"), F.col("_value").alias("value")))
    earlier = Window.partitionBy(SLICE, key).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    slices_before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(F.col(SLICE).alias("_part"), F.col(key).alias("_key"))
        .agg(F.max(candidate).alias("last"))
        .select("_part", "_key", F.max("last").over(slices_before).alias("_carried"))
        .where("_carried is not null")
    )
    found = rows.withColumn("_within", F.max(candidate).over(earlier)).join(
        carried, (F.col(SLICE) == F.col("_part")) & F.col(key).eqNullSafe(F.col("_key")), "left"
    )
    return found.withColumn(name, F.coalesce("_within", "_carried")["value"]).select(*[F.col(f"`{c}`") for c in df.columns], name)


def with_running_total(df: DataFrame, at: str, change: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``change`` over all rows up to and including this one's ``at``.

    ``at`` has no two equal values. The totals of the slices, one number for
    each task of the shuffle, are added up on Spark's driver.
    """
    rows = in_slices(df, at)
    before, total = [], 0
    sums = {r[SLICE]: r["sum"] for r in rows.groupBy(SLICE).agg(F.sum(change).alias("sum")).collect()}
    for part in range(max(sums, default=0) + 1):
        before.append(total)
        total += sums.get(part) or 0
    start = F.get(F.array(*[F.lit(b).cast("long") for b in before]), F.col(SLICE))
    return rows.withColumn(name, start + F.sum(change).over(Window.partitionBy(SLICE).orderBy(at))).drop(SLICE)
