"""What changed between two loads of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.dedup import row_hash
from orderlake.sources.catalog import data_columns


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two loads: ``inserted``, ``deleted`` or ``changed``.

    The rows of a key are compared as a collection in which the number of
    copies counts and the order does not; a null equals a null. Both tables have
    the same columns. ``n_old`` and ``n_new`` are the key's rows in each load.

    Rows are told apart by their SHA-256, so long texts stay where they are
    read. Copies are first counted by key and hash, which spreads a busy key.
    """
    if sorted(data_columns(old)) != sorted(data_columns(new)):
        raise ValueError("the two loads have different columns")

    def hashed(df: DataFrame, of_old: int) -> DataFrame:
        return df.select(F.col(f"`{key}`").alias(key), row_hash(sorted(data_columns(df))).alias("_row"), F.lit(of_old).alias("_old"))

    copies = hashed(old, 1).unionByName(hashed(new, 0)).groupBy(key, "_row").agg(F.sum("_old").alias("old"), F.sum(1 - F.col("_old")).alias("new"))
    change = F.when(F.col("n_old") == 0, "inserted").when(F.col("n_new") == 0, "deleted").otherwise("changed")
    return (
        copies.groupBy(key)
        .agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
        .where("differs")
        .select(key, change.alias("change"), "n_old", "n_new")
    )
