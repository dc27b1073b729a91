"""Cutting lineage with tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.config import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder once and read it back.

    Later steps then read files, so a lost executor costs a reread of its part
    and never the work that made the table.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
