"""Column functions and operators on small rows built here, odd rows included."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    coerce_timestamps,
    elapsed_days,
    item_total,
    month_label,
    parse_timestamp,
)
from orderlake.operators.dedup import dedup_audit, distinct_rows, duplicate_keys, keep_first
from orderlake.operators.joins import join_keep_order
from orderlake.operators.profile import column_profile, table_shape
from orderlake.sources.catalog import FILE_ORDER, drop_index, read_source
from orderlake.sources.typing import apply_types, type_verdicts


def test_parse_timestamp_accepts_only_the_source_layout(spark):
    cases = [
        ("2020-01-01 10:11:12", datetime(2020, 1, 1, 10, 11, 12)),
        ("2020-01-01T10:11:12", datetime(2020, 1, 1, 10, 11, 12)),
        ("2020-01-01 10:11:12.250", datetime(2020, 1, 1, 10, 11, 12, 250000)),
        ("2021-02-30 00:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("31/12/2020 10:00", None),
        ("NaT", None),
        ("n/a", None),
        ("", None),
        ("   ", None),
        (" 2020-01-01 10:11:12", None),
        ("2020-01-01", None),
        (None, None),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [e for _, e in cases]


def test_coerce_timestamps_uses_the_name_rule_and_leaves_other_columns(spark):
    df = spark.createDataFrame(
        [("2020-01-01 00:00:00", "2020-01-01 00:00:00", "2020-01-01 00:00:00", 5)],
        "order_purchase_timestamp string, order_approved_at string, Shipping_DATE string, update_time_n bigint",
    )
    out = coerce_timestamps(df)
    types = dict(out.dtypes)
    assert types["order_purchase_timestamp"] == "timestamp_ntz"
    assert types["order_approved_at"] == "string"
    assert types["Shipping_DATE"] == "timestamp_ntz"
    assert types["update_time_n"] == "bigint"
    assert out.columns == df.columns


def test_item_total_counts_null_and_nan_as_zero(spark):
    df = spark.createDataFrame(
        [(10.0, 1.0), (None, 2.0), (3.5, None), (float("nan"), 4.25), (8.02, float("nan")), (None, None)],
        "price double, freight_value double",
    )
    got = [r[0] for r in df.select(item_total()).collect()]
    assert got == [11.0, 2.0, 3.5, 4.25, 8.02, 0.0]
    assert [r[0] for r in df.select(item_total("price", None)).collect()] == [10.0, 0.0, 3.5, 0.0, 8.02, 0.0]


def test_month_label_and_elapsed_days(spark):
    df = spark.createDataFrame(
        [
            (datetime(2020, 2, 1), datetime(2021, 1, 31)),
            (datetime(2020, 2, 1), datetime(2021, 1, 31, 0, 0, 1)),
            (datetime(2020, 3, 10), datetime(2020, 3, 9)),
            (None, datetime(2020, 3, 9)),
        ],
        "p timestamp_ntz, d timestamp_ntz",
    )
    rows = df.select(month_label("p").alias("m"), elapsed_days("p", "d").alias("days")).collect()
    assert [r.m for r in rows] == ["2020-02", "2020-02", "2020-03", "NaT"]
    assert rows[0].days == 365.0
    assert rows[1].days > 365.0
    assert rows[2].days == -1.0
    assert rows[3].days is None


def test_drop_index_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], "index int, Index int, v int")
    assert drop_index(df).columns == ["Index", "v"]
    keep = spark.createDataFrame([(1, 2)], "Index int, v int")
    assert drop_index(keep).columns == ["Index", "v"]


def test_keep_first_follows_file_order_across_files(spark, tmp_path):
    # Two files; the first by path holds the first occurrence of k1 (row 1),
    # the second file holds an earlier-looking row that must not win.
    a = spark.createDataFrame([("k2", "a0", None), ("k1", "a1", "x")], "k string, v string, w string")
    b = spark.createDataFrame([("k1", "b0", None), (None, "b1", "y"), (None, "b2", "z")], "k string, v string, w string")
    root = tmp_path / "src.parquet"
    a.coalesce(1).write.parquet(str(root / "part-a"))
    b.coalesce(1).write.parquet(str(root / "part-b"))
    df = spark.read.parquet(str(root / "part-a"), str(root / "part-b")).select(
        "*", F.struct(F.col("_metadata.file_path"), F.lit(0).cast("bigint"), F.col("_metadata.row_index")).alias(FILE_ORDER)
    )
    got = {r.k: (r.v, r.w) for r in keep_first(df, "k").collect()}
    assert got == {"k1": ("a1", "x"), "k2": ("a0", None), None: ("b1", "y")}


def test_keep_first_on_a_source_keeps_whole_rows(spark, odd):
    customers = read_source(spark, odd, "customers")
    firsts = keep_first(customers, "customer_id")
    assert firsts.count() == customers.select("customer_id").distinct().count()
    # Every kept row exists whole in the source.
    cols = [c for c in customers.columns if c != FILE_ORDER]
    assert firsts.select(cols).exceptAll(customers.select(cols)).count() == 0
    # Deduplicating again changes nothing.
    assert keep_first(firsts, "customer_id").count() == firsts.count()


def test_distinct_rows_treats_null_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x"), ("A", None)], "k string, v string")
    assert sorted(distinct_rows(df).collect(), key=str) == sorted(
        [("a", None), ("a", "x"), ("A", None)], key=str
    )


def test_dedup_audit_and_duplicate_keys(spark):
    df = spark.createDataFrame(
        [("k1", "x"), ("k1", "x"), ("k2", "y"), ("k2", "z"), ("k3", "w"), (None, "n"), (None, "m")], "k string, v string"
    )
    audit = dedup_audit({"t": (df, "k")}).collect()[0]
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (7, 4, 3)
    dups = {r.key_value: (r.n_rows, r.n_versions) for r in duplicate_keys({"t": (df, "k")}).collect()}
    assert dups == {"k1": (2, 1), "k2": (2, 2)}


def test_join_keep_order_suffixes_and_null_keys(spark):
    left = spark.createDataFrame([("o1", 1, "a"), (None, 2, "b")], "order_id string, n int, note string")
    right = spark.createDataFrame([("o1", "r"), (None, "s")], "order_id string, note string")
    out = join_keep_order(left, right, "order_id", "left")
    assert out.columns == ["order_id", "n", "note_x", "note_y"]
    got = sorted(out.collect(), key=lambda r: r.n)
    assert [tuple(r) for r in got] == [("o1", 1, "a", "r"), (None, 2, "b", None)]


def test_type_verdicts(spark):
    # Invented text columns covering every verdict.
    rows = [
        ("01037", "1.5", "true", "y", "12d", "NA", " 7", None),
        ("-3", "2e3", "FALSE", "n", "3f", "", "8", None),
        ("NA", "nan", "null", "y", "NA", "null", "9", None),
        ("+42", "7", "True", "n", "1", "None", "10", None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string, h string")
    verdicts = {r.column_name: r.inferred_type for r in type_verdicts(df).collect()}
    assert verdicts == {
        "a": "bigint",
        "b": "double",
        "c": "boolean",
        "d": "string",
        "e": "string",
        "f": "string",
        "g": "string",
        "h": "string",
    }
    typed = apply_types(df, verdicts).collect()
    assert [r.a for r in typed] == [1037, -3, None, 42]
    assert [r.b for r in typed] == [1.5, 2000.0, None, 7.0]


def test_overflowing_integers_fall_back_to_double(spark):
    df = spark.createDataFrame([("9223372036854775808",), ("1",)], "a string")
    assert type_verdicts(df).collect()[0].inferred_type == "double"


def test_profiles_count_nan_as_missing(spark):
    df = spark.createDataFrame(
        [("a", 1.0, None), ("a", float("nan"), "x"), (None, 2.0, "x"), ("b", 2.0, "NA")],
        "s string, d double, t string",
    )
    shape = table_shape("t", df).collect()[0]
    assert (shape.n_rows, shape.n_columns, shape.n_missing) == (4, 3, 3)
    prof = {r.column_name: (r.n_rows, r.n_null, r.n_distinct) for r in column_profile("t", df).collect()}
    assert prof == {"s": (4, 1, 2), "d": (4, 1, 2), "t": (4, 1, 2)}
    assert not math.isnan(shape.n_missing)


@pytest.mark.parametrize("bad", ["", "x"])
def test_missing_source_fails_naming_it(spark, tmp_path, bad):
    from orderlake.sources.catalog import MissingSourceError, load_catalog

    with pytest.raises(MissingSourceError, match="customers"):
        load_catalog(spark, str(tmp_path / bad), ("customers",))


@pytest.mark.parametrize("hot", [["hot", None], ["hot"], [None], [], ["hot", "unseen"]])
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_split_join_equals_the_plain_join(spark, how, hot):
    from orderlake.operators.joins import hot_keys, split_join

    # One hot key holds most rows; null keys and unknown keys are present.
    big_rows = [("hot", i) for i in range(60)] + [(None, 100 + i) for i in range(20)]
    big_rows += [("k1", 200), ("k2", 201), ("zz", 202)]
    big = spark.createDataFrame(big_rows, "k string, n int")
    small = spark.createDataFrame([("hot", "H"), ("k1", "A"), ("k1", "B"), (None, "N")], "k string, v string")
    assert "hot" in hot_keys(big, "k", 0.3)
    got = split_join(big, small, "k", hot, how)
    expected = join_keep_order(big, small, "k", how)
    assert got.columns == expected.columns
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)
    if how == "left":
        assert got.where("k is null and v is null").count() == 20
    if how == "left_anti":
        assert got.where("k is null").count() == 20


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([("o1", 1), (None, 2)], "k string, n int")
    right = spark.createDataFrame([("o1", "a"), (None, "b")], "k string, v string")
    got = sorted(join_keep_order(left, right, "k", "left", null_safe=True).collect(), key=lambda r: r.n)
    assert [tuple(r) for r in got] == [("o1", 1, "a"), (None, 2, "b")]
    plain = sorted(join_keep_order(left, right, "k", "left").collect(), key=lambda r: r.n)
    assert [tuple(r) for r in plain] == [("o1", 1, "a"), (None, 2, None)]


def test_money_finer_than_a_cent_and_infinite(spark):
    from orderlake.functions.columns import money_sum

    df = spark.createDataFrame([(0.125, 0.004), (float("inf"), 1.0), (0.1, 0.2)], "price double, freight_value double")
    totals = df.select(item_total().alias("item_total"))
    assert [r[0] for r in totals.collect()] == [0.129, 1.0, 0.3]
    assert totals.agg(money_sum()).first()[0] == 1.429


def test_text_ending_in_a_line_break_is_no_value(spark):
    from orderlake.functions.columns import parse_timestamp
    from orderlake.sources.typing import type_verdicts

    df = spark.createDataFrame([("12\n", "1.5\n", "2020-01-01 10:00:00\n")], "a string, b string, t string")
    assert df.select(parse_timestamp("t")).first()[0] is None
    assert {r.inferred_type for r in type_verdicts(df).collect()} == {"string"}


def test_only_keys_that_reach_the_share_are_hot(spark):
    from orderlake.operators.joins import hot_keys

    df = spark.createDataFrame([("a",)] * 30 + [(None,)] * 30 + [(f"k{i}",) for i in range(240)], "k string")
    assert set(hot_keys(df, "k", 0.1)) == {"a", None}
    assert hot_keys(df.where("k like 'k%'"), "k", 0.01) == []
