"""Typing rules for landed text, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.functions import (
    adult_flag, decimal_text_to_double, decimal_text_to_int, digits_to_long, fold_bucket,
    full_name, large_order_label, premium_flag, strict_date, utc_date,
)
from orderlake.operators.clean import type_customers, type_orders, type_products

from rows import catalog, customer, exports, feed, order, product, ts


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int_text(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = one_col(spark, ["3", " 4", "2.7", "-2.7", "1e1", "abc", "", None, "-1",
                              "3000000000", "2147483647", "-2147483648", "+5", ".5", "1e400",
                              "two", "1,5"], decimal_text_to_int)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [3, 4, 2, -2, 10, None, None, None, -1, None, 2147483647, -2147483648, 5, 0,
                   None, None, None]


def test_double_text(spark):
    got = one_col(spark, ["19.99", " 19.99 ", "-5.00", "1e2", "12,50", "$14.99", "", None, "NaN",
                          "n/a", "1,299.00", "Infinity", "\t7\n"], decimal_text_to_double)
    assert got == [19.99, 19.99, -5.0, 100.0, None, None, None, None, None, None, None, None, 7.0]


def test_strict_date(spark):
    got = one_col(spark, ["2020-02-29", "2020-02-30", "2024-1-5", "15/03/2024", "20240611",
                          "2024-06-11T10:15:00", " 2024-06-11", "", None], strict_date)
    assert got == [dt.date(2020, 2, 29)] + [None] * 8


def test_long_and_usual_numbers_follow_one_rule(spark):
    texts = ["7", "-7", "-0.5", "7.", "+7.0", "7d", "0x7", "7\n", "1" * 16, "9" * 400, "\u0667"]
    assert one_col(spark, texts, decimal_text_to_double) == [
        7.0, -7.0, -0.5, 7.0, 7.0, None, None, 7.0, 1111111111111111.0, None, None]


def test_dates_are_read_without_a_formatter(spark):
    df = spark.createDataFrame([("0004-02-29",), ("2023-02-29",), ("+2024-01-01",), ("2024-01-01\n",)], "v string")
    typed = df.select(strict_date("v"))
    assert [r[0] for r in typed.collect()] == [dt.date(4, 2, 29), None, None, None]
    assert "gettimestamp" not in typed._jdf.queryExecution().optimizedPlan().toString()


def test_digit_ids(spark):
    got = one_col(spark, ["007", "00100123", "SKU-100123", "x", " 7", "99999999999999999999", ""],
                  digits_to_long)
    assert got == [7, 100123, None, None, None, None, None]


def test_names_and_flags(spark):
    df = spark.createDataFrame([("Ann", "Lee", 17, 9.99), ("Ann", None, 18, 10.0),
                                (None, None, None, None), (" Ann ", "", 19, 10.01)],
                               "f string, l string, age int, price double")
    rows = df.select(full_name("f", "l"), adult_flag("age"), premium_flag("price")).collect()
    assert [tuple(r) for r in rows] == [("Ann Lee", False, False), ("Ann", True, True),
                                        ("", False, False), (" Ann  ", True, True)]


def test_large_order_label(spark):
    df = spark.createDataFrame([(49.99,), (50.0,), (None,)], "t double")
    assert [r[0] for r in df.select(large_order_label("t")).collect()] == [0, 1, 0]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(ts(0, 2),)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fold_bucket_matches_md5(spark):
    import hashlib
    ids = [1, 7000000001, 123456789]
    df = spark.createDataFrame([(i,) for i in ids], "order_id long")
    got = [r[0] for r in df.select(fold_bucket("order_id")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10000 for i in ids]
    assert got == want


def test_type_orders_keeps_every_row_and_text(spark):
    rows = [order(1, 5, qty="2", price="19.99", note="ünïcode\nline"),
            order(1, 5, qty="2", price="19.99", note="ünïcode\nline"),
            order(2, None, qty="abc", price="$1", date="2024-02-30", channel=" Web ")]
    out = type_orders(feed(spark, rows)).collect()
    assert len(out) == 3
    assert out[0]["total_amount"] == pytest.approx(39.98)
    assert (out[0]["order_year"], out[0]["order_month"], out[0]["order_day"]) == (2024, 1, 1)
    assert out[0]["note"] == "ünïcode\nline"
    assert out[2]["quantity"] is None and out[2]["total_amount"] is None
    assert out[2]["order_year"] is None and out[2]["channel"] == " Web "


def test_type_customers(spark):
    rows = [customer(1, first=" Ann ", last="", age="35.0"),
            customer(2, first=None, last=None, age="unknown", signup="09/10/2020"),
            customer(3, age="142"), customer(4, age="-1")]
    out = {r["customer_id"]: r for r in type_customers(exports(spark, rows)).collect()}
    assert out[1]["full_name"] == " Ann  " and out[1]["age"] == 35 and out[1]["is_adult"]
    assert out[2]["full_name"] == "" and out[2]["age"] is None and out[2]["is_adult"] is False
    assert out[2]["signup_date"] is None and out[2]["signup_year"] is None
    assert out[3]["age"] == 142 and out[4]["age"] == -1 and out[4]["is_adult"] is False


def test_type_products(spark):
    rows = [product("00100123", price="24.99"), product("SKU-1", price="NaN"),
            product("7", price=" 9.99 "), product("8", price="10"), product("9", price=None)]
    out = [(r["product_id"], r["price"], r["is_premium"])
           for r in type_products(catalog(spark, rows)).collect()]
    assert out == [(100123, 24.99, True), (None, None, False), (7, 9.99, False),
                   (8, 10.0, True), (9, None, False)]


def test_undeclared_columns_pass_through(spark):
    landed = feed(spark, [order(1, 5)]).selectExpr("' a ' AS `gift note`", "*", "'x' AS order_year")
    typed = type_orders(landed, raw_suffix="_raw")
    assert typed.columns[-4:] == ["gift note", "quantity_raw", "price_raw", "order_date_raw"]
    row = typed.first()
    assert row["gift note"] == " a " and row["order_year"] == 2024
    assert type_customers(exports(spark, [customer(1)]).selectExpr("*", "1 AS tier")).first()["tier"] == 1
    assert type_products(catalog(spark, [product("7")]).selectExpr("*", "2 AS shelf")).first()["shelf"] == 2
