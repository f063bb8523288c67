"""Merges, joins, the sales report and its reconciliation on small built rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import enrich, merge, metrics, quality
from orderlake.plans import jobs

from rows import catalog, customer, exports, feed, order, product, ts


def current(spark, rows):
    return {r["order_id"]: r for r in merge.current_orders(feed(spark, rows)).collect()}


def test_latest_arrival_wins_then_largest_feed_seq(spark):
    rows = [order(1, 100, qty="1", at=ts(0, 1)), order(2, 100, qty="5", at=ts(0, 3)),
            order(3, 100, qty="9", at=ts(0, 2)),              # older correction arriving late
            order(4, 200, qty="1", at=ts(1)), order(5, 200, qty="2", at=ts(1)),
            order(5, 200, qty="2", at=ts(1)),                  # redelivered copy
            order(6, None, qty="7")]                           # no order id
    got = current(spark, rows)
    assert set(got) == {100, 200}
    assert got[100]["quantity"] == 5 and got[100]["feed_seq"] == 2
    assert got[200]["feed_seq"] == 5


def test_merge_is_idempotent_and_order_independent(spark):
    rows = [order(i, i % 7, qty=str(i), at=ts(i % 3)) for i in range(1, 60)]
    once = merge.current_orders(feed(spark, rows))
    shuffled = merge.current_orders(feed(spark, list(reversed(rows))).repartition(5))
    again = merge.current_orders(feed(spark, rows + rows))
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(once) == key(shuffled) == key(again)


def test_customer_ties_break_on_file_then_raw_text(spark):
    rows = [customer(1, email="b@x", file="c1.csv", at=ts(5)),
            customer(1, email="a@x", file="c2.csv", at=ts(5)),
            customer(1, email="z@x", file="c0.csv", at=ts(4)),
            customer(2, first=None, file="c1.csv", at=ts(1)),
            customer(2, first="Bo", file="c1.csv", at=ts(1))]
    got = {r["customer_id"]: r for r in merge.current_customers(exports(spark, rows)).collect()}
    assert got[1]["email"] == "a@x"
    assert got[2]["first_name"] == "Bo"


def test_products_merge_padded_ids(spark):
    rows = [product("00100123", price="5.00", at=ts(1)), product("100123", price="6.00", at=ts(2)),
            product("SKU-100123", price="7.00", at=ts(3))]
    got = merge.current_products(catalog(spark, rows)).collect()
    assert [(r["product_id"], r["price"]) for r in got] == [(100123, 6.0)]


def test_sales_facts_keep_unmatched_orders(spark):
    orders = merge.current_orders(feed(spark, [order(1, 1, cust=1, prod=10),
                                               order(2, 2, cust=99, prod=99),
                                               order(3, 3, cust=None, prod=None)]))
    customers = merge.current_customers(exports(spark, [customer(1, age="17")]))
    products = merge.current_products(catalog(spark, [product("10", category=None)]))
    facts = {r["order_id"]: r for r in enrich.sales_facts(orders, customers, products).collect()}
    assert len(facts) == 3
    assert facts[1]["age"] == 17 and facts[1]["is_adult"] is False and facts[1]["category"] is None
    assert facts[2]["age"] is None and facts[2]["is_premium"] is None


def test_training_set_renames_list_price(spark):
    orders = merge.current_orders(feed(spark, [order(1, 1, prod=10, price="8.0")]))
    products = merge.current_products(catalog(spark, [product("10", price="12.0")]))
    customers = merge.current_customers(exports(spark, [customer(1)]))
    row = enrich.training_set(orders, customers, products).first()
    assert row["price"] == 8.0 and row["list_price"] == 12.0


def test_report_totals_order_and_nulls(spark, workdir):
    rows = [order(1, 1, prod=10, qty="2", price="19.99", date="2023-11-15"),
            order(2, 2, prod=11, qty="1", price="5.49", date="2023-11-16"),
            order(3, 3, prod=12, qty="x", price="1.00", date="2023-11-16"),
            order(4, 4, prod=99, qty="1", price="1.00", date="bad"),
            order(5, 5, prod=10, qty="abc", price="2.00", date="2023-11-20")]
    orders = merge.current_orders(feed(spark, rows))
    products = merge.current_products(catalog(spark, [product("10", category="Tools"),
                                                      product("11", category="Gadgets"),
                                                      product("12", category="Gadgets")]))
    customers = merge.current_customers(exports(spark, [customer(1, age="20")]))
    facts = enrich.sales_facts(orders, customers, products)
    daily = metrics.daily_totals(facts).collect()
    assert daily[0]["order_date"] is None
    assert [r["order_date"] for r in daily[1:]] == sorted(r["order_date"] for r in daily[1:])
    nov20 = [r for r in daily if r["order_date"] == dt.date(2023, 11, 20)][0]
    assert nov20["order_count"] == 1 and nov20["total_revenue"] is None
    cats = metrics.category_totals(facts).collect()
    assert [r["category"] for r in cats] == [None, "Gadgets", "Tools"]
    path = os.path.join(workdir, "report")
    jobs.build_sales_report(facts, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path)
                   if f.endswith(".json"))
    doc = json.loads(text)
    assert set(doc) == {"daily_totals", "category_totals", "age_statistics"}
    assert doc["daily_totals"][0]["order_date"] is None
    assert {"order_date": "2023-11-20", "order_count": 1, "total_revenue": None} in doc["daily_totals"]
    assert doc["age_statistics"] == {"average_age": 20.0}
    back = jobs.read_sales_report(spark, path).first()
    assert back["category_totals"][0]["category"] is None


def test_average_age_weighted_by_orders(spark):
    orders = merge.current_orders(feed(spark, [order(1, 1, cust=1), order(2, 2, cust=1),
                                               order(3, 3, cust=2)]))
    customers = merge.current_customers(exports(spark, [customer(1, age="20"),
                                                        customer(2, age="50")]))
    products = merge.current_products(catalog(spark, [product("10")]))
    facts = enrich.sales_facts(orders, customers, products)
    assert metrics.average_age(facts).first()[0] == pytest.approx(30.0)


def test_scaled_revenue_independent_of_partitioning(spark):
    rows = [order(i, i, price=f"{(i * 7919) % 1000 / 7:.2f}") for i in range(1, 400)]
    facts = merge.current_orders(feed(spark, rows)).withColumn("category", F.lit("c"))
    one = metrics.category_totals(facts.coalesce(1), scale=2).first()["total_revenue"]
    many = metrics.category_totals(facts.repartition(8), scale=2).first()["total_revenue"]
    assert one == many


def test_profile_of_an_empty_feed_names_every_column(spark):
    rows = quality.profile_columns(feed(spark, [])).collect()
    assert {tuple(r) for r in rows} == {(c, 0, 0, 0) for c in schemas.ORDER_FEED.fieldNames()}


def test_profile_counts_exact_values(spark):
    rows = feed(spark, [order(1, 1, channel="web"), order(1, 1, channel="web"), order(2, None, channel="Web"),
                        order(3, 3, channel=None)])
    found = {r["column_name"]: (r["row_count"], r["nulls"], r["distinct_values"])
             for r in quality.profile_columns(rows).collect()}
    assert [found[c] for c in ("feed_seq", "order_id", "channel", "note", "ingested_at")] == [
        (4, 0, 3), (4, 1, 2), (4, 1, 2), (4, 4, 0), (4, 0, 3)]


def test_reconciliation_of_no_orders(spark):
    none = merge.current_orders(feed(spark, []))
    row = quality.report_reconciliation(none, none.withColumn("category", F.lit("x"))).first()
    assert row["orders"] == row["daily_orders"] == row["category_orders"] == 0
