"""A hot buyer holding a third of all orders, and joins without broadcasting."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from orderlake.operators import analytics, merge
from orderlake.plans import queries

from rows import feed, order, ts


@pytest.fixture(scope="module")
def hot_orders(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1, 1501):
        cust = 1 if i % 3 == 0 else rnd.randint(2, 60)
        day = rnd.randint(0, 40)
        date = (dt.date(2024, 1, 1) + dt.timedelta(days=day)).isoformat()
        rows.append(order(i, 10_000 + i, cust=cust, prod=rnd.randint(1, 9),
                          qty=str(rnd.randint(1, 4)), price="2.50", date=date, at=ts(day, 1)))
    return rows


def test_sequence_of_hot_buyer_matches_brute_force(spark, hot_orders):
    orders = merge.current_orders(feed(spark, hot_orders).repartition(6))
    got = {r["order_id"]: (r["order_seq"], r["days_since_previous"])
           for r in analytics.customer_order_sequence(orders).collect()}
    by_buyer = {}
    for r in orders.collect():
        by_buyer.setdefault(r["customer_id"], []).append((r["order_date"], r["order_id"]))
    want = {}
    for seq in by_buyer.values():
        seq.sort()
        for k, (d, oid) in enumerate(seq):
            want[oid] = (k + 1, None if k == 0 else (d - seq[k - 1][0]).days)
    assert got == want
    assert sum(1 for r in hot_orders if r[2] == 1) == 500


def test_summary_of_hot_buyer(spark, hot_orders):
    orders = merge.current_orders(feed(spark, hot_orders))
    summary = {r["customer_id"]: r for r in
               analytics.customer_order_summary(orders, spark.createDataFrame([], "customer_id long"))
               .collect()}
    hot = [r for r in hot_orders if r[2] == 1]
    assert summary[1]["orders"] == len(hot)
    assert summary[1]["products"] == len({r[3] for r in hot})
    assert summary[1]["revenue"] == pytest.approx(sum(int(r[4]) * 2.5 for r in hot))


def test_joins_without_broadcast_give_the_same_facts(spark, sf_small):
    before = sorted(tuple(r) for r in queries.join_sales_facts(spark, sf_small).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = queries.join_sales_facts(spark, sf_small)
        text = df._jdf.queryExecution().executedPlan().toString()
        after = sorted(tuple(r) for r in df.collect())
        final = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in text and "SortMergeJoin" in final
    assert after == before
