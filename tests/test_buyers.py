"""Buyer scores, identity groups and published batches on small and given rows."""

from __future__ import annotations

import random

from orderlake.operators import buyers
from orderlake.plans import jobs, queries
from orderlake.plans.lake import Lake
from rows import customer, exports, feed, order, ts


def test_nth_smallest_counts_ties(spark):
    random.seed(3)
    values = [random.choice([0, 0, 0, 5, random.randint(1, 400)]) for _ in range(900)]
    rows = spark.createDataFrame([(v,) for v in values], "v int")
    places = [1, 180, 360, 540, 900]
    assert buyers.nth_smallest(rows, "v", places) == [sorted(values)[p - 1] for p in places]


def test_identity_groups_follow_chains_and_past_exports(spark):
    rows = [customer(i, email=f"p{i}@example.com") for i in range(1, 41)]
    rows += [customer(i, email=f" P{i + 1}@example.com ", at=ts(1)) for i in range(1, 40)]
    rows += [customer(50, email="no-email"), customer(51, email="no-email"), customer(52, email=None)]
    got = {tuple(r) for r in buyers.identity_groups(exports(spark, rows)).collect()}
    assert got == {(i, 1, 40) for i in range(1, 41)} | {(i, i, 1) for i in (50, 51, 52)}


def test_identity_groups_match_merged_sets(spark, odd_dir):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in Lake(spark, odd_dir).customer_exports.select("customer_id", "email").collect():
        root(r.customer_id)
        if r.email and "@" in r.email:
            a, b = root(r.customer_id), root(("email", r.email.strip().lower()))
            parent[b] = a
    groups = {}
    for x in list(parent):
        if not isinstance(x, tuple):
            groups.setdefault(root(x), []).append(x)
    want = {(x, min(g), len(g)) for g in groups.values() for x in g}
    got = [tuple(r) for r in queries.customer_identity_groups(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_held_back_days_stay_out_of_the_orders(spark, workdir):
    good = [order(i, i, at=ts(0)) for i in range(1, 21)]
    bad = [order(i, i, price="abc" if i < 23 else "1", at=ts(1)) for i in range(21, 41)]
    one_fault = [order(i, i - 25, price="n/a" if i == 41 else "2", at=ts(2)) for i in range(41, 61)]
    target = f"{workdir}/current"
    report = jobs.publish_checked_batches(feed(spark, good + bad + one_fault + good), target)
    assert [tuple(r)[1:] for r in report.orderBy("batch_date").collect()] == [
        (20, 0, True, 20), (20, 2, False, 0), (20, 1, True, 15)]
    assert spark.read.parquet(f"{target}/orders").count() == 35
    assert spark.read.parquet(f"{target}/held_back").count() == 20
