"""Refreshed totals against totals worked out anew for every day (rows made up for the tests)."""

from __future__ import annotations

import random

import pytest

from orderlake.plans import changed_totals
from tests.rows import catalog, feed, order, product, ts

CATEGORIES = ("Kitchen", "Garden", None)


def made_up_rows(seed: int, days: int):
    """Orders with corrections, copies, missing values and products that change their category."""
    pick = random.Random(seed)
    orders, listings = [], []
    for seq in range(days * 8):
        day = seq // 8
        orders.append(order(seq, pick.choice([None, *range(12)]), prod=pick.choice([None, 10, 11, 12]),
                            qty=pick.choice(["1", "2", "x"]), price=pick.choice(["0.10", "3.33", "1e16"]),
                            date=pick.choice(["2024-01-01", "2024-01-02", "no date"]), at=ts(day, seq % 8)))
        if pick.random() < 0.1:
            orders.append(orders[-1])
    for day in range(days):
        if pick.random() < 0.6:
            listings.append(product(pick.choice(["10", "011", "x"]), category=pick.choice(CATEGORIES), at=ts(day, 5)))
    return orders, listings


def totals_after(orders, listings, day):
    """Members of every total at the end of a day: (section, key) -> {order: amount}."""
    current = {}
    for r in sorted((r for r in orders if r[1] is not None and r[10] < ts(day + 1)), key=lambda r: (r[10], r[0])):
        current[r[1]] = r
    category = {int(p[0]): p[2] for p in sorted((p for p in listings if p[5] < ts(day + 1)), key=lambda p: p[5])
                if p[0].isdigit()}
    totals = {}
    for oid, r in current.items():
        amount = int(r[4]) * float(r[5]) if r[4] != "x" else None
        date = r[6] if r[6] != "no date" else None
        totals.setdefault(("daily_totals", date), {})[oid] = amount
        totals.setdefault(("category_totals", category.get(r[3])), {})[oid] = amount
    return totals


def expected_changes(orders, listings, days):
    before, out = {}, {}
    for day in range(days):
        now = totals_after(orders, listings, day)
        for key in before.keys() | now.keys():
            if before.get(key) != now.get(key):
                amounts = [a for a in now.get(key, {}).values() if a is not None]
                out[(day, *key)] = (len(now.get(key, {})), sum(amounts) if amounts else None)
        before = now
    return out


@pytest.mark.parametrize("seed, cuts", [(1, (9,)), (2, (4, 5, 9)), (3, (3, 9))])
def test_changes_equal_those_of_full_recomputation(spark, workdir, seed, cuts):
    orders, listings = made_up_rows(seed, 9)
    start = 0
    for end in cuts:
        changed_totals.refresh_totals(
            feed(spark, [r for r in orders if ts(start) <= r[10] < ts(end)]),
            catalog(spark, [p for p in listings if ts(start) <= p[5] < ts(end)]), workdir)
        start = end
    got = {((r["run_date"] - ts(0).date()).days, r["section"],
            str(r["order_date"]) if r["order_date"] else r["category"]): (r["order_count"], r["total_revenue"])
           for r in changed_totals.read_changes(spark, workdir).collect()}
    want = expected_changes(orders, listings, 9)
    assert got.keys() == want.keys()
    for key, (count, revenue) in want.items():
        assert got[key] == (count, revenue if revenue is None else pytest.approx(revenue, rel=1e-12)), key


def test_rows_that_came_before_change_nothing(spark, workdir):
    orders, listings = made_up_rows(4, 3)
    for _ in range(2):
        changed_totals.refresh_totals(feed(spark, orders), catalog(spark, listings), workdir)
        changes = sorted(map(str, changed_totals.read_changes(spark, workdir).collect()))
        first = changes if _ == 0 else first
    assert changes == first


def test_a_new_category_moves_stored_orders(spark, workdir):
    changed_totals.refresh_totals(feed(spark, [order(1, 1), order(2, 2, prod=11)]),
                                  catalog(spark, [product("10"), product("11")]), workdir)
    changed_totals.refresh_totals(feed(spark, []), catalog(spark, [product("10", category="Garden", at=ts(4))]), workdir)
    moved = {(r["category"], r["order_count"], r["total_revenue"])
             for r in changed_totals.read_changes(spark, workdir).where("run_date = '2024-01-05'").collect()}
    assert moved == {("Kitchen", 1, 10.0), ("Garden", 1, 10.0)}
    assert changed_totals.read_totals(spark, workdir).where("section = 'category_totals'").count() == 2


def test_nothing_arrived(spark, workdir):
    changed_totals.refresh_totals(feed(spark, []), catalog(spark, []), workdir)
    assert changed_totals.read_changes(spark, workdir).isEmpty()
