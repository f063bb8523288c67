"""Pair counts, order-independent sums and buyer summaries against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction

import pytest

from orderlake.operators import exact
from orderlake.plans import queries


AMOUNTS = [1e16, 1.0, -1e16, 0.1, 0.2, -0.3, 5e-324, -5e-324, 1e300, -1e300, 2.0 ** -1070, 3.5e300, 1 / 3, -0.0, 49.99]


def test_sums_do_not_depend_on_order_or_partitions(spark):
    rng = random.Random(4)
    rows = [(rng.choice("abc"), rng.choice([*AMOUNTS, rng.gauss(0, 1e9), rng.random()])) for _ in range(3000)]
    rows += [("tiny", 5e-324), ("tiny", 5e-324), ("one", 1e16), ("one", 1.0), ("one", -1e16), ("zero", -0.0),
             ("none", None), (None, 2.5), ("inf", math.inf), ("inf", 1.0), ("huge", 1.7e308), ("huge", 1.7e308),
             ("even", 2.0 ** 53), ("even", 1.0), ("odd", 2.0 ** 53), ("odd", 1.0), ("odd", 5e-324)]
    finite = [r for r in rows if r[0] not in ("inf", "huge")]
    want = {g: float(sum(Fraction(x) for k, x in finite if k == g and x is not None)) for g in {r[0] for r in finite}}
    want |= {"none": None, "inf": math.inf, "huge": math.inf}
    assert want["one"] == 1 and want["odd"] == 2.0 ** 53 + 2 and want["even"] == 2.0 ** 53
    for parts in (1, 7, 200):
        rng.shuffle(rows)
        frame = spark.createDataFrame(rows, "k string, x double").repartition(parts)
        got = {r["k"]: r["total"] for r in exact.exact_sums(frame, {"k": ["k"]}, "x", "total").collect()}
        assert got == want and math.copysign(1, got["zero"]) == 1


def test_revenue_totals(spark, odd_dir):
    got = {tuple(r)[:3]: r["total_revenue"] for r in queries.reproducible_revenue_totals(spark, odd_dir).collect()}
    daily = queries.daily_totals(spark, odd_dir).collect()
    by_category = queries.category_totals(spark, odd_dir).collect()
    assert len(got) == len(daily) + len(by_category) + 1
    want = {("day", r["order_date"], None): r["total_revenue"] for r in daily}
    want |= {("category", None, r["category"]): r["total_revenue"] for r in by_category}
    for key, value in want.items():
        assert (got[key] is None) == (value is None) and (value is None or got[key] == pytest.approx(value, rel=1e-12))
    known = [r["total_revenue"] for r in daily if r["total_revenue"] is not None]
    assert got["all", None, None] == pytest.approx(math.fsum(known), rel=1e-12)
