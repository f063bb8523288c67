"""Distinct buyers of any range of days, from one stored summary per day.

A summary is a HyperLogLog sketch. Sketches of several days merge into that of all their
buyers, so nobody who bought on several days counts twice, and no order is read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2 ** 14 registers, up to 16 KB a day: a standard error of 0.8%. Stored summaries depend on it.
SKETCH_BITS = 14


def daily_buyers(orders: DataFrame) -> DataFrame:
    """One row per order day: ``order_date`` and the sketch ``buyers`` of its customers."""
    known = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    return known.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))


def buyers_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """One row: about how many customers bought from ``first`` to ``last``, both included."""
    days = summaries.where(F.col("order_date").between(F.lit(first), F.lit(last)))
    return days.select(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0))
                       .alias("approx_customers"))


def active_buyers(summaries: DataFrame, window_days: Sequence[int] = (7, 28, 365)) -> DataFrame:
    """For each summarised day, about how many customers bought in the days up to it.

    Days without orders count as empty. The windows run over one row per calendar day.
    """
    number = F.datediff("order_date", F.lit(date(1970, 1, 1)))
    merged = F.array(*[F.struct(F.lit(n).alias("window_days"), F.hll_sketch_estimate(
        F.hll_union_agg("buyers").over(Window.orderBy("day").rangeBetween(1 - n, 0))).alias("approx_customers"))
        for n in window_days])
    return (summaries.withColumn("day", number).withColumn("windows", merged)
            .select("order_date", F.inline("windows")))
