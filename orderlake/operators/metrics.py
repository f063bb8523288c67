"""Sales metrics: daily and category totals, order-weighted age, the report row.

Aggregations use Spark's partial (map-side) aggregation, so each task sends
at most one row per group across the shuffle however skewed the orders are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def revenue_sum(col: str = "total_amount", scale: int | None = None):
    """Sum of non-null amounts; null when there are none.

    With ``scale`` the sum runs in exact decimal arithmetic and is cast back to
    double, so it no longer depends on row order.
    """
    if scale is None:
        return F.sum(col)
    return F.sum(F.col(col).cast(f"decimal(38,{scale})")).cast("double")


def daily_totals(facts: DataFrame, *, scale: int | None = None, ordered: bool = True) -> DataFrame:
    """Orders (non-null order_id) and revenue per order_date; null dates are one group."""
    out = (facts.groupBy(F.to_date("order_date").alias("order_date"))
                .agg(F.count("order_id").alias("order_count"),
                     revenue_sum(scale=scale).alias("total_revenue")))
    return out.orderBy(F.col("order_date").asc_nulls_first()) if ordered else out


def category_totals(facts: DataFrame, *, scale: int | None = None, ordered: bool = True) -> DataFrame:
    """Orders and revenue per exact category text, null first in binary order."""
    out = (facts.groupBy("category")
                .agg(F.count("order_id").alias("order_count"),
                     revenue_sum(scale=scale).alias("total_revenue")))
    return out.orderBy(F.col("category").asc_nulls_first()) if ordered else out


def average_age(facts: DataFrame) -> DataFrame:
    """Mean age over order rows with a known age (weighted by orders); one row."""
    return facts.agg(F.avg(F.col("age").cast("double")).alias("average_age"))


def sales_report(facts: DataFrame, *, scale: int | None = None) -> DataFrame:
    """The sales report as one row: sorted daily and category totals and the
    order-weighted average age.

    One grouping-sets aggregation computes all three parts in a single pass
    over the facts (per day, per category, overall), and one more fold turns
    its few rows into the report row. The lists hold one entry per order day
    and per category, bounded by the calendar and the catalog rather than by
    the number of orders; each is sorted by its first field, nulls first.
    """
    day = F.to_date("order_date").alias("order_date")
    parts = facts.select(day, "category", "order_id", "total_amount", "age").groupingSets(
        [["order_date"], ["category"], []], "order_date", "category").agg(
        F.grouping_id().alias("_set"),
        F.count("order_id").alias("order_count"),
        revenue_sum(scale=scale).alias("total_revenue"),
        F.avg(F.col("age").cast("double")).alias("average_age"))
    by_day, by_category, overall = 1, 2, 3

    def set_is(n: int):
        return F.col("_set") == F.lit(n)

    return parts.agg(
        F.sort_array(F.collect_list(F.when(set_is(by_day), F.struct(
            "order_date", "order_count", "total_revenue"))), True).alias("daily_totals"),
        F.sort_array(F.collect_list(F.when(set_is(by_category), F.struct(
            "category", "order_count", "total_revenue"))), True).alias("category_totals"),
        F.coalesce(F.first(F.when(set_is(overall), F.struct("average_age")), ignorenulls=True),
                   F.struct(F.lit(None).cast("double").alias("average_age")))
         .alias("age_statistics"))
