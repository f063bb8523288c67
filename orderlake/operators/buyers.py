"""Buyer scores, early revenue by signup cohort, and customer numbers of the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.operators.quality import email_key
from orderlake.session import staged

#: Scores run from 1 to this.
BEST_SCORE = 5


def nth_smallest(rows: DataFrame, column: str, places: list[int]) -> list:
    """The values at the given places (from 1) when all rows are sorted by a column, exactly.

    Rows are counted per value, values are dealt out by range, and a running sum over the
    ranges says how many rows come before each, so no task sorts the whole column.
    """
    ranges = staged(rows.groupBy(column).agg(F.count("*").alias("n"))
                    .repartitionByRange(column).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("range").agg(F.sum("n").alias("rows"))
              .select("range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    so_far = F.col("start") + F.sum("n").over(Window.partitionBy("range").orderBy(column))
    placed = ranges.join(starts, "range").withColumn("so_far", so_far)
    return list(placed.agg(*[F.min(F.when(F.col("so_far") >= place, F.col(column))).alias(f"p{i}")
                             for i, place in enumerate(places)]).first())


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score every buyer on how recently, how often and for how much they bought.

    A score is 1 plus the number of fifths of all buyers that are strictly worse, so equal
    values get equal scores. Amounts are compared after rounding to cents.
    """
    dated = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    buyers = staged(dated.groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"), F.count("*").alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("monetary"))
        .withColumn("cents", F.round("monetary", 2)), "buyers")
    n, latest = buyers.agg(F.count("*"), F.max("last_date")).first()
    places = [-(-n * k // BEST_SCORE) for k in range(1, BEST_SCORE)]

    def score(column: str):
        total = F.lit(1)
        for cut in nth_smallest(buyers, column, places):
            total = total + (F.col(column) > F.lit(cut)).cast("int")
        return total

    return buyers.select(
        "customer_id", F.datediff(F.lit(latest), "last_date").alias("recency_days"),
        "frequency", "monetary", score("last_date").alias("recency_score"),
        score("frequency").alias("frequency_score"), score("cents").alias("monetary_score"))


def early_revenue_by_cohort(orders: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Revenue of each signup month's customers in their first days, the signup day included.

    Orders are summed per buyer and day before the join, so that a buyer with very many
    orders brings no more rows than there are days.
    """
    daily = (orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
             .groupBy("customer_id", "order_date").agg(F.sum("total_amount").alias("amount")))
    signed_up = customers.where("signup_date IS NOT NULL").select("customer_id", "signup_date")
    age = F.datediff("order_date", "signup_date")
    early = (daily.join(signed_up, "customer_id").where((age >= 0) & (age < days))
             .groupBy("customer_id").agg(F.sum("amount").alias("amount"), F.lit(True).alias("bought")))
    return (signed_up.join(early, "customer_id", "left")
            .groupBy(F.date_format("signup_date", "yyyy-MM").alias("cohort"))
            .agg(F.count("*").alias("customers"), F.count("bought").alias("buyers"),
                 F.sum("amount").alias("revenue"))
            .withColumn("revenue_per_buyer", F.col("revenue") / F.col("buyers")))


def identity_groups(exports: DataFrame) -> DataFrame:
    """Customer numbers that share an email address, directly or through others.

    Every address links its customers to the smallest of them, which takes one link per
    customer and address however many share it. Texts without an @ are no addresses.
    """
    held = staged(exports.select("customer_id", email_key().alias("email_key")).distinct(), "emails")
    addresses = held.where(F.contains("email_key", F.lit("@")))
    first = staged(addresses.groupBy("email_key").agg(F.min("customer_id").alias("first")), "first")
    links = addresses.join(first, "email_key").where("customer_id != first")
    found = connected_components(links, "customer_id", "first")
    groups = staged(held.select("customer_id").distinct()
                    .join(found.withColumnRenamed("id", "customer_id"), "customer_id", "left")
                    .select("customer_id", F.coalesce("component", "customer_id").alias("group_id")),
                    "groups")
    sizes = staged(groups.groupBy("group_id").agg(F.count("*").alias("group_size")), "group-sizes")
    return groups.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
