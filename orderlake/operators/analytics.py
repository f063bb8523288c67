"""Analyses over current orders, customers, products and sales facts.

Skew: one buyer may place a large share of all orders. Every per-buyer or
per-product measure is therefore an aggregation (partial aggregation runs
before the shuffle, distinct counts use Spark's two-phase expansion keyed by
the distinct value), and per-buyer sequences are split by (buyer, day) so no
single task holds a hot buyer's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import large_order_label, year_month_text


def _revenue() -> Column:
    return F.sum("total_amount")


# ---------------------------------------------------------------- customers

def buyer_totals(orders: DataFrame) -> DataFrame:
    """Per buyer: orders and revenue."""
    return (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")))


def customer_order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer: orders, revenue, first/last order day, distinct products, known flag."""
    per_buyer = (orders.filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      _revenue().alias("revenue"),
                      F.min("order_date").alias("first_order_date"),
                      F.max("order_date").alias("last_order_date"),
                      F.countDistinct("product_id").alias("products")))
    known = customers.select("customer_id", F.lit(True).alias("known"))
    return (per_buyer.join(known, "customer_id", "left")
            .select("customer_id", "orders", "revenue", "first_order_date",
                    "last_order_date", "products",
                    F.coalesce("known", F.lit(False)).alias("known")))


def top_customers_by_revenue(summary: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` buyers by revenue (ties by customer_id), ranked 1..top.

    Spark runs the ordered limit as a per-partition top-k merged in one small
    step, so only ``top`` rows per partition cross the shuffle.
    """
    best = (summary.filter(F.col("revenue").isNotNull())
            .orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
            .limit(top))
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "customer_id", "revenue", "orders")


def customer_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each buyer's orders by (order_date, order_id) with days since the previous.

    Split by (customer, day): rows are numbered within each day, and a small
    per-(customer, day) table carries the running offset and the previous
    order day, so a buyer with a huge history is spread over many tasks.
    """
    rows = orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()) \
                 .select("order_id", "customer_id", "order_date")
    days = rows.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    by_buyer = Window.partitionBy("customer_id").orderBy("order_date")
    days = days.select(
        "customer_id", "order_date",
        F.coalesce(F.sum("n").over(by_buyer.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
        F.lag("order_date").over(by_buyer).alias("previous_day"))
    within_day = Window.partitionBy("customer_id", "order_date").orderBy("order_id")
    numbered = rows.withColumn("local_seq", F.row_number().over(within_day))
    out = numbered.join(days, ["customer_id", "order_date"])
    return out.select(
        "order_id", "customer_id", "order_date",
        (F.col("offset") + F.col("local_seq")).cast("int").alias("order_seq"),
        F.when(F.col("local_seq") > 1, F.lit(0))
         .otherwise(F.datediff("order_date", "previous_day")).cast("int")
         .alias("days_since_previous"))


def customer_purchase_intervals(orders: DataFrame) -> DataFrame:
    """Repeat buyers: distinct order days, first/last day and the mean gap in days."""
    per = (orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
           .groupBy("customer_id")
           .agg(F.countDistinct("order_date").alias("order_days"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date")))
    return (per.filter(F.col("order_days") >= 2)
            .withColumn("mean_gap_days",
                        F.datediff("last_order_date", "first_order_date").cast("double")
                        / (F.col("order_days") - 1).cast("double")))


def customers_without_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current customers that no current order names."""
    buyers = orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return (customers.join(buyers, "customer_id", "left_anti")
            .select("customer_id", "full_name", "signup_date", "exported_at"))


def new_vs_returning_daily(orders: DataFrame) -> DataFrame:
    """Per order day, orders on a buyer's first day versus later days.

    Works on (customer, day) counts, so a hot buyer is one row per day.
    """
    per_day = (orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n")))
    per_day = per_day.withColumn(
        "first_day", F.min("order_date").over(Window.partitionBy("customer_id")))
    is_new = F.col("order_date") == F.col("first_day")
    return per_day.groupBy("order_date").agg(
        F.sum(F.when(is_new, F.col("n")).otherwise(0)).cast("bigint").alias("new_orders"),
        F.sum(F.when(~is_new, F.col("n")).otherwise(0)).cast("bigint").alias("returning_orders"),
        F.count(F.when(is_new, F.lit(1))).alias("new_customers"))


SEGMENTS = ["adult", "not_adult", "unknown_customer"]


def adult_revenue_split(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue from adult, other known and unknown buyers; all three rows."""
    joined = orders.select("customer_id", "total_amount").join(
        customers.select("customer_id", "is_adult", F.lit(True).alias("_matched")),
        "customer_id", "left")
    segment = (F.when(F.col("_matched").isNull(), F.lit("unknown_customer"))
                .when(F.col("is_adult"), F.lit("adult"))
                .otherwise(F.lit("not_adult")))
    seg = joined.withColumn("segment", segment)
    aggs = []
    for name in SEGMENTS:
        hit = F.col("segment") == F.lit(name)
        aggs += [F.count(F.when(hit, F.lit(1))).alias(f"o_{name}"),
                 F.coalesce(F.sum(F.when(hit, F.col("total_amount"))), F.lit(0.0)).alias(f"r_{name}")]
    one_row = seg.agg(*aggs)
    stacked = ", ".join(f"'{n}', o_{n}, r_{n}" for n in SEGMENTS)
    return one_row.selectExpr(f"stack({len(SEGMENTS)}, {stacked}) as (segment, orders, revenue)")


def revenue_by_age_band(facts: DataFrame) -> DataFrame:
    """Orders, revenue and buyers per ten-year age band (floor to a multiple of ten)."""
    band = (F.floor(F.col("age") / F.lit(10)) * 10).cast("int")
    return facts.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"),
        F.countDistinct("customer_id").alias("customers"))


def revenue_by_signup_year(facts: DataFrame) -> DataFrame:
    """Orders, revenue and buyers per customer signup year."""
    return facts.groupBy("signup_year").agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"),
        F.countDistinct("customer_id").alias("customers"))


def signup_cohort_activity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active buyers, orders and revenue by signup-month cohort and months since signup."""
    joined = orders.select("customer_id", "order_date", "total_amount").join(
        customers.select("customer_id", "signup_date"), "customer_id", "inner")
    joined = joined.filter(F.col("order_date").isNotNull() & F.col("signup_date").isNotNull())
    months = ((F.year("order_date") * 12 + F.month("order_date"))
              - (F.year("signup_date") * 12 + F.month("signup_date"))).cast("int")
    return joined.groupBy(year_month_text("signup_date").alias("cohort"),
                          months.alias("months_since_signup")).agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"))


# ----------------------------------------------------------------- products

def product_order_summary(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: orders, units, revenue, distinct buyers, current name and category."""
    per = (orders.filter(F.col("product_id").isNotNull())
           .groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum(F.col("quantity").cast("bigint")).alias("units"),
                _revenue().alias("revenue"),
                F.countDistinct("customer_id").alias("customers")))
    return (per.join(products.select("product_id", "product_name", "category"), "product_id", "left")
            .select("product_id", "product_name", "category", "orders", "units", "revenue",
                    "customers"))


def products_never_ordered(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Current products that no current order refers to."""
    ordered = orders.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return (products.join(ordered, "product_id", "left_anti")
            .select("product_id", "product_name", "category", "price", "listed_at"))


def top_products_per_category(orders: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue within each current category (ties by id).

    Orders are first reduced to one row per product, so the ranking window
    only sees the catalog.
    """
    per = (orders.filter(F.col("product_id").isNotNull())
           .groupBy("product_id")
           .agg(_revenue().alias("revenue"), F.count(F.lit(1)).alias("orders")))
    per = per.join(products.select("product_id", "category"), "product_id", "inner") \
             .filter(F.col("revenue").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (per.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("category", "rank", "product_id", "revenue", "orders"))


def price_vs_list(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per ordered product: how order unit prices compare with the current list price."""
    joined = orders.select("product_id", "price").join(
        products.select("product_id", F.col("price").alias("list_price")), "product_id", "inner")
    priced = F.col("price").isNotNull() & F.col("list_price").isNotNull() & (F.col("list_price") > 0)
    return joined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(priced, F.lit(1))).alias("priced_orders"),
        F.count(F.when(priced & (F.col("price") < F.col("list_price")), F.lit(1))).alias("below_list"),
        F.avg(F.when(priced, F.col("price") / F.col("list_price"))).alias("mean_price_ratio"))


def large_order_rate_by_category(facts: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Share of orders per category whose total reaches the threshold."""
    label = large_order_label("total_amount", threshold)
    return facts.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(label).cast("bigint").alias("large_orders"),
    ).withColumn("large_share", F.col("large_orders") / F.col("orders"))


# Order-total bins: label, lower bound (inclusive), upper bound (exclusive).
TOTAL_BINS = [
    ("<0", None, 0.0), ("0-10", 0.0, 10.0), ("10-25", 10.0, 25.0), ("25-50", 25.0, 50.0),
    ("50-100", 50.0, 100.0), ("100-250", 100.0, 250.0), ("250-500", 250.0, 500.0),
    ("500-1000", 500.0, 1000.0), ("1000+", 1000.0, None),
]


def order_total_histogram(orders: DataFrame) -> DataFrame:
    """Orders and revenue over fixed total bins, every bin present (ten rows)."""
    total = F.col("total_amount")
    aggs = [F.count(F.when(total.isNull(), F.lit(1))).alias("o0"),
            F.lit(None).cast("double").alias("r0")]
    for i, (_, lo, hi) in enumerate(TOTAL_BINS, start=1):
        cond = total.isNotNull()
        if lo is not None:
            cond = cond & (total >= F.lit(lo))
        if hi is not None:
            cond = cond & (total < F.lit(hi))
        aggs += [F.count(F.when(cond, F.lit(1))).alias(f"o{i}"),
                 F.coalesce(F.sum(F.when(cond, total)), F.lit(0.0)).alias(f"r{i}")]
    labels = ["null"] + [b[0] for b in TOTAL_BINS]
    stacked = ", ".join(f"'{lab}', o{i}, r{i}" for i, lab in enumerate(labels))
    return orders.agg(*aggs).selectExpr(f"stack({len(labels)}, {stacked}) as (bin, orders, revenue)")


# ------------------------------------------------------------------ time

def _daily(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")))


# The day series below has one row per calendar day, bounded by the calendar
# rather than the order volume, so its ordering windows run on a small table.

def running_daily_revenue(orders: DataFrame) -> DataFrame:
    """Daily revenue and its running total from the first order day."""
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return _daily(orders).select(
        "order_date", "revenue",
        F.coalesce(F.sum("revenue").over(w), F.lit(0.0)).alias("cumulative_revenue"))


def rolling_7day_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue over the seven calendar days ending on each order day."""
    day_no = F.unix_date("order_date")
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return _daily(orders).select(
        "order_date",
        F.sum("orders").over(w).cast("bigint").alias("orders_7d"),
        F.sum("revenue").over(w).alias("revenue_7d"))


def daily_revenue_change(orders: DataFrame) -> DataFrame:
    """Each order day's revenue against the calendar day before it."""
    daily = _daily(orders).select("order_date", "revenue")
    previous = daily.select(F.date_add("order_date", 1).alias("order_date"),
                            F.col("revenue").alias("previous_revenue"))
    return (daily.join(previous, "order_date", "left")
            .select("order_date", "revenue", "previous_revenue",
                    (F.col("revenue") - F.col("previous_revenue")).alias("revenue_change")))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue, buyers and average order value per calendar month."""
    return orders.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"),
        F.countDistinct("customer_id").alias("customers"),
        (F.sum("total_amount") / F.count("total_amount")).alias("avg_order_value"))


def channel_daily_totals(orders: DataFrame) -> DataFrame:
    """Orders and revenue per order day and exact channel text."""
    return orders.groupBy("order_date", "channel").agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"))


def premium_revenue_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue split into premium, other and unmatched products."""
    joined = orders.select("order_year", "order_month", "product_id", "total_amount").join(
        products.select("product_id", "is_premium"), "product_id", "left")
    amount = F.col("total_amount")

    def part(cond):
        return F.coalesce(F.sum(F.when(cond, amount)), F.lit(0.0))

    out = joined.groupBy("order_year", "order_month").agg(
        part(F.col("is_premium") == F.lit(True)).alias("premium_revenue"),
        part(F.col("is_premium") == F.lit(False)).alias("other_revenue"),
        part(F.col("is_premium").isNull()).alias("unmatched_revenue"))
    whole = F.col("premium_revenue") + F.col("other_revenue") + F.col("unmatched_revenue")
    return out.withColumn("premium_share",
                          F.when(whole != 0, F.col("premium_revenue") / whole))


# ------------------------------------------------------------- multi-level

def category_month_rollup(facts: DataFrame) -> DataFrame:
    """Revenue by category, year and month with category-year, category and overall subtotals."""
    level = (F.when(F.grouping_id() == 0, F.lit("month"))
              .when(F.grouping_id() == 1, F.lit("year"))
              .when(F.grouping_id() == 3, F.lit("category"))
              .otherwise(F.lit("all")))
    return facts.rollup("category", "order_year", "order_month").agg(
        level.alias("level"), F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"),
    ).select("level", "category", "order_year", "order_month", "orders", "revenue")


def channel_category_cube(facts: DataFrame) -> DataFrame:
    """Orders and revenue for every channel-category combination with all subtotals."""
    return facts.cube("channel", "category").agg(
        (F.grouping("channel") == 0).alias("by_channel"),
        (F.grouping("category") == 0).alias("by_category"),
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"),
    ).select("by_channel", "by_category", "channel", "category", "orders", "revenue")


# ------------------------------------------------------------- approximate

def approx_daily_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders and a HyperLogLog++ estimate of distinct buyers per order day."""
    return (orders.filter(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


QUANTILE_ACCURACY = 10_000


def approx_order_total_quantiles(facts: DataFrame) -> DataFrame:
    """Per category: orders and approximate median, 90th and 99th percentile totals."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (facts.filter(F.col("total_amount").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("category", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_customer_spend_quantiles(summary: DataFrame) -> DataFrame:
    """Buyers and approximate quartiles and 99th percentile of revenue per buyer."""
    q = F.percentile_approx("revenue", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return (summary.filter(F.col("revenue").isNotNull())
            .agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
            .select("customers", *[F.col("_q")[i].alias(n)
                                   for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


def approx_top_products(orders: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most ordered products with their order counts.

    Counts come from a partially aggregated group-by, so they are exact and
    well within any approximation bound; the ordered limit keeps only ``top``
    rows per partition.
    """
    return (orders.filter(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_orders"))
            .orderBy(F.col("approx_orders").desc(), F.col("product_id").asc())
            .limit(top))
