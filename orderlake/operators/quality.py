"""Data-quality checks: quarantines, profiles, duplicates, orphans and variants."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import strip_space, utc_date
from orderlake.operators import metrics
from orderlake.operators.clean import type_customers, type_orders, type_products


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per feed_seq. Rows sharing a feed_seq are copies of one message,
    so any of them stands for it; partial aggregation drops copies map-side."""
    return feed.dropDuplicates(["feed_seq"])


def _failures(rules: list[tuple[str, Column, Column]]) -> Column:
    # An array holding (rule, raw_value) for every rule the row breaks.
    entries = [F.when(failed, F.struct(F.lit(name).alias("rule"), raw.alias("raw_value")))
               for name, failed, raw in rules]
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def _explode_failures(df: DataFrame, keys: list[str], rules) -> DataFrame:
    return (df.select(*keys, F.explode(_failures(rules)).alias("_f"))
              .select(*keys, F.col("_f.rule").alias("rule"), F.col("_f.raw_value").alias("raw_value")))


def _order_rules() -> list[tuple[str, Column, Column]]:
    null_text = F.lit(None).cast("string")
    return [
        ("missing_order_id", F.col("order_id").isNull(), null_text),
        ("missing_customer_id", F.col("customer_id").isNull(), null_text),
        ("missing_product_id", F.col("product_id").isNull(), null_text),
        ("bad_quantity", F.col("quantity").isNull(), F.col("quantity_raw")),
        ("bad_price", F.col("price").isNull(), F.col("price_raw")),
        ("bad_order_date", F.col("order_date").isNull(), F.col("order_date_raw")),
    ]


def quarantine_orders(feed: DataFrame) -> DataFrame:
    """One row per distinct message and broken rule, with the raw text checked."""
    typed = type_orders(distinct_messages(feed), raw_suffix="_raw")
    return _explode_failures(typed, ["feed_seq", "order_id"], _order_rules())


def checked_messages(feed: DataFrame) -> DataFrame:
    """Distinct typed messages with their arrival day and whether they break any rule."""
    typed = type_orders(distinct_messages(feed), raw_suffix="_raw")
    faulty = reduce(or_, [failed for _, failed, _ in _order_rules()])
    return (typed.withColumn("batch_date", utc_date("ingested_at")).withColumn("is_faulty", faulty)
            .drop("quantity_raw", "price_raw", "order_date_raw"))


def check_batches(messages: DataFrame, max_faulty_percent: int = 5) -> DataFrame:
    """Per arrival day: messages, faulty ones, and whether few enough are faulty to publish it."""
    return (messages.groupBy("batch_date")
            .agg(F.count("*").alias("messages"), F.count_if("is_faulty").alias("faulty"))
            .withColumn("published", F.col("faulty") * 100 <= F.col("messages") * max_faulty_percent))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip_space(c) == F.lit(""))


def quarantine_customers(exports: DataFrame) -> DataFrame:
    """One row per export row and broken rule (repeats stay), with the raw text."""
    typed = type_customers(exports, raw_suffix="_raw")
    rules = [
        ("bad_age", F.col("age").isNull(), F.col("age_raw")),
        ("bad_signup_date", F.col("signup_date").isNull(), F.col("signup_date_raw")),
        ("missing_email", _blank("email"), F.col("email")),
    ]
    return _explode_failures(typed, ["customer_id", "export_file"], rules)


def quarantine_products(catalog: DataFrame) -> DataFrame:
    """One row per catalog row and broken rule (repeats stay), with the raw text."""
    typed = type_products(catalog, raw_suffix="_raw")
    rules = [
        ("bad_product_id", F.col("product_id").isNull(), F.col("product_id_raw")),
        ("bad_price", F.col("price").isNull(), F.col("price_raw")),
        ("missing_category", _blank("category"), F.col("category")),
    ]
    out = _explode_failures(typed, ["product_id_raw", "catalog_file"], rules)
    return out.withColumnRenamed("product_id_raw", "product_id")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: all rows, nulls and the exact number of distinct non-null values.

    Each column is deduplicated on its own, in its own type, so a task holds the distinct values of
    one column at a time. Text is compared exactly, timestamps by instant.
    """
    def value(name: str, dtype: str) -> Column:
        exact = dtype in ("string", "tinyint", "smallint", "int", "bigint", "date", "timestamp")
        return F.col(name) if exact else F.col(name).cast("string")

    rows = F.count(F.lit(1)).alias("row_count")
    counts = df.agg(rows, *[F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(df.columns)])
    known = counts.select("row_count", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{i}").alias("nulls"))
        for i, c in enumerate(df.columns)])))
    distinct = [df.select(value(c, t).alias("value")).distinct()
                .agg(F.lit(c).alias("column_name"), F.count("value").alias("distinct_values")) for c, t in df.dtypes]
    return (known.join(reduce(DataFrame.unionByName, distinct), "column_name")
            .select("column_name", "row_count", "nulls", "distinct_values"))


def orphan_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders whose customer or product is null or unknown."""
    out = (orders.select("order_id", "customer_id", "product_id")
           .join(customers.select("customer_id", F.lit(True).alias("_c")), "customer_id", "left")
           .join(products.select("product_id", F.lit(True).alias("_p")), "product_id", "left")
           .select("order_id", "customer_id", "product_id",
                   F.col("_c").isNull().alias("missing_customer"),
                   F.col("_p").isNull().alias("missing_product")))
    return out.filter(F.col("missing_customer") | F.col("missing_product"))


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Messages (feed_seq) delivered in more than one row, with their copies."""
    return (feed.groupBy("feed_seq")
            .agg(F.first("order_id").alias("order_id"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def order_corrections(feed: DataFrame) -> DataFrame:
    """Orders sent in several messages, and whether quantity or price changed."""
    typed = type_orders(distinct_messages(feed.filter(F.col("order_id").isNotNull())))
    per = typed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.countDistinct(F.struct("quantity", "price")).alias("_variants"))
    return (per.filter(F.col("versions") > 1)
            .select("order_id", "versions", "first_ingested_at", "last_ingested_at",
                    (F.col("_variants") > 1).alias("changed")))


def late_arrivals(feed: DataFrame, min_lag_days: int = 1) -> DataFrame:
    """Distinct messages that arrived more than ``min_lag_days`` after their order day."""
    typed = type_orders(distinct_messages(feed)).filter(F.col("order_date").isNotNull())
    out = typed.select("feed_seq", "order_id", "order_date",
                       utc_date("ingested_at").alias("arrival_date"))
    out = out.withColumn("lag_days", F.datediff("arrival_date", "order_date"))
    return out.filter(F.col("lag_days") > min_lag_days)


def email_key() -> Column:
    """The email trimmed and in lower case, by which customers are compared."""
    return F.lower(strip_space("email"))


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Email keys (trimmed, lower-cased) shared by several current customers."""
    keyed = customers.select("customer_id", email_key().alias("email_key")) \
                     .filter(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    per = keyed.groupBy("email_key").agg(
        F.count("customer_id").alias("customers"),
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    return per.filter(F.col("customers") >= 2)


def category_variants(products: DataFrame) -> DataFrame:
    """Category keys (trimmed, lower-cased) spelled in more than one way."""
    keyed = products.filter(F.col("category").isNotNull()) \
                    .select("category", F.lower(strip_space("category")).alias("category_key"))
    per = keyed.groupBy("category_key").agg(
        F.sort_array(F.collect_set("category")).alias("spellings"),
        F.count(F.lit(1)).alias("products"))
    return per.filter(F.size("spellings") >= 2)


def report_reconciliation(orders: DataFrame, facts: DataFrame,
                          tolerance: float = 1e-9) -> DataFrame:
    """Whether daily totals, category totals and current orders agree; one row.

    The totals are those that ``metrics`` publishes, added up; the order count and
    revenue come from the current orders. ``facts`` are orders with their category.
    """
    base = orders.agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    daily = metrics.daily_totals(orders, ordered=False).agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("daily_orders"),
        F.sum("total_revenue").alias("daily_revenue"))
    by_category = metrics.category_totals(facts, ordered=False).agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("category_orders"),
        F.sum("total_revenue").alias("category_revenue"))
    cols = ["orders", "revenue", "daily_orders", "daily_revenue", "category_orders",
            "category_revenue"]
    row = (base.unionByName(daily, allowMissingColumns=True).unionByName(by_category, allowMissingColumns=True)
               .agg(*[F.first(x, ignorenulls=True).alias(x) for x in cols]))

    def close(a: str, b: str) -> Column:
        x, y = F.coalesce(F.col(a), F.lit(0.0)), F.coalesce(F.col(b), F.lit(0.0))
        scale = F.greatest(F.abs(x), F.abs(y), F.lit(1e-300))
        return F.abs(x - y) <= F.lit(tolerance) * scale

    agree = ((F.col("orders") == F.coalesce(F.col("daily_orders"), F.lit(0)))
             & (F.col("orders") == F.coalesce(F.col("category_orders"), F.lit(0)))
             & close("revenue", "daily_revenue") & close("revenue", "category_revenue"))
    return row.withColumn("agree", agree)
