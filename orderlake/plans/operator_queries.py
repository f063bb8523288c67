"""One query per building block, over a folder of landed tables.

Each function shows a single operator at work on the whole landed tables:
the raw text next to its typed value, a flag next to its input, a sink's
effect read back from storage. Signatures are ``(spark, base_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import (
    adult_flag, decimal_text_to_double, decimal_text_to_int, digits_to_long, full_name as name_of,
    large_order_label, premium_flag, strict_date, strip_space,
)
from orderlake.operators import model
from orderlake.operators.clean import type_customers, type_orders, type_products
from orderlake.plans.lake import Lake
from orderlake.session import fresh_workspace
from orderlake.sources import sinks


def scan_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed order messages read from Parquet with the declared schema."""
    return Lake(spark, base_dir).order_feed


def cast_order_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw quantity and price text beside their typed values."""
    feed = Lake(spark, base_dir).order_feed
    return feed.select("feed_seq", F.col("quantity").alias("quantity_text"),
                       decimal_text_to_int("quantity").alias("quantity"),
                       F.col("price").alias("price_text"),
                       decimal_text_to_double("price").alias("price"))


def cast_customer_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer name and email text as exported, with the optional trimmed form."""
    exports = Lake(spark, base_dir).customer_exports
    return exports.select("customer_id", "export_file", "first_name", "last_name", "email",
                          strip_space("first_name").alias("first_name_trimmed"),
                          strip_space("last_name").alias("last_name_trimmed"),
                          strip_space("email").alias("email_trimmed"))


def cast_product_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw list price text beside the typed finite price."""
    catalog = Lake(spark, base_dir).catalog_entries
    return catalog.select("product_id", "catalog_file", F.col("price").alias("price_text"),
                          decimal_text_to_double("price").alias("price"))


def flag_adult(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed age beside the adult flag of every export row."""
    typed = type_customers(Lake(spark, base_dir).customer_exports)
    return typed.select("customer_id", "export_file", "age", adult_flag("age").alias("is_adult"))


def flag_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed list price beside the premium flag of every catalog row."""
    typed = type_products(Lake(spark, base_dir).catalog_entries)
    return typed.select("product_id", "catalog_file", "price",
                        premium_flag("price").alias("is_premium"))


def label_large_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order total beside the large-order label (50.0, inclusive) of every current order."""
    orders = Lake(spark, base_dir).orders
    return orders.select("order_id", "total_amount",
                         large_order_label("total_amount").alias("label"))


def fill_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category of every training row with a missing one filled as 'Unknown'."""
    rows = Lake(spark, base_dir).training_set
    return rows.select("order_id", "category",
                       F.coalesce("category", F.lit(model.UNKNOWN_CATEGORY)).alias("category_filled"))


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The narrow projection the reports read: order, day, total and category."""
    return Lake(spark, base_dir).sales_facts.select("order_id", "order_date", "total_amount",
                                                    "category")


def parse_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order and signup date text beside the strictly parsed dates."""
    lake = Lake(spark, base_dir)
    orders = lake.order_feed.select(F.lit("order_date").alias("field"), F.col("order_date").alias("text"),
                                    strict_date("order_date").alias("date"))
    signups = lake.customer_exports.select(F.lit("signup_date").alias("field"),
                                           F.col("signup_date").alias("text"),
                                           strict_date("signup_date").alias("date"))
    return orders.unionByName(signups)


def day_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day each sales fact is grouped under."""
    return Lake(spark, base_dir).sales_facts.select("order_id", F.to_date("order_date").alias("day"))


def order_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month and day of every typed order message."""
    return type_orders(Lake(spark, base_dir).order_feed).select(
        "feed_seq", "order_date", "order_year", "order_month", "order_day")


def signup_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signup date and year of every export row."""
    return type_customers(Lake(spark, base_dir).customer_exports).select(
        "customer_id", "export_file", "signup_date", "signup_year")


def order_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity times unit price of every typed order message."""
    return type_orders(Lake(spark, base_dir).order_feed).select(
        "feed_seq", "quantity", "price", "total_amount")


def full_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last name joined by a space, null parts skipped."""
    exports = Lake(spark, base_dir).customer_exports
    return exports.select("customer_id", "export_file", "first_name", "last_name",
                          name_of("first_name", "last_name").alias("full_name"))


def join_mixed_key_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric order product ids matched to the catalog's textual ids read as numbers.

    '007' matches 7 and text that is no number matches nothing; when several
    spellings name one product ('00100123', '100123') the order appears once
    per spelling, which is why the current tables key products by number.
    """
    lake = Lake(spark, base_dir)
    keys = lake.catalog_entries.select(F.col("product_id").alias("product_id_text"),
                                       digits_to_long("product_id").alias("product_id")) \
                               .filter(F.col("product_id").isNotNull()).distinct()
    return lake.orders.select("order_id", "product_id").join(keys, "product_id", "left")


def record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the training set, both folds: one for each current order."""
    return Lake(spark, base_dir).orders.agg(F.count(F.lit(1)).alias("record_count"))


def sink_file_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed orders written as a requested number of files; rows per written file."""
    path = f"{fresh_workspace(spark, 'four_files')}/processing/orders"
    sinks.write_table(type_orders(Lake(spark, base_dir).order_feed), path, num_files=4)
    return (spark.read.parquet(path).groupBy(F.input_file_name().alias("file"))
            .agg(F.count(F.lit(1)).alias("rows")))


def sink_parquet_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed orders written twice to one path; the second write replaces the first."""
    path = f"{fresh_workspace(spark, 'overwrite')}/processing/orders"
    typed = type_orders(Lake(spark, base_dir).order_feed)
    sinks.write_table(typed, path)
    sinks.write_table(typed, path)
    return spark.read.parquet(path)


def sink_skip_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed products written, then a second run whose input holds no product
    leaves them in place; the table read back holds the first run's rows."""
    path = f"{fresh_workspace(spark, 'skip_empty')}/processing/products"
    catalog = Lake(spark, base_dir).catalog_entries
    sinks.write_table_unless_empty(type_products(catalog), path)
    no_products = catalog.where(F.lit(False))
    sinks.write_table_unless_empty(type_products(no_products), path)
    return spark.read.parquet(path)


def evaluate_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact test-fold AUC of a model fitted on the training fold."""
    rows = Lake(spark, base_dir).stored_training_rows
    fitted = model.fit(rows.filter(F.col("fold") == "train"))
    scored = model.score(fitted, rows.filter(F.col("fold") == "test"))
    auc = model.exact_auc(scored)
    return spark.range(1).select(F.lit(auc).cast("double").alias("auc"))
