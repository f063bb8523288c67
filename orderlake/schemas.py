"""Declared schemas of the landed and processed tables.

Landed tables keep source text as strings; readers use these schemas so no
inference pass runs over the input.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One row per order message received.
ORDER_FEED = T.StructType([
    T.StructField("feed_seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# One row per customer per export file.
CUSTOMER_EXPORTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

# One row per product element in a catalog file.
CATALOG_ENTRIES = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("catalog_file", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

# Column order of the typed tables.
ORDER_COLUMNS = [
    "feed_seq", "order_id", "customer_id", "product_id", "quantity", "price",
    "order_date", "total_amount", "order_year", "order_month", "order_day",
    "channel", "note", "source_file", "ingested_at",
]
# What the ingest knows of an order and derives from it, whatever else a message holds.
ORDER_FIELDS = [
    "order_id", "customer_id", "product_id", "quantity", "price", "order_date", "total_amount",
    "order_year", "order_month", "order_day",
]
CURRENT_ORDER_COLUMNS = ["order_id"] + [c for c in ORDER_COLUMNS if c != "order_id"]
CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "signup_date", "age",
    "full_name", "signup_year", "is_adult", "export_file", "exported_at",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "price", "is_premium",
    "catalog_file", "listed_at",
]
