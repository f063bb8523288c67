"""Upserts: current tables with one row per key, the latest version winning.

A merge here is a deterministic "latest per key" over every landed version:
the result does not depend on the order rows arrive or are merged in, so
re-merging rows already merged changes nothing. Spark plans it as one
shuffle by key followed by a per-key top-1 (a ``row_number`` window with a
group limit).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import digits_to_long
from orderlake.operators.clean import type_customers, type_orders, type_products

_RANK = "_version_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the first row under the ``newest_first`` ordering."""
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    # Dealt out by key first. Spark would otherwise also rank before the shuffle, for which each task sorts
    # all the rows it has read: millions, where files are well compressed. Keys have few versions.
    return (df.repartition(*keys).withColumn(_RANK, F.row_number().over(w))
              .filter(F.col(_RANK) == 1)
              .drop(_RANK))


def order_version() -> list[Column]:
    """Newest-first ordering of order messages: latest arrival, then largest feed_seq."""
    return [F.col("ingested_at").desc(), F.col("feed_seq").desc()]


def latest_order_messages(feed: DataFrame) -> DataFrame:
    """The landed message in force for each order_id, unchanged."""
    return latest_per_key(feed.filter(F.col("order_id").isNotNull()), ["order_id"], order_version())


def latest_customer_exports(exports: DataFrame) -> DataFrame:
    """The landed export row in force for each customer_id, unchanged."""
    newest = [F.col("exported_at").desc(), *map(_raw_desc, (
        "export_file", "first_name", "last_name", "email", "signup_date", "age"))]
    return latest_per_key(exports, ["customer_id"], newest)


def latest_catalog_entries(catalog: DataFrame) -> DataFrame:
    """The landed catalog row in force for each numeric product_id, unchanged."""
    newest = [F.col("listed_at").desc(), *map(_raw_desc, (
        "catalog_file", "product_id", "product_name", "category", "price"))]
    known = catalog.withColumn("_number", digits_to_long("product_id")).filter("_number IS NOT NULL")
    return latest_per_key(known, ["_number"], newest).drop("_number")


def current_orders(feed: DataFrame) -> DataFrame:
    """One row per non-null order_id: the latest arrival, then largest feed_seq.

    Exact redeliveries and unchanged replays count once; a correction
    replaces the earlier version.
    """
    return type_orders(latest_order_messages(feed)).select(*schemas.CURRENT_ORDER_COLUMNS)


def orders_as_of(feed: DataFrame, instant: str | Column) -> DataFrame:
    """The current orders table as it stood at ``instant`` (arrivals up to it)."""
    t = F.lit(instant).cast("timestamp") if isinstance(instant, str) else instant
    return current_orders(feed.filter(F.col("ingested_at") <= t))


def _raw_desc(c: str) -> Column:
    # Binary text comparison with null lowest, for a newest-first ordering.
    return F.col(c).desc_nulls_last()


def customer_version() -> list[Column]:
    """Newest-first ordering of customer export rows (raw texts break ties)."""
    return [F.col("exported_at").desc(), _raw_desc("export_file"), _raw_desc("first_name"),
            _raw_desc("last_name"), _raw_desc("email"), _raw_desc("signup_date_raw"),
            _raw_desc("age_raw")]


def current_customers(exports: DataFrame, *, adult_age: int = 18) -> DataFrame:
    """One row per customer_id: the latest export wins.

    Ties on exported_at go to the greatest export_file, then the greatest raw
    first_name, last_name, email, signup_date and age texts.
    """
    typed = type_customers(exports, adult_age=adult_age, raw_suffix="_raw")
    return latest_per_key(typed, ["customer_id"], customer_version()) \
        .select(*schemas.CUSTOMER_COLUMNS)


def product_version() -> list[Column]:
    """Newest-first ordering of catalog rows (raw texts break ties)."""
    return [F.col("listed_at").desc(), _raw_desc("catalog_file"), _raw_desc("product_id_raw"),
            _raw_desc("product_name"), _raw_desc("category"), _raw_desc("price_raw")]


def current_products(catalog: DataFrame, *, premium_price: float = 10.0) -> DataFrame:
    """One row per numeric product_id: the latest listing wins.

    '00100123' and '100123' are the same product. Ties on listed_at go to the
    greatest catalog_file, then the greatest raw product_id, name, category
    and price texts. Rows whose id is not a number are left out.
    """
    typed = type_products(catalog, premium_price=premium_price, raw_suffix="_raw") \
        .filter(F.col("product_id").isNotNull())
    return latest_per_key(typed, ["product_id"], product_version()) \
        .select(*schemas.PRODUCT_COLUMNS)
