"""Star joins of current orders to the current customer and product tables.

Both dimensions hold one row per key, so a left join never repeats an order.
The joins carry no hints: Spark broadcasts a dimension whose estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive
execution, converts a sort-merge join to a broadcast once the measured size
of the deduplicated dimension is known. A larger customer table is joined by
shuffling both sides; pass it as a stored table, so that adaptive execution can
split the buyers with very many orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sales_facts(orders: DataFrame, customers: DataFrame, products: DataFrame,
                keep: Sequence[str] = ()) -> DataFrame:
    """Orders with the product's category and premium flag and the buyer's age,
    signup year and adult flag; ``keep`` names further order columns to pass on."""
    facts = orders.select(
        "order_id", "customer_id", "product_id", "order_date", "order_year",
        "order_month", "total_amount", "channel", *keep)
    facts = facts.join(products.select("product_id", "category", "is_premium"),
                       "product_id", "left")
    facts = facts.join(customers.select("customer_id", "age", "signup_year", "is_adult"),
                       "customer_id", "left")
    return facts.select(
        "order_id", "customer_id", "product_id", "order_date", "order_year",
        "order_month", "total_amount", "channel", "category", "is_premium",
        "age", "signup_year", "is_adult", *keep)


TRAINING_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "price", "order_date",
    "total_amount", "first_name", "last_name", "email", "age", "full_name",
    "signup_date", "signup_year", "is_adult", "product_name", "category",
    "list_price", "is_premium",
]


def training_set(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with every column of their customer and product.

    The product's price is renamed ``list_price`` so it never clashes with the
    order's own unit price, which is a model feature.
    """
    facts = orders.select("order_id", "customer_id", "product_id", "quantity", "price",
                          "order_date", "total_amount")
    cust = customers.select("customer_id", "first_name", "last_name", "email", "age",
                            "full_name", "signup_date", "signup_year", "is_adult")
    prod = products.select("product_id", "product_name", "category",
                           F.col("price").alias("list_price"), "is_premium")
    clash = (set(cust.columns) | set(prod.columns)) & set(facts.columns) - {"customer_id", "product_id"}
    if clash or set(cust.columns) & set(prod.columns):
        raise ValueError(f"column names clash in the training join: {sorted(clash)}")
    joined = facts.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    return joined.select(*TRAINING_COLUMNS)


def as_known_on_arrival(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders with their customer and product as known when the order arrived.

    ``customers`` and ``products`` hold, per key, intervals that don't overlap
    (``history.customers_in_force``, ``history.products_in_force``), so an order meets at most
    one row of each. Both should be stored tables: Spark then splits the orders of one buyer or
    product over several tasks.
    """
    def known(rows: DataFrame, side: DataFrame, key: str, since: str) -> DataFrame:
        side = side.withColumnRenamed(key, "_key")
        arrived = F.col("ingested_at")
        in_force = (F.col(since) <= arrived) & (F.col("until").isNull() | (arrived < F.col("until")))
        return rows.join(side, (F.col(key) == F.col("_key")) & in_force, "left").drop("_key", "until")

    rows = orders.select("order_id", "customer_id", "product_id", "quantity", "price", "order_date",
                         "total_amount", "ingested_at")
    return known(known(rows, customers, "customer_id", "exported_at"),
                 products, "product_id", "listed_at")
