"""Typing of landed rows into the processing tables.

Each function keeps one output row per input row (repeats stay) and keeps
identifiers and free text exactly as landed. Columns that a table does not
declare pass through unchanged, after the declared ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import (
    adult_flag,
    decimal_text_to_double,
    digits_to_long,
    full_name,
    premium_flag,
    strict_date,
    truncate_to_int,
)


def _undeclared(df: DataFrame, columns: list[str]) -> list[str]:
    """Quoted names of the columns of ``df`` that are none of ``columns``."""
    declared = {c.lower() for c in columns}
    return [f"`{c.replace('`', '``')}`" for c in df.columns if c.lower() not in declared]


def type_orders(feed: DataFrame, *, raw_suffix: str | None = None) -> DataFrame:
    """Type order messages: quantity, price, order date, total and date parts.

    With ``raw_suffix`` the raw quantity, price and order_date texts are kept
    as extra columns named ``<column><suffix>``.
    """
    others = _undeclared(feed, schemas.ORDER_COLUMNS)
    extra = {c + raw_suffix: F.col(c) for c in ("quantity", "price", "order_date")} if raw_suffix else {}
    return type_order_fields(feed.withColumns(extra)).select(*schemas.ORDER_COLUMNS, *others, *extra)


def type_order_fields(rows: DataFrame) -> DataFrame:
    """Type quantity, price and order date of orders and add total and date parts.

    All columns but these and the three ids pass through as they are, after the typed ones.
    """
    others = _undeclared(rows, schemas.ORDER_FIELDS)
    # Parse each number once into its own column; the typed values refer to it
    # more than once, so Spark keeps this projection instead of inlining it.
    parsed = rows.select(
        "order_id", "customer_id", "product_id",
        decimal_text_to_double("quantity").alias("_quantity_value"),
        decimal_text_to_double("price").alias("price"),
        strict_date("order_date").alias("order_date"), *others,
    )
    typed = parsed.withColumn("quantity", truncate_to_int("_quantity_value")).drop("_quantity_value")
    typed = typed.withColumns({
        "total_amount": F.col("quantity") * F.col("price"),
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
        "order_day": F.dayofmonth("order_date"),
    })
    return typed.select(*schemas.ORDER_FIELDS, *others)


def type_customers(exports: DataFrame, *, adult_age: int = 18,
                   raw_suffix: str | None = None) -> DataFrame:
    """Type customer export rows: signup date and year, age, full name, adult flag."""
    raw = [F.col(c).alias(c + raw_suffix) for c in ("signup_date", "age")] \
        if raw_suffix else []
    others = _undeclared(exports, schemas.CUSTOMER_COLUMNS)
    typed = exports.select(
        "customer_id", "first_name", "last_name", "email",
        strict_date("signup_date").alias("signup_date"),
        decimal_text_to_double("age").alias("_age_value"),
        "export_file", "exported_at", *others, *raw,
    ).withColumn("age", truncate_to_int("_age_value")).drop("_age_value").withColumns({
        "full_name": full_name("first_name", "last_name"),
        "signup_year": F.year("signup_date"),
    }).withColumn("is_adult", adult_flag("age", adult_age))
    extra = [c + raw_suffix for c in ("signup_date", "age")] if raw_suffix else []
    return typed.select(*schemas.CUSTOMER_COLUMNS, *others, *extra)


def type_products(catalog: DataFrame, *, premium_price: float = 10.0,
                  raw_suffix: str | None = None) -> DataFrame:
    """Type catalog rows: numeric product id, finite price, premium flag."""
    raw = [F.col(c).alias(c + raw_suffix) for c in ("product_id", "price")] \
        if raw_suffix else []
    others = _undeclared(catalog, schemas.PRODUCT_COLUMNS)
    typed = catalog.select(
        digits_to_long("product_id").alias("product_id"),
        "product_name", "category",
        decimal_text_to_double("price").alias("price"),
        "catalog_file", "listed_at", *others, *raw,
    ).withColumn("is_premium", premium_flag("price", premium_price))
    extra = [c + raw_suffix for c in ("product_id", "price")] if raw_suffix else []
    return typed.select(*schemas.PRODUCT_COLUMNS, *others, *extra)
