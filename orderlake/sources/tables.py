"""Readers of the landed Parquet tables.

Each reader selects the declared columns, so Spark prunes the scan to them
and any extra landed column is ignored rather than passed on by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.session import table_path

ORDER_FEED = "order_feed"
CUSTOMER_EXPORTS = "customer_exports"
CATALOG_ENTRIES = "catalog_entries"


def read_parquet_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table restricted to (and checked against) a declared schema."""
    df = spark.read.parquet(path)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed order messages."""
    return read_parquet_table(spark, table_path(base_dir, ORDER_FEED), schemas.ORDER_FEED)


def customer_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed customer export rows."""
    return read_parquet_table(spark, table_path(base_dir, CUSTOMER_EXPORTS),
                              schemas.CUSTOMER_EXPORTS)


def catalog_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed catalog product elements."""
    return read_parquet_table(spark, table_path(base_dir, CATALOG_ENTRIES),
                              schemas.CATALOG_ENTRIES)
