"""The lake's derived tables as lazily built DataFrames over one base folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import enrich, merge, model
from orderlake.session import staged
from orderlake.sources import tables


class Lake:
    """Landed tables under ``base_dir`` and the current tables merged from them.

    Nothing runs until an action; each property is a plan that Spark
    optimises together with whatever consumes it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def order_feed(self) -> DataFrame:
        return tables.order_feed(self.spark, self.base_dir)

    @cached_property
    def customer_exports(self) -> DataFrame:
        return tables.customer_exports(self.spark, self.base_dir)

    @cached_property
    def catalog_entries(self) -> DataFrame:
        return tables.catalog_entries(self.spark, self.base_dir)

    @cached_property
    def orders(self) -> DataFrame:
        """Current orders, one row per order_id."""
        return merge.current_orders(self.order_feed)

    @cached_property
    def customers(self) -> DataFrame:
        """Current customers, one row per customer_id."""
        return merge.current_customers(self.customer_exports)

    @cached_property
    def products(self) -> DataFrame:
        """Current products, one row per numeric product_id."""
        return merge.current_products(self.catalog_entries)

    @cached_property
    def stored_customers(self) -> DataFrame:
        """Current customers, written once, for joins on the buyer.

        One buyer may place a large share of all orders. Spark splits such a key only if both
        sides of the join are shuffled for it, which a stored table ensures.
        """
        return staged(self.customers, "customers")

    @cached_property
    def categorised_orders(self) -> DataFrame:
        """Current orders with their product's category, for work that needs no customer."""
        return self.orders.join(self.products.select("product_id", "category"), "product_id", "left")

    @cached_property
    def sales_facts(self) -> DataFrame:
        return enrich.sales_facts(self.orders, self.stored_customers, self.products)

    @cached_property
    def training_set(self) -> DataFrame:
        return enrich.training_set(self.orders, self.stored_customers, self.products)

    @cached_property
    def stored_training_rows(self) -> DataFrame:
        """Training rows with label and fold, written once: fitting reads them several times."""
        return staged(model.labelled_rows(self.training_set), "labelled")
