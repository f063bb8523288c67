"""Stored tables that take in rows by key, and the plans and jobs that read them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

from orderlake.plans import queries
from orderlake.operators import enrich, merge
from orderlake.plans import jobs, queries
from orderlake.plans.lake import Lake
from orderlake.session import table_path
from orderlake.sources import tables

MERGES = [("order_feed", merge.latest_order_messages, merge.current_orders, "feed_seq"),
          ("customer_exports", merge.latest_customer_exports, merge.current_customers, "customer_id"),
          ("catalog_entries", merge.latest_catalog_entries, merge.current_products, "catalog_file")]


def test_hot_buyer_is_split_in_joins(spark, sf_small):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        lake = Lake(spark, sf_small)
        ages = lake.stored_customers.select("customer_id", "age")
        joined = lake.orders.select("order_id", "customer_id").join(ages, "customer_id", "left")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("name, scanned", [("daily_totals", 1), ("category_totals", 2),
                                           ("top_customers_by_revenue", 1),
                                           ("approx_customer_spend_quantiles", 1)])
def test_only_needed_tables_are_scanned(spark, sf_small, name, scanned):
    plan = getattr(queries, name)(spark, sf_small)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == scanned


def test_refresh_with_an_empty_catalog(spark, sf_small, workdir):
    catalog = spark.read.parquet(table_path(sf_small, "catalog_entries"))
    counts = {r["dataset"]: r["row_count"] for r in jobs.refresh_tables(
        tables.order_feed(spark, sf_small), tables.customer_exports(spark, sf_small),
        catalog.limit(0), f"{workdir}/lake").collect()}
    assert "processing/products" not in counts and counts["current/products"] == 0
    assert counts["curated/sales_report"] == 1 and counts["current/orders"] > 0
    sections = {r["section"] for r in jobs.published_report(spark, f"{workdir}/lake").collect()}
    assert sections == {"daily_totals", "category_totals", "age_statistics", "model_report"}


def test_enriched_orders_keep_their_number(spark, odd_dir):
    lake = Lake(spark, odd_dir)
    assert enrich.sales_facts(lake.orders, lake.customers, lake.products).count() == lake.orders.count()


def test_refresh_from_raw_files(spark, sf_small, workdir):
    feed = tables.order_feed(spark, sf_small).limit(2000)
    feed.coalesce(1).write.option("ignoreNullFields", "false").json(f"{workdir}/orders")
    (tables.customer_exports(spark, sf_small).coalesce(1).write.option("header", "true")
     .option("escape", '"').csv(f"{workdir}/customers"))
    (tables.catalog_entries(spark, sf_small).drop("catalog_file").coalesce(1).write.format("xml")
     .option("rootTag", "products").option("rowTag", "product").save(f"{workdir}/catalog"))
    counts = {r["dataset"]: r["row_count"] for r in jobs.refresh_lake_from_files(
        spark, f"{workdir}/orders", f"{workdir}/customers", f"{workdir}/catalog", f"{workdir}/lake",
        layout="lines").collect()}
    assert counts["processing/orders"] == 2000 and counts["curated/sales_report"] == 1
    assert counts["processing/customers"] == tables.customer_exports(spark, sf_small).count()
