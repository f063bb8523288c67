"""Writing jobs: partitioned orders, product ingest guard, the full refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators import merge
from orderlake.plans import jobs, queries
from orderlake.sources.sinks import write_table

from rows import catalog, feed, order, product


def test_partitioned_write_replaces_every_partition(spark, workdir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        path = f"{workdir}/orders"
        first = merge.current_orders(feed(spark, [order(1, 1, date="2024-01-05"),
                                                  order(2, 2, date="2024-02-05"),
                                                  order(3, 3, date="bad")]))
        jobs.write_orders_partitioned(first, path)
        counts = {(r[0], r[1]): r[2] for r in jobs.partition_row_counts(spark, path).collect()}
        assert counts == {(2024, 1): 1, (2024, 2): 1, (None, None): 1}
        jan = spark.read.parquet(path).filter((F.col("order_year") == 2024) & (F.col("order_month") == 1))
        assert [r["order_id"] for r in jan.collect()] == [1]
        second = merge.current_orders(feed(spark, [order(4, 4, date="2024-03-01")]))
        jobs.write_orders_partitioned(second, path)
        counts = {(r[0], r[1]): r[2] for r in jobs.partition_row_counts(spark, path).collect()}
        assert counts == {(2024, 3): 1}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")


def test_empty_products_leave_the_table(spark, workdir):
    path = f"{workdir}/products"
    assert jobs.ingest_products(catalog(spark, [product("1")]), path)
    assert not jobs.ingest_products(catalog(spark, []), path)
    assert spark.read.parquet(path).count() == 1


def test_orders_as_of_ignores_later_arrivals(spark, workdir):
    rows = [order(1, 1, qty="1", at=dt.datetime(2024, 6, 30, 23, tzinfo=dt.timezone.utc)),
            order(2, 1, qty="5", at=dt.datetime(2024, 7, 1, 1, tzinfo=dt.timezone.utc)),
            order(3, 2, qty="1", at=dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc))]
    got = merge.orders_as_of(feed(spark, rows), F.lit("2024-06-30 23:59:59.999999+00:00")
                             .cast("timestamp")).collect()
    assert [(r["order_id"], r["quantity"]) for r in got] == [(1, 1)]


def test_failed_overwrite_leaves_the_earlier_table(spark, workdir):
    path = f"{workdir}/t"
    rows = spark.range(10)
    write_table(rows, path, num_files=3)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 3
    with pytest.raises(Exception, match="stop"):
        write_table(rows.select(F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise("x").alias("id")), path)
    assert spark.read.parquet(path).count() == 10
    write_table(spark.read.parquet(path).where("id < 4"), path)  # also from the table itself
    assert spark.read.parquet(path).count() == 4
