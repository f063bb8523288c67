"""Physical plans: pruned scans, pushed filters, one ranking per key, no Python in batch plans."""

from __future__ import annotations

import pytest

from orderlake.plans import changed_totals, queries
from orderlake.plans.lake import Lake


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_prunes_and_pushes(spark, sf_small):
    text = plan(queries.daily_totals(spark, sf_small))
    assert "PushedFilters: [IsNotNull(order_id)]" in text
    assert "note" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["channel_category_cube", "category_month_rollup", "report_reconciliation",
                                  "large_order_rate_by_category", "approx_order_total_quantiles"])
def test_no_customer_is_read_where_none_is_needed(spark, sf_small, name):
    text = getattr(queries, name)(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "signup" not in text and "customer_exports" not in text and "is_adult" not in text


@pytest.mark.parametrize("name", ["join_sales_facts", "customer_order_summary",
                                  "customer_order_sequence", "new_vs_returning_daily"])
def test_no_single_partition_shuffle_of_orders(spark, sf_small, name):
    df = getattr(queries, name)(spark, sf_small)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "SinglePartition" not in text


def test_training_rows_are_stored_before_fitting(spark, sf_small):
    plan = Lake(spark, sf_small).stored_training_rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_messages_are_ranked_and_typed_after_they_are_dealt_out(spark, sf_small):
    text = plan(Lake(spark, sf_small).orders)
    # The plan is printed from its last step to the scan.
    assert text.count("WindowGroupLimit") == 1
    assert "total_amount" not in text[text.index("WindowGroupLimit"):]


def test_profile_holds_one_column_at_a_time(spark, sf_small):
    text = queries.profile_order_feed(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [column_name" not in text


def test_changed_orders_are_dealt_out_once(spark):
    orders = spark.range(1).selectExpr(
        "id AS order_id", "id AS product_id", "current_date() AS run_date", "current_timestamp() AS ingested_at",
        "id AS feed_seq", "current_date() AS order_date", "1.0D AS total_amount")
    categories = spark.createDataFrame([], "product_id long, categories array<struct<since: date, category: string>>")
    text = plan(changed_totals._order_states(orders, categories))
    assert text.count("Exchange hashpartitioning(order_id") == 1
