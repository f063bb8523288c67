"""Named queries over a folder of landed tables.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds
``order_feed``, ``customer_exports`` and ``catalog_entries`` as Parquet, and
returns a DataFrame. Queries that publish datasets (ingest, merge, train,
report, refresh) write below a fresh folder of the session's checkpoint
root and return what they wrote, read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import utc_date
from orderlake.operators import (active, analytics, buyers, clean, enrich, exact, merge,
                                 metrics, model, quality)
from orderlake.plans import changed_totals, incremental, jobs
from orderlake.plans.lake import Lake
from orderlake.session import fresh_workspace, staged, table_path
from orderlake.sources import tables

DEFAULT_AS_OF = "2024-06-30 23:59:59.999999"


# ------------------------------------------------------------------ ingest

def ingest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed processing orders table, written and read back."""
    path = f"{fresh_workspace(spark, 'ingest_orders')}/processing/orders"
    jobs.ingest_orders(Lake(spark, base_dir).order_feed, path)
    return spark.read.parquet(path)


def ingest_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed processing customers table, written and read back."""
    path = f"{fresh_workspace(spark, 'ingest_customers')}/processing/customers"
    jobs.ingest_customers(Lake(spark, base_dir).customer_exports, path)
    return spark.read.parquet(path)


def ingest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed processing products table, written and read back."""
    path = f"{fresh_workspace(spark, 'ingest_products')}/processing/products"
    lake = Lake(spark, base_dir)
    if not jobs.ingest_products(lake.catalog_entries, path):
        return clean.type_products(lake.catalog_entries)
    return spark.read.parquet(path)


# ------------------------------------------------------------------- merge

def _halves(rows: DataFrame, arrival: str) -> tuple[DataFrame, DataFrame]:
    """The rows that arrived first and those that arrived later."""
    arrived = F.unix_micros(F.col(arrival).cast("timestamp"))
    middle = rows.select(F.percentile_approx(arrived, 0.5)).first()[0]
    late = F.coalesce(arrived > F.lit(middle), F.lit(False))
    return rows.where(~late), rows.where(late)


def orders_as_of(spark: SparkSession, base_dir: str, instant: str = DEFAULT_AS_OF) -> DataFrame:
    """Current orders as they stood at ``instant`` (UTC)."""
    feed = Lake(spark, base_dir).order_feed
    # The instant is UTC wall-clock text; an explicit offset keeps it
    # independent of the session time zone.
    out = merge.orders_as_of(feed, F.lit(f"{instant}+00:00").cast("timestamp"))
    return out.select("order_id", "feed_seq", "customer_id", "product_id", "quantity", "price",
                      "order_date", "total_amount", "ingested_at")


# ------------------------------------------------------------------- joins

def join_sales_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with category, premium flag, age, signup year and adult flag."""
    return Lake(spark, base_dir).sales_facts


def join_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with every column of their customer and product."""
    return Lake(spark, base_dir).training_set


# ----------------------------------------------------------------- metrics

def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per order day, null date first."""
    return metrics.daily_totals(Lake(spark, base_dir).orders)


def category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per exact category, null first."""
    return metrics.category_totals(Lake(spark, base_dir).categorised_orders)


def refresh_changed_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily and category totals that each day's arrivals changed, from two refreshes of the stored totals."""
    lake, root = Lake(spark, base_dir), fresh_workspace(spark, "changed_totals")
    arrived, listed = utc_date("ingested_at"), utc_date("listed_at")
    middle = lake.order_feed.select(F.percentile_approx(F.unix_date(arrived), 0.5)).first()[0] or 0
    for part in (lambda day: F.unix_date(day) <= middle, lambda day: F.unix_date(day) > middle):
        changed_totals.refresh_totals(lake.order_feed.where(part(arrived)),
                                      lake.catalog_entries.where(part(listed)), root)
    return changed_totals.read_changes(spark, root)


def average_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-weighted average buyer age."""
    lake = Lake(spark, base_dir)
    ages = lake.stored_customers.select("customer_id", "age")
    return metrics.average_age(lake.orders.join(ages, "customer_id", "left"))


def reproducible_revenue_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per day, per category and overall, the same to the last bit on every run."""
    sections = {"day": ["order_date"], "category": ["category"], "all": []}
    return exact.exact_sums(Lake(spark, base_dir).categorised_orders, sections, "total_amount", "total_revenue")


def build_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the sales report document and read it back with its types."""
    path = f"{fresh_workspace(spark, 'sales_report')}/curated/sales_report"
    jobs.build_sales_report(Lake(spark, base_dir).sales_facts, path)
    return jobs.read_sales_report(spark, path)


def report_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether daily totals, category totals and current orders agree."""
    lake = Lake(spark, base_dir)
    return quality.report_reconciliation(lake.orders, lake.categorised_orders)


# --------------------------------------------------------------- analytics

def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake(spark, base_dir)
    return analytics.customer_order_summary(lake.orders, lake.customers)


def top_customers_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_customers_by_revenue(analytics.buyer_totals(Lake(spark, base_dir).orders))


def customer_order_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customer_order_sequence(Lake(spark, base_dir).orders)


def customer_purchase_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customer_purchase_intervals(Lake(spark, base_dir).orders)


def customers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake(spark, base_dir)
    return analytics.customers_without_orders(lake.orders, lake.customers)


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and revenue scores of every buyer."""
    return buyers.rfm_scores(Lake(spark, base_dir).orders)


def customer_first_90_day_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue in the first 90 days after signup, by signup month."""
    lake = Lake(spark, base_dir)
    return buyers.early_revenue_by_cohort(lake.orders, lake.customers)


def customer_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer numbers grouped by shared email addresses."""
    return buyers.identity_groups(Lake(spark, base_dir).customer_exports)


def new_vs_returning_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.new_vs_returning_daily(Lake(spark, base_dir).orders)


def adult_revenue_split(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake(spark, base_dir)
    return analytics.adult_revenue_split(lake.orders, lake.stored_customers)


def revenue_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.revenue_by_age_band(Lake(spark, base_dir).sales_facts)


def revenue_by_signup_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.revenue_by_signup_year(Lake(spark, base_dir).sales_facts)


def signup_cohort_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake(spark, base_dir)
    return analytics.signup_cohort_activity(lake.orders, lake.stored_customers)


def product_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake(spark, base_dir)
    return analytics.product_order_summary(lake.orders, lake.products)


def products_never_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake(spark, base_dir)
    return analytics.products_never_ordered(lake.orders, lake.products)


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake(spark, base_dir)
    return analytics.top_products_per_category(lake.orders, lake.products)


def price_vs_list(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake(spark, base_dir)
    return analytics.price_vs_list(lake.orders, lake.products)


def large_order_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.large_order_rate_by_category(Lake(spark, base_dir).categorised_orders)


def order_total_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.order_total_histogram(Lake(spark, base_dir).orders)


def running_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.running_daily_revenue(Lake(spark, base_dir).orders)


def rolling_7day_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rolling_7day_revenue(Lake(spark, base_dir).orders)


def daily_revenue_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_revenue_change(Lake(spark, base_dir).orders)


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.monthly_revenue(Lake(spark, base_dir).orders)


def category_month_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.category_month_rollup(Lake(spark, base_dir).categorised_orders)


def channel_category_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.channel_category_cube(Lake(spark, base_dir).categorised_orders)


def channel_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.channel_daily_totals(Lake(spark, base_dir).orders)


def premium_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake(spark, base_dir)
    return analytics.premium_revenue_share(lake.orders, lake.products)


def approx_daily_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_daily_customers(Lake(spark, base_dir).orders)


def active_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate buyers in the 7, 28 and 365 days up to each order day, from stored daily summaries."""
    return active.active_buyers(staged(active.daily_buyers(Lake(spark, base_dir).orders), "buyers-by-day"))


def approx_order_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_order_total_quantiles(Lake(spark, base_dir).categorised_orders)


def approx_customer_spend_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_customer_spend_quantiles(
        analytics.buyer_totals(Lake(spark, base_dir).orders))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_top_products(Lake(spark, base_dir).orders)


# ----------------------------------------------------------------- quality

def quarantine_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order messages breaking a typing rule, written beside the processing orders."""
    processing = f"{fresh_workspace(spark, 'quarantine')}/processing/orders"
    return spark.read.parquet(jobs.quarantine_orders(Lake(spark, base_dir).order_feed, processing))


def quarantine_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer export rows breaking a rule, written beside the processing customers."""
    processing = f"{fresh_workspace(spark, 'quarantine')}/processing/customers"
    return spark.read.parquet(
        jobs.quarantine_customers(Lake(spark, base_dir).customer_exports, processing))


def quarantine_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows breaking a rule, written beside the processing products."""
    processing = f"{fresh_workspace(spark, 'quarantine')}/processing/products"
    return spark.read.parquet(
        jobs.quarantine_products(Lake(spark, base_dir).catalog_entries, processing))


def profile_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.profile_columns(Lake(spark, base_dir).order_feed)


def orphan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake(spark, base_dir)
    return quality.orphan_orders(lake.orders, lake.customers, lake.products)


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(Lake(spark, base_dir).order_feed)


def order_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.order_corrections(Lake(spark, base_dir).order_feed)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_arrivals(Lake(spark, base_dir).order_feed)


def duplicate_customer_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_customer_emails(Lake(spark, base_dir).customers)


def category_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.category_variants(Lake(spark, base_dir).products)


# ------------------------------------------------------------------- model

def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold of every current order by a seeded MD5 bucket of its id."""
    return model.with_folds(Lake(spark, base_dir).orders.select("order_id")) \
                .select("order_id", "bucket", "fold")


def _training_fold(lake: Lake) -> DataFrame:
    return model.with_folds(lake.training_set).filter(F.col("fold") == "train")


def index_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category numbering by training-fold frequency."""
    return model.category_index(_training_fold(Lake(spark, base_dir)))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label and four-number feature vector of every current order.

    The means and category numbering come from fitting the model's
    preparation stages on the training fold.
    """
    lake = Lake(spark, base_dir)
    rows = model.with_folds(model.with_label(lake.training_set))
    prep = model.build_pipeline()
    prep_only = prep.copy()
    prep_only.setStages(prep.getStages()[:-1])
    fitted = prep_only.fit(rows.filter(F.col("fold") == "train"))
    out = fitted.transform(rows).withColumn(
        "features", F.array(*[F.col(f"{c}_filled") for c in model.NUMERIC_FEATURES],
                            F.col("category_index")))
    return out.select("order_id", "fold", "label", "features")


def _train(spark: SparkSession, training_rows: DataFrame) -> jobs.TrainingResult:
    curated = f"{fresh_workspace(spark, 'train')}/curated"
    return jobs.train_large_order_model(spark, training_rows, curated)


def train_large_order_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, publish and return the written test-fold predictions."""
    return spark.read.parquet(_train(spark, Lake(spark, base_dir).training_set).predictions_path)


def model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, publish and return the written model report."""
    result = _train(spark, Lake(spark, base_dir).training_set)
    return spark.read.schema("auc double, large_order_threshold double, record_count bigint") \
                .json(result.report_path)


def fit_large_order_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the fitted model, one row per term (features, then intercept)."""
    fitted = model.fit(Lake(spark, base_dir).stored_training_rows.filter(F.col("fold") == "train"))
    return spark.createDataFrame(model.coefficients(fitted), "term string, coefficient double")


def score_current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload the published model and score every current order in both folds."""
    rows = Lake(spark, base_dir).stored_training_rows
    loaded = PipelineModel.load(_train(spark, rows).model_path)
    scored = model.score(loaded, rows)
    return scored.select("order_id", "fold", "probability_1", "prediction")


def evaluate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-fold AUC, accuracy, precision and recall of the published model."""
    result = _train(spark, Lake(spark, base_dir).training_set)
    scored = jobs.read_predictions(spark, result.predictions_path, result.threshold)
    auc = model.exact_auc(scored)
    return model.classification_metrics(scored).select(
        "test_rows", "positives", F.lit(auc).cast("double").alias("auc"),
        "accuracy", "precision", "recall")


def compare_large_order_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC of the large-order model with and without quantity, filling or skipping nulls."""
    without_quantity = [f for f in model.FEATURES if f != "quantity"]
    return jobs.compare_features(Lake(spark, base_dir).training_set, [model.FEATURES, without_quantity])


def tune_large_order_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated AUC of each candidate model, and the winner's on the test fold."""
    return jobs.tune_large_order_model(Lake(spark, base_dir).training_set,
                                       f"{fresh_workspace(spark, 'tune')}/curated/model")


# ----------------------------------------------------------------- refresh

def refresh_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole lake refresh and return rows per written dataset."""
    return jobs.refresh_lake(spark, base_dir, fresh_workspace(spark, "lake"))


def write_orders_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write current orders partitioned by year and month; rows per partition."""
    path = f"{fresh_workspace(spark, 'orders_by_month')}/current/orders_by_month"
    jobs.write_orders_partitioned(Lake(spark, base_dir).orders, path)
    return jobs.partition_row_counts(spark, path)


def publish_checked_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check each day of arriving orders and publish the good ones; one row per day."""
    return jobs.publish_checked_batches(Lake(spark, base_dir).order_feed,
                                        f"{fresh_workspace(spark, 'checked')}/current")


# -------------------------------------------------------- incremental ingest

def resume_orders_ingest(spark: SparkSession, base_dir: str,
                         files_per_run: int | None = None) -> DataFrame:
    """Ingest landed order files in resumable runs: all pending files, or ``files_per_run``."""
    target = f"{fresh_workspace(spark, 'orders_incremental')}/processing/orders_incremental"
    feed = Lake(spark, base_dir).order_feed
    incremental.catch_up(spark, feed, target, files_per_run)
    return incremental.read_ingested(spark, target)


# ----------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_workspace(spark, name)
    return f"{root}/sink", f"{root}/_checkpoint"


def _table_glob(base_dir: str, table: str) -> str:
    # A one-file glob: the file stream source wants a folder or a pattern.
    path = table_path(base_dir, table)
    return f"{path[:-1]}[{path[-1]}]"
