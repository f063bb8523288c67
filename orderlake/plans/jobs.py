"""Writing jobs of the lake: ingest, merge, train, report and the full refresh.

Zones under a lake root:

* ``processing/{orders,customers,products}``: typed landed rows (ingest)
* ``current/{orders,customers,products}``: one row per key (merge)
* ``curated/{predictions,model,model_report,sales_report}``: model and reports

Each job reads its inputs, writes with overwrite and returns what it wrote.
Later jobs read the tables earlier jobs wrote, so each plan starts from
Parquet and a failed step leaves earlier datasets readable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import clean, enrich, history, merge, metrics, model, quality
from orderlake.session import staged
from orderlake.sources import buckets, files, sinks, tables
from orderlake.sources.sinks import write_json_document, write_table


# ------------------------------------------------------------------ ingest

def ingest_orders(feed: DataFrame, output_path: str) -> str:
    """Type landed order records into the processing orders table (overwrite)."""
    return write_table(clean.type_orders(feed), output_path)


def ingest_order_files(spark: SparkSession, path: str, output_path: str, *, layout: str = "lines") -> str:
    """Type the orders of JSON files into the processing orders table (overwrite).

    Fields that the job doesn't know pass through as text, whichever files have them.
    """
    rows = files.read_evolving_json(spark, path, layout=layout)
    return write_table(clean.type_order_fields(rows), output_path)


def ingest_customers(exports: DataFrame, output_path: str, *, adult_age: int = 18) -> str:
    """Type landed customer export rows into the processing customers table (overwrite)."""
    return write_table(clean.type_customers(exports, adult_age=adult_age), output_path)


def ingest_products(catalog: DataFrame, output_path: str, *, premium_price: float = 10.0) -> bool:
    """Type catalog rows into the processing products table.

    With no product rows nothing is written and an existing table stays.
    """
    typed = clean.type_products(catalog, premium_price=premium_price)
    return sinks.write_table_unless_empty(typed, output_path)


# -------------------------------------------------------------- quarantine

def quarantine_path(processing_path: str) -> str:
    """Where a processing table's quarantine lives: beside it, suffixed."""
    return f"{processing_path.rstrip('/')}_quarantine"


def quarantine_orders(feed: DataFrame, processing_path: str) -> str:
    """Write the order messages that break a typing rule beside the processing orders."""
    return write_table(quality.quarantine_orders(feed), quarantine_path(processing_path))


def quarantine_customers(exports: DataFrame, processing_path: str) -> str:
    """Write the export rows that break a rule beside the processing customers."""
    return write_table(quality.quarantine_customers(exports), quarantine_path(processing_path))


def quarantine_products(catalog: DataFrame, processing_path: str) -> str:
    """Write the catalog rows that break a rule beside the processing products."""
    return write_table(quality.quarantine_products(catalog), quarantine_path(processing_path))


# ------------------------------------------------------------------- merge

def merge_orders(feed: DataFrame, output_path: str) -> str:
    """Write the current orders table: one row per order_id, latest arrival wins."""
    return write_table(merge.current_orders(feed), output_path)


def merge_customers(exports: DataFrame, output_path: str) -> str:
    """Write the current customers table: one row per customer_id, latest export wins."""
    return write_table(merge.current_customers(exports), output_path)


def merge_products(catalog: DataFrame, output_path: str) -> str:
    """Write the current products table: one row per product_id, latest listing wins."""
    return write_table(merge.current_products(catalog), output_path)


# ------------------------------------------------------------------ history

def merge_customer_history(exports: DataFrame, root: str, count: int = buckets.BUCKETS) -> None:
    """Merge new customer exports into the history table below ``root``.

    Only the buckets of customers with new rows are written: a change closes the open version,
    and an export that arrives late is put where it belongs. Merging rows again changes nothing.
    The landed rows are kept beside the history, because a late export may part a version in two.
    ``count`` is the number of buckets.
    """
    touched = buckets.merge_into_buckets(exports, f"{root}/exports", "customer_id", DataFrame.distinct, count)
    if touched:
        landed = buckets.read_buckets(exports.sparkSession, f"{root}/exports", touched)
        buckets.write_buckets(history.customer_history(landed), f"{root}/history", "customer_id", touched, count)


# ---------------------------------------------------------------- training

@dataclass
class TrainingResult:
    model: PipelineModel
    auc: float | None
    threshold: float
    record_count: int
    predictions_path: str
    model_path: str
    report_path: str


def threshold_setting(spark: SparkSession) -> float:
    """The large-order threshold from the session setting, 50.0 when unset or unparsable."""
    return model.resolve_threshold(spark.conf.get(model.THRESHOLD_SETTING, None))


def read_predictions(spark: SparkSession, path: str, threshold: float) -> DataFrame:
    """Written predictions with ``probability_1`` and the label that their total gives."""
    return (model.with_label(spark.read.parquet(path), threshold)
            .withColumn("probability_1", F.col("probability")[1]))


def train_large_order_model(spark: SparkSession, training_rows: DataFrame, curated_dir: str, *,
                            threshold: float | None = None, seed: int = 42,
                            max_iter: int = 20, features: Sequence[str] = model.FEATURES,
                            missing: str = "fill") -> TrainingResult:
    """Fit on the training fold, score the test fold and publish predictions,
    the model and the model report (AUC, threshold, record count).

    ``features`` and ``missing`` are those of ``model.build_pipeline``.
    """
    if threshold is None:
        threshold = threshold_setting(spark)
    labelled = model.labelled_rows(training_rows, threshold, seed)
    # Fitting scans the rows several times (means, category counts, one pass
    # per iteration); keep them once, spilling to disk, instead of re-running
    # the joins. A lost executor recomputes its share from lineage.
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = labelled.filter(F.col("fold") == "train")
        test = labelled.filter(F.col("fold") == "test")
        fitted = model.fit(train, max_iter, features, missing)
        scored = model.score(fitted, test)
        predictions_path = f"{curated_dir}/predictions"
        write_table(scored.select("order_id", "customer_id", "product_id", "total_amount",
                                  "prediction", "probability"), predictions_path)
        model_path = f"{curated_dir}/model"
        fitted.write().overwrite().save(model_path)
        auc = model.exact_auc(read_predictions(spark, predictions_path, threshold))
        record_count = labelled.count()
    finally:
        labelled.unpersist()
    report = spark.range(1).select(
        F.lit(auc).cast("double").alias("auc"),
        F.lit(float(threshold)).alias("large_order_threshold"),
        F.lit(record_count).cast("bigint").alias("record_count"))
    report_path = f"{curated_dir}/model_report"
    write_json_document(report, report_path)
    return TrainingResult(fitted, auc, float(threshold), record_count, predictions_path,
                          model_path, report_path)


# ----------------------------------------------------------------- reports

def build_sales_report(facts: DataFrame, output_path: str, *, scale: int | None = None) -> str:
    """Write the sales report document (daily totals, category totals, age statistics)."""
    return write_json_document(metrics.sales_report(facts, scale=scale), output_path)


REPORT_SCHEMA = (
    "daily_totals array<struct<order_date:date,order_count:bigint,total_revenue:double>>, "
    "category_totals array<struct<category:string,order_count:bigint,total_revenue:double>>, "
    "age_statistics struct<average_age:double>")


def read_sales_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written sales report back with its declared types."""
    return spark.read.schema(REPORT_SCHEMA).json(path)


# ------------------------------------------------------------------ refresh

def refresh_lake(spark: SparkSession, raw_dir: str, lake_root: str, *,
                 threshold: float | None = None, seed: int = 42,
                 with_quarantine: bool = False) -> DataFrame:
    """Refresh the lake from the landed tables under ``raw_dir`` (see ``refresh_tables``)."""
    return refresh_tables(tables.order_feed(spark, raw_dir), tables.customer_exports(spark, raw_dir),
                          tables.catalog_entries(spark, raw_dir), lake_root, threshold=threshold,
                          seed=seed, with_quarantine=with_quarantine)


def refresh_lake_from_files(spark: SparkSession, order_files: str, customer_files: str,
                            catalog_files: str, lake_root: str, *, layout: str = "array",
                            **options) -> DataFrame:
    """Refresh the lake from raw files: order JSON, customer CSV and catalog XML."""
    landed = (staged(files.read_orders_json(spark, order_files, layout=layout), "order_files"),
              staged(files.read_customers_csv(spark, customer_files), "customer_files"),
              staged(files.read_products_xml(spark, catalog_files), "catalog_files"))
    return refresh_tables(*landed, lake_root, **options)


def published_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """The published sales report and model report as rows, told apart by ``section``."""
    curated = f"{lake_root.rstrip('/')}/curated"
    report = read_sales_report(spark, f"{curated}/sales_report")
    trained = spark.read.schema("record_count bigint").json(f"{curated}/model_report")
    parts = [report.select(F.lit("daily_totals").alias("section"), F.inline("daily_totals")),
             report.select(F.lit("category_totals").alias("section"), F.inline("category_totals")),
             report.select(F.lit("age_statistics").alias("section"), "age_statistics.average_age"),
             trained.select(F.lit("model_report").alias("section"),
                            F.col("record_count").alias("order_count"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.select("section", "order_date", "category", "order_count", "total_revenue",
                       "average_age")


def refresh_tables(feed: DataFrame, exports: DataFrame, catalog: DataFrame, lake_root: str, *,
                   threshold: float | None = None, seed: int = 42,
                   with_quarantine: bool = False) -> DataFrame:
    """Run every job in dependency order and report rows per written dataset.

    Training and the sales report read the merged tables as written. With
    ``with_quarantine`` the quarantine tables are also written beside the processing
    tables. A dataset that was not written, such as the processing table of an empty
    catalog, is left out; one written without rows counts 0.
    """
    spark = feed.sparkSession

    def p(zone: str, name: str) -> str:
        return f"{lake_root.rstrip('/')}/{zone}/{name}"

    ingest_orders(feed, p("processing", "orders"))
    ingest_customers(exports, p("processing", "customers"))
    has_products = ingest_products(catalog, p("processing", "products"))
    if with_quarantine:
        quarantine_orders(feed, p("processing", "orders"))
        quarantine_customers(exports, p("processing", "customers"))
        quarantine_products(catalog, p("processing", "products"))
    merge_orders(feed, p("current", "orders"))
    merge_customers(exports, p("current", "customers"))
    merge_products(catalog, p("current", "products"))

    orders = spark.read.parquet(p("current", "orders"))
    customers = spark.read.parquet(p("current", "customers"))
    products = spark.read.parquet(p("current", "products"))
    train_large_order_model(spark, enrich.training_set(orders, customers, products),
                            f"{lake_root.rstrip('/')}/curated", threshold=threshold, seed=seed)
    build_sales_report(enrich.sales_facts(orders, customers, products),
                       p("curated", "sales_report"))

    datasets = [("processing", "orders"), ("processing", "customers"), ("processing", "products"),
                ("current", "orders"), ("current", "customers"), ("current", "products"),
                ("curated", "predictions")]
    if not has_products:
        datasets.remove(("processing", "products"))

    def rows_of(written: DataFrame, name: str) -> DataFrame:
        return written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count")

    counts = [rows_of(spark.read.parquet(p(z, n)), f"{z}/{n}") for z, n in datasets]
    counts += [rows_of(spark.read.text(p("curated", n)), f"curated/{n}")
               for n in ("model_report", "sales_report")]
    stacked = counts[0]
    for part in counts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


# ------------------------------------------------------- partitioned write

def write_orders_partitioned(orders: DataFrame, path: str) -> str:
    """Write current orders partitioned by order_year and order_month (overwrite).

    Rows with a null order date land in the null partition of both columns.
    Rows are dealt to writers by month, so a month has few files; Spark splits a
    month that is too large for one writer.
    """
    dealt = orders.hint("rebalance", "order_year", "order_month")
    return write_table(dealt, path, partition_by=["order_year", "order_month"])


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per (order_year, order_month) partition of a written table."""
    return (spark.read.parquet(path).groupBy("order_year", "order_month")
            .agg(F.count(F.lit(1)).alias("row_count")))


def publish_checked_batches(feed: DataFrame, target_dir: str, max_faulty_percent: int = 5) -> DataFrame:
    """Publish the arrival days whose messages are good enough; return one row per day.

    The check is stored first (``checks``) and decides what follows: good messages of passed
    days are merged into ``orders``, and days with too many faulty messages are kept whole in
    ``held_back`` for repair. ``new_orders`` counts orders that no earlier published day has.
    """
    spark = feed.sparkSession
    messages = staged(quality.checked_messages(feed), "messages")
    write_table(quality.check_batches(messages, max_faulty_percent), f"{target_dir}/checks")
    checks = spark.read.parquet(f"{target_dir}/checks")
    decided = messages.join(checks.select("batch_date", "published"), "batch_date")
    write_table(decided.where("NOT published").drop("published"), f"{target_dir}/held_back")
    good = decided.where("published AND NOT is_faulty")
    write_table(merge.latest_per_key(good, ["order_id"], merge.order_version())
                .select(*schemas.CURRENT_ORDER_COLUMNS), f"{target_dir}/orders")
    first_days = good.groupBy("order_id").agg(F.min("batch_date").alias("batch_date"))
    new = first_days.groupBy("batch_date").agg(F.count("*").alias("new_orders"))
    return (checks.join(new, "batch_date", "left")
            .select("batch_date", "messages", "faulty", "published",
                    F.coalesce("new_orders", F.lit(0)).cast("long").alias("new_orders")))


def compare_features(training_rows: DataFrame, feature_lists: Sequence[Sequence[str]],
                     treatments: Sequence[str] = ("fill", "skip"), *,
                     threshold: float | None = None) -> DataFrame:
    """How well the large-order model predicts with each feature list and missing treatment."""
    spark = training_rows.sparkSession
    if threshold is None:
        threshold = threshold_setting(spark)
    rows = staged(model.labelled_rows(training_rows, threshold), "labelled")
    found = []
    for features in feature_lists:
        for missing in treatments:
            fitted = model.fit(rows.where("fold = 'train'"), features=features, missing=missing)
            scored = model.score(fitted, rows)
            counts = scored.agg(F.count_if(F.col("fold") == "train"), F.count_if(F.col("fold") == "test"),
                                F.count_if((F.col("fold") == "test") & (F.col("label") == 1))).first()
            found.append((",".join(features), missing, *counts,
                          model.exact_auc(scored.where("fold = 'test'"))))
    return spark.createDataFrame(found, "features string, missing string, train_rows long, "
                                        "test_rows long, test_positives long, auc double")


def tune_large_order_model(training_rows: DataFrame, model_path: str, *, parts: int = 3,
                           threshold: float | None = None) -> DataFrame:
    """Choose among ``model.candidates`` by cross-validation and save the winner.

    Features are prepared once from the training fold. Each candidate is fitted on all parts
    of that fold but one and judged on the one left out. Only the winner, fitted again on the
    whole training fold, meets the test fold.
    """
    spark = training_rows.sparkSession
    if threshold is None:
        threshold = threshold_setting(spark)
    rows = staged(model.labelled_rows(training_rows, threshold), "labelled")
    train = rows.where("fold = 'train'")
    model.check_two_classes(train)
    preparation = Pipeline(stages=model.build_pipeline().getStages()[:-1]).fit(train)
    prepared = staged(preparation.transform(rows).select("fold", "bucket", "label", "features"),
                      "features")
    known = prepared.where("fold = 'train'")
    part = F.col("bucket") % parts
    candidates = model.candidates(rows.select("category").distinct().count())
    means = {}
    for name, classifier in candidates.items():
        areas = [model.exact_auc(model.score(classifier.fit(known.where(part != i)),
                                             known.where(part == i))) for i in range(parts)]
        means[name] = None if None in areas else sum(areas) / parts
    chosen = min(means, key=lambda name: (-(means[name] or 0), name))
    best = candidates[chosen].fit(known)
    PipelineModel(stages=[*preparation.stages, best]).write().overwrite().save(model_path)
    area = model.exact_auc(model.score(best, prepared.where("fold = 'test'")))
    return spark.createDataFrame(
        [(name, mean, name == chosen, area if name == chosen else None)
         for name, mean in means.items()],
        "candidate string, mean_auc double, chosen boolean, test_auc double")
