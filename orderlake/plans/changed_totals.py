"""Daily and category totals kept up to date by the rows that arrived since the last refresh.

The store below a root folder holds the last message of every order, in buckets of the order id,
the catalog listings and, for each refresh, the totals it changed. A refresh works out how single
orders moved between totals and adds only those moves, so totals that nothing touched are neither
read from the orders again nor written. The order buckets are written last: until their log names
a refresh, nothing of it counts, and running it again replaces what a failed attempt left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import utc_date
from orderlake.operators.clean import type_orders, type_products
from orderlake.operators.merge import latest_per_key, order_version
from orderlake.session import staged
from orderlake.sources import buckets
from orderlake.streaming.batches import BATCH_COLUMN, read_batches, write_batch

TOTAL = ["section", "order_date", "category"]
ORDER = ["order_id", "ingested_at", "feed_seq", "product_id", "order_date", "total_amount", "run_date"]
#: Amounts below this are added as decimals, so that what joins and later leaves cancels out exactly.
EXACT_BELOW = 1e15


def _listings(catalog: DataFrame, last_run: Column) -> DataFrame:
    """Catalog rows of numeric products, with a version that sorts by age, and their run."""
    version = F.struct("listed_at", "catalog_file", "product_id_raw", "product_name", "category", "price_raw")
    return (type_products(catalog, raw_suffix="_raw").where("product_id IS NOT NULL")
            .select("product_id", version.alias("version"),
                    F.greatest(utc_date("listed_at"), last_run).alias("run_date")))


def _category_changes(listings: DataFrame) -> DataFrame:
    """Per product the categories in force, oldest first, each with the run since which it is.

    What was in force up to the last refresh counts from no run (null).
    """
    since = F.when(F.col("is_new"), F.col("run_date"))
    per_run = listings.groupBy("product_id", since.alias("since")).agg(F.max("version").alias("version"))
    so_far = Window.partitionBy("product_id").orderBy(F.col("since").asc_nulls_first())
    in_force = per_run.select("product_id", "since", F.max("version").over(so_far)["category"].alias("category"))
    before = F.lag("category").over(so_far)
    return (in_force.withColumn("before", before)
            .where(F.col("since").isNull() | ~F.col("category").eqNullSafe(F.col("before")))
            .groupBy("product_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                F.coalesce("since", F.lit("0001-01-01").cast("date")).alias("since"), "category")))
                .alias("categories"), F.count("since").alias("moves")))


def _order_states(orders: DataFrame, categories: DataFrame) -> DataFrame:
    """Date, category and amount of each order from every run on in which one of them may have changed.

    ``orders`` has the stored message of an order, if any, without a run and its new ones with theirs.
    """
    start = F.lit("0001-01-01").cast("date")
    # Dealt out by order once, for the grouping and the window below.
    runs = (orders.repartition("order_id").withColumn("since", F.coalesce("run_date", start))
            .groupBy("order_id", "since")
            .agg(F.max(F.struct("ingested_at", "feed_seq", "product_id", "order_date", "total_amount")).alias("m")))
    so_far = Window.partitionBy("order_id").orderBy("since")
    messages = runs.select("order_id", "since", F.lead("since").over(so_far).alias("until"),
                           F.max("m").over(so_far).alias("m")).select("order_id", "since", "until", "m.*")
    known = F.coalesce("categories", F.array().cast("array<struct<since: date, category: string>>"))
    joined = messages.join(categories.select("product_id", "categories"), "product_id", "left") \
        .withColumn("categories", known)
    moved = F.filter("categories", lambda c: (c["since"] > F.col("since"))
                     & (F.col("until").isNull() | (c["since"] < F.col("until"))))
    states = joined.withColumn("at", F.explode(F.concat(F.array("since"), F.transform(moved, lambda c: c["since"]))))
    in_force = F.filter("categories", lambda c: c["since"] <= F.col("at"))
    return states.select("order_id", "at", "order_date", F.try_element_at(in_force, F.lit(-1))["category"]
                         .alias("category"), "total_amount")


def _moves(states: DataFrame) -> DataFrame:
    """One row for each total that an order joins (1) or leaves (-1) in a run."""
    history = Window.partitionBy("order_id").orderBy("at")
    now = F.struct("order_date", "category", "total_amount")
    steps = (states.select("at", now.alias("now"), F.lag(now).over(history).alias("before"))
             .where(F.col("at") > F.lit("0001-01-01").cast("date")))

    def section(name: str, field: str) -> Column:
        same = (F.col("before").isNotNull() & F.col(f"now.{field}").eqNullSafe(F.col(f"before.{field}"))
                & F.col("now.total_amount").eqNullSafe(F.col("before.total_amount")))

        def move(side: str, sign: int) -> Column:
            keys = [(F.col(f"{side}.{c}") if c == field else F.lit(None).cast(t)).alias(c)
                    for c, t in (("order_date", "date"), ("category", "string"))]
            return F.struct(F.lit(name).alias("section"), *keys, F.col(f"{side}.total_amount").alias("amount"),
                            F.lit(sign).alias("sign"))
        left = F.when(F.col("before").isNotNull(), move("before", -1))
        return F.when(~same, F.array(left, move("now", 1)))

    parts = [F.coalesce(section(name, field), F.array()) for name, field in
             (("daily_totals", "order_date"), ("category_totals", "category"))]
    return (steps.select("at", F.explode(F.concat(*parts)).alias("move")).where("move IS NOT NULL")
            .select(F.col("at").alias("run_date"), "move.*"))


def _changed_totals(moves: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The totals after each run that changed them: what was stored plus the moves up to then."""
    small = F.abs("amount") < EXACT_BELOW
    added = moves.groupBy("run_date", *TOTAL).agg(
        F.sum("sign").alias("orders"), F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.when(small, F.col("amount").try_cast("decimal(27,12)") * F.col("sign"))).alias("exact"),
        F.sum(F.when(~small, F.col("sign"))).alias("large"),
        F.sum(F.when(~small, F.col("amount") * F.col("sign"))).alias("beyond"))
    measures = {"orders": "bigint", "priced": "bigint", "exact": "decimal(38,12)", "large": "bigint",
                "beyond": "double"}
    rows = added.select("run_date", *TOTAL, *[F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c)
                                              for c, t in measures.items()])
    if stored is not None:
        touched = rows.select(*TOTAL).distinct()
        same = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in TOTAL]
        rows = rows.unionByName(stored.alias("s").join(touched.alias("t"), same, "left_semi")
                                .select(F.lit(None).cast("date").alias("run_date"), *TOTAL, *measures))
    so_far = Window.partitionBy(*TOTAL).orderBy(F.col("run_date").asc_nulls_first())
    return rows.select("run_date", *TOTAL, *[F.sum(c).over(so_far).cast(t).alias(c) for c, t in measures.items()]) \
        .where("run_date IS NOT NULL")


def _committed(spark: SparkSession, root: str, table: str, number: int) -> DataFrame | None:
    return read_batches(spark, f"{root}/{table}").where(F.col(BATCH_COLUMN) <= number) if number else None


def _stored_totals(spark: SparkSession, root: str, number: int) -> DataFrame | None:
    changes = _committed(spark, root, "totals", number)
    return None if changes is None else latest_per_key(
        changes, TOTAL, [F.col("run_date").desc(), F.col(BATCH_COLUMN).desc()])


def refresh_totals(feed: DataFrame, catalog: DataFrame, root: str, count: int = buckets.BUCKETS) -> int:
    """Bring the totals below ``root`` up to date with newly arrived rows; give the refresh's number.

    There is one run for each UTC day on which rows arrived. A refresh may bring one day or catch up
    on many; the totals after each run are the same. Rows that came before are no harm. A row from a
    day before the last run, which that run did not know, counts as if it had come on its day.
    ``count`` is the number of order buckets and must stay the same for a store.
    """
    spark = feed.sparkSession
    number = buckets.last_merge(spark, f"{root}/orders")
    old_orders = buckets.read_buckets(spark, f"{root}/orders")
    old_listings = _committed(spark, root, "listings", number)
    runs = [t.agg(F.max("run_date").alias("day")) for t in (old_orders, old_listings) if t is not None]
    last = max((r["day"] for t in runs for r in t.collect() if r["day"]), default=None)  # two rows at most
    last_run = F.lit(last).cast("date")

    write_batch(_listings(catalog, last_run), f"{root}/listings", number + 1)
    listings = _committed(spark, root, "listings", number + 1)
    categories = staged(_category_changes(
        listings.withColumn("is_new", F.col(BATCH_COLUMN) > number)), "categories")

    messages = type_orders(feed.where("order_id IS NOT NULL")) \
        .withColumn("run_date", F.greatest(utc_date("ingested_at"), last_run)).select(*ORDER)
    new = staged(latest_per_key(messages, ["order_id", "run_date"], order_version()), "messages")
    touched = buckets.touched_buckets(new, "order_id", count)
    orders = new
    if old_orders is not None:
        ids = new.select("order_id").distinct()
        moved = categories.where("moves > 0").select("product_id")
        before = old_orders.join(ids, "order_id", "left_semi").unionByName(
            old_orders.join(moved, "product_id", "left_semi").join(ids, "order_id", "left_anti").select(*ORDER))
        orders = new.unionByName(before.withColumn("run_date", F.lit(None).cast("date")))
    changed = _changed_totals(_moves(_order_states(orders, categories)), _stored_totals(spark, root, number))
    write_batch(changed, f"{root}/totals", number + 1)

    kept = buckets.read_buckets(spark, f"{root}/orders", touched)
    latest = latest_per_key(new if kept is None else kept.select(*ORDER).unionByName(new), ["order_id"],
                            order_version())
    buckets.write_buckets(latest, f"{root}/orders", "order_id", touched, count)
    return number + 1


def _report(totals: DataFrame) -> DataFrame:
    revenue = F.col("exact").cast("double") + F.when(F.col("large") > 0, F.col("beyond")).otherwise(0.0)
    return totals.select("run_date", *TOTAL, F.col("orders").alias("order_count"),
                         F.when(F.col("priced") > 0, revenue).alias("total_revenue"))


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every total that a run changed, as it was after that run; without orders it has the count 0."""
    changes = _committed(spark, root, "totals", buckets.last_merge(spark, f"{root}/orders"))
    return _report(latest_per_key(changes, ["run_date", *TOTAL], [F.col(BATCH_COLUMN).desc()]))


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """The daily and category totals in force."""
    totals = _stored_totals(spark, root, buckets.last_merge(spark, f"{root}/orders"))
    return _report(totals).where("order_count > 0").drop("run_date")
