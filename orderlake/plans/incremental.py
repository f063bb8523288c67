"""Resumable ingest of landed order files, one run at a time.

Work comes in units of landing files (``source_file``), taken in order of
each file's earliest arrival, then file name. A run picks the next files not
yet recorded as done, writes their typed messages into its own run folder
and only then records those files, with their row counts, in the progress
log. The table is the union of the run folders the log names, so:

* a run that stops before its log entry leaves nothing visible; the next run
  takes the same run number and overwrites that folder;
* a finished file is never taken again;
* a message redelivered in another file is dropped against what earlier
  runs already hold.

Everything is a Spark job: choosing the next files is a distributed
ordered limit over one row per file, never a listing on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlake.operators.clean import type_orders

RESUME_COLUMNS = ["feed_seq", "order_id", "customer_id", "product_id", "quantity", "price",
                  "order_date", "total_amount", "source_file", "ingested_at"]


RESUME_DDL = ("feed_seq bigint, order_id bigint, customer_id bigint, product_id bigint, "
              "quantity int, price double, order_date date, total_amount double, "
              "source_file string, ingested_at timestamp")


def _log_path(target: str) -> str:
    return f"{target}/_progress"


def _data_path(target: str) -> str:
    return f"{target}/runs"


def read_progress(spark: SparkSession, target: str) -> DataFrame | None:
    """Files already ingested: source_file, first_ingested_at, rows, run."""
    try:
        return spark.read.parquet(_log_path(target))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The target table: rows of the runs recorded in the progress log."""
    log = read_progress(spark, target)
    if log is None:
        return spark.createDataFrame([], RESUME_DDL)
    runs = log.select("run").distinct()
    rows = spark.read.parquet(_data_path(target))
    return rows.join(runs, "run", "left_semi").select(*RESUME_COLUMNS)


def _pending_files(feed: DataFrame, log: DataFrame | None, max_files: int | None) -> DataFrame:
    files = feed.groupBy("source_file").agg(F.min("ingested_at").alias("first_ingested_at"))
    if log is not None:
        files = files.join(log.select("source_file"), "source_file", "left_anti")
    ordered = files.orderBy("first_ingested_at", "source_file")
    return ordered.limit(max_files) if max_files else ordered


def write_run(spark: SparkSession, feed: DataFrame, target: str,
              max_files: int | None = None) -> tuple[int, DataFrame] | None:
    """Write the next files' messages into a new run folder, without recording them.

    Returns the run number and the chosen files, or None when nothing is left.
    """
    log = read_progress(spark, target)
    run = 1 if log is None else int(log.agg(F.max("run")).first()[0]) + 1
    # Fix the chosen files (a reliable checkpoint in the shared checkpoint
    # folder) so the data write and the log entry name the same set.
    chosen = _pending_files(feed, log, max_files).checkpoint(eager=True)
    if chosen.isEmpty():
        return None
    batch = feed.join(chosen.select("source_file"), "source_file", "left_semi") \
                .dropDuplicates(["feed_seq"])
    if log is not None:
        done = read_ingested(spark, target).select("feed_seq")
        batch = batch.join(done, "feed_seq", "left_anti")
    # The run number is the folder's partition value, read back by discovery.
    typed = type_orders(batch).select(*RESUME_COLUMNS)
    typed.write.mode("overwrite").parquet(f"{_data_path(target)}/run={run}")
    return run, chosen


def commit_run(spark: SparkSession, feed: DataFrame, target: str, run: int,
               chosen: DataFrame) -> None:
    """Record the chosen files of ``run`` as done, with their landed row counts."""
    counts = feed.join(chosen.select("source_file"), "source_file", "left_semi") \
                 .groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    entries = chosen.join(counts, "source_file", "left").withColumn("run", F.lit(run))
    entries.write.mode("append").parquet(_log_path(target))


def ingest_next_files(spark: SparkSession, feed: DataFrame, target: str,
                      max_files: int | None = None) -> int:
    """One run: ingest up to ``max_files`` pending files; returns the run number or 0."""
    written = write_run(spark, feed, target, max_files)
    if written is None:
        return 0
    run, chosen = written
    commit_run(spark, feed, target, run, chosen)
    return run


def catch_up(spark: SparkSession, feed: DataFrame, target: str,
             files_per_run: int | None = None) -> int:
    """Run until no file is pending; returns the number of runs made.

    Every run reads the feed, so by default one run takes all pending files. Set
    ``files_per_run`` only where a failed run must not cost more than that.
    """
    runs = 0
    while ingest_next_files(spark, feed, target, files_per_run):
        runs += 1
    return runs
