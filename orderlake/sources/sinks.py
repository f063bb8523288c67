"""Sinks: Parquet tables and JSON documents, all written through Spark.

Writes go through Spark's commit protocol, so a failed write leaves no
partial table visible; every path may be any Hadoop file-system URI.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlake.session import COMPACT, staged


def _has_table(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def write_table(df: DataFrame, path: str, *, num_files: int | None = None,
                partition_by: Sequence[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path``, replacing any earlier table by default.

    ``num_files`` asks for that many output files (a shuffle); by default
    every task writes its own file in parallel. Where a table would be replaced, the new
    one is first worked out and stored below the checkpoint folder, so a job that fails
    on its data or its executors leaves the earlier table as it was.
    """
    if mode == "overwrite" and _has_table(df.sparkSession, path):
        df = staged(df, "replacement")
    if num_files:
        df = df.repartition(num_files)
    writer = df.write.options(**COMPACT).mode(mode)
    if partition_by:
        # An overwrite replaces the whole table, also partitions that would now
        # be empty, whatever the session's partition overwrite mode.
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.parquet(path)
    return path


def write_table_unless_empty(df: DataFrame, path: str, **kwargs) -> bool:
    """Write like ``write_table`` but leave an existing table alone when ``df`` is empty."""
    if df.isEmpty():
        return False
    write_table(df, path, **kwargs)
    return True


def write_json_document(df: DataFrame, path: str) -> str:
    """Write a one-row DataFrame as a single-line JSON document in ``path``.

    Null values are written as JSON null rather than left out; dates appear
    as yyyy-MM-dd text.
    """
    (df.coalesce(1).write.mode("overwrite")
       .option("ignoreNullFields", "false")
       .option("dateFormat", "yyyy-MM-dd")
       .json(path))
    return path
