"""Row numbers, staged tables and distributed ranks shared by the text operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.session import staged, table_path

PACKAGE = Path(__file__).resolve().parent.parent

__all__ = ["free_name", "map_batches", "map_frames", "number_rows", "rank_within", "read_table",
           "ship_package", "staged"]


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, wherever the session's executors run."""
    context, name = spark.sparkContext, f"{PACKAGE.name}.zip"
    if any(str(f).endswith(f"/{name}") for f in context.listFiles):
        return
    archive = Path(tempfile.mkdtemp(), name)
    with zipfile.ZipFile(archive, "w") as packed:
        for source in PACKAGE.rglob("*.py"):
            packed.write(source, source.relative_to(PACKAGE.parent))
    context.addPyFile(str(archive))


def map_frames(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInPandas`` for functions that use this package's modules."""
    ship_package(df.sparkSession)
    return df.mapInPandas(function, schema)


def map_batches(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``mapInArrow`` for functions that use this package's modules and pass columns on."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table of a base folder."""
    return spark.read.parquet(table_path(base_dir, name))


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that ``df`` doesn't use yet (names are compared without case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


#: Stands for a missing id inside Python steps; pandas would turn a column with nulls into doubles.
NO_ID = -(1 << 63)


def whole_id(name: str = "doc_id") -> Column:
    """An id column without nulls, for Python steps."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def with_null_ids(df: DataFrame, name: str = "doc_id") -> DataFrame:
    """Turn what ``whole_id`` put for nulls into nulls again."""
    return df.withColumn(name, F.nullif(F.col(name), F.lit(NO_ID)))


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Give each row of a stored table a number that tells repeated rows apart.

    The numbers follow the table's files, so two scans of the same files agree.
    Use it on tables read from storage only, not after a shuffle.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def rank_within(rows: DataFrame, keys: list[str], bucket: str, order: list[Column],
                name: str) -> DataFrame:
    """Number the rows of each key from 0, by bucket and then by ``order``.

    Rows are sorted per (key, bucket) only, and a running sum over the bucket counts
    adds what comes before, so a key that holds a third of all rows is still spread
    over many tasks. Keys and buckets must not be null.
    """
    place = Window.partitionBy(*keys, bucket).orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys, bucket).agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .drop("_n"))
    return (rows.withColumn("_place", F.row_number().over(place) - 1)
            .join(before, [*keys, bucket])
            .withColumn(name, F.col("_before") + F.col("_place"))
            .drop("_before", "_place"))
