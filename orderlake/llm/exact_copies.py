"""Find texts that are equal but for white space, and keep one row of each.

Rows are combined in three steps: within each partition, within salted groups of a
digest, and over the salts. Texts are compared in full at every step; the digest only
deals rows to tasks. A text held by a third of all rows reaches the last step as a few
rows, one per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import free_name, number_rows, read_table, staged

SALTS = 16


def normalised(text: Column) -> Column:
    """Runs of ASCII white space become one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of a stored table: its number, id, digest and group.

    Columns: ``row`` (see ``number_rows``), ``id``, ``digest``, ``keep_id`` (smallest
    non-null id of the group), ``group_size`` (rows in the group) and ``kept`` (true for
    exactly one row of each group). Null texts equal empty ones. Of repeated rows with
    one id, one is kept; a group without any id keeps one of its rows.
    """
    rows = (number_rows(docs.select(F.col(id_column).alias("id"),
                                    normalised(F.col(text_column)).alias("content")), "row")
            .withColumn("digest", digest(F.col("content"))))
    smallest, total = F.min("smallest").alias("smallest"), F.sum("n").alias("n")
    # Spark combines rows within each partition before the first exchange.
    salted = (rows.withColumn("salt", F.spark_partition_id() % SALTS)
              .groupBy("digest", "content", "salt")
              .agg(F.min("id").alias("smallest"), F.count("*").alias("n")))
    groups = staged(salted.groupBy("digest", "content").agg(smallest, total)
                    .select("digest", F.col("smallest").alias("keep_id"),
                            F.col("n").alias("group_size")), "copy-groups")
    first = Window.partitionBy("digest", "id").orderBy("row")
    members = rows.select("row", "id", "digest").withColumn("nth", F.row_number().over(first))
    shared = groups.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    if shared.isEmpty():
        found = members.join(groups, "digest")
    else:
        # Different texts share a digest: tell those apart by their content.
        mixed = rows.join(shared, "digest", "left_semi")
        apart = mixed.groupBy("digest", "content").agg(F.min("id").alias("keep_id"),
                                                       F.count("*").alias("group_size"))
        nth = F.row_number().over(Window.partitionBy("digest", "content", "id").orderBy("row"))
        found = (members.join(shared, "digest", "left_anti").join(groups, "digest")
                 .unionByName(mixed.withColumn("nth", nth).join(apart, ["digest", "content"])
                              .drop("content")))
    return found.withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id"))
                            & (F.col("nth") == 1)).drop("nth")


def drop_copies(docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The rows of a stored table whose text no other kept row has, all columns unchanged."""
    row = free_name(docs, "row_number")
    kept = copy_groups(docs, id_column, text_column).where("kept").select(F.col("row").alias(row))
    return number_rows(docs, row).join(kept, row, "left_semi").select(*docs.columns)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, the id of the equal document that stays, and how many are equal."""
    return copy_groups(read_table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.col("digest").alias("text_sha256"))
