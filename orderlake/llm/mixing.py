"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the source's target
over its size. Documents are lined up by size, their expected copies are summed up along
the line from one random offset, and a document is taken once for each whole number the
sum crosses at it. Because neighbours in the line have like sizes, the words taken come
close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import free_name, number_rows, rank_within, read_table, staged

#: Weights dealt to the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: A source, and a document, is repeated this often at most.
MOST_REPEATS = 3
#: Rows that one task puts in order.
ROWS_PER_BUCKET = 200_000


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size), one row per source.

    The targets share the sum of all sizes by weight. No target exceeds ``most_repeats``
    times its source's size; the excess goes to the others by weight. With the sources in
    order of (cap / weight), the capped ones come first, so running sums give the level at
    which the rest is shared.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    deal = F.element_at(F.array(*map(F.lit, weights)),
                        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (sizes.withColumn("number", F.row_number().over(by_name).cast("long"))
            .withColumn("weight", deal.cast("double"))
            .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
            # What is left for this source and the later ones, per unit of weight.
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everything)
                           - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("nth", F.row_number().over(by_cap))
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                              F.struct("nth", "level"))).over(everything)["level"])
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"),
                                                            F.col("cap"))))
            .select("number", "source", "source_size", "target"))


def sample_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                  most_repeats: float = MOST_REPEATS, seed: int = 0,
                  id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source") -> DataFrame:
    """How often the mix takes each row of a stored table.

    Columns: ``row``, ``id``, ``size`` (words), ``source_size``, ``target``, ``copies``.
    Rows without a source form a source of their own, the last one. Rows without words are
    treated like others of their source (they add no words); a source without words is
    never taken. The same table and seed give the same mix.
    """
    rows = staged(number_rows(docs.select(F.col(id_column).alias("id"),
                                          F.col(source_column).cast("string").alias("source"),
                                          count_words(F.col(text_column)).alias("size")), "row"),
                  "sizes")
    targets = staged(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, most_repeats), "targets")
    spread = max(1, -(-rows.count() // ROWS_PER_BUCKET))
    # Buckets follow the size in steps of about a twentieth, then a hash of the id.
    key = F.xxhash64(F.lit(seed), F.col("id"))
    bucket = F.floor(F.log2(F.col("size") + 1) * 16) * spread + F.pmod(key, F.lit(spread))
    placed = (rows.join(targets, rows["source"].eqNullSafe(targets["source"]))
              .select("row", "id", "size", "number", "source_size", "target",
                      bucket.alias("bucket"), key.alias("key")))
    lined = rank_within(placed, ["number"], "bucket", [F.col(c) for c in ("size", "key", "id")],
                        "rank")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("number")),
                    F.lit(1 << 20)) / float(1 << 20)
    copies = (F.floor((F.col("rank") + 1) * rate + offset)
              - F.floor(F.col("rank") * rate + offset))
    return lined.select("row", "id", "size", "source_size", "target",
                        copies.cast("long").alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The rows of a stored table as often as the mix takes them, all columns unchanged."""
    row, copies = free_name(docs, "row_number"), free_name(docs, "copies")
    taken = (sample_copies(docs, **options).where("copies > 0")
             .select(F.col("row").alias(row), F.col("copies").alias(copies)))
    nth = free_name(docs, "nth")
    return (number_rows(docs, row).join(taken, row)
            .withColumn(nth, F.explode(F.sequence(F.lit(1), F.col(copies))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    return sample_copies(read_table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies")
