"""Fingerprint texts by the terms that are neither common nor rare (I-Match).

Terms whose inverse document frequency lies in a band form the lexicon. The lexicon is
dealt at random into many subsets, and a text's fingerprint holds one hash of its sorted
terms for each subset. An edit changes only the hashes of the subsets it touches, so two
fingerprints are as alike as the share of hashes they have in common.

Everything here is column expressions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import number_rows, read_table

#: Share of the documents that a term of the lexicon occurs in. The lower end bounds the
#: lexicon: it holds no more terms than an average text has, times 50.
BAND = (0.02, 0.2)
SUBSETS = 64
#: Hexadecimal digits of each hash.
DIGITS = 4
NO_TERMS = "-" * DIGITS


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct terms (runs of letters and digits, without case)."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def build_lexicon(texts: DataFrame, band: tuple[float, float] = BAND) -> list[int]:
    """Hashes of the terms within the band, from all rows of ``texts`` (text)."""
    rows = texts.count()
    counts = texts.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").count()
    within = counts.where((F.col("count") >= band[0] * rows) & (F.col("count") < band[1] * rows))
    return sorted(r["term"] for r in within.select("term").collect())


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once although ``use`` reads it many times."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, lexicon: list[int], seed: int = 0) -> Column:
    """One hash for each subset of the lexicon, as text; dashes where the text has no term.

    A text without any lexicon term is described by all its terms instead.
    """
    def choose(terms: Column) -> Column:
        return _with(F.filter(terms, lambda t: t.isin(lexicon)),
                     lambda known: F.when(F.size(known) > 0, known).otherwise(terms))

    def subset(term: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), term), F.lit(SUBSETS))

    def deal(terms: Column) -> Column:
        return F.transform(F.array_sort(terms), lambda t: F.struct(subset(t).alias("subset"),
                                                                   t.alias("term")))

    subsets = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
    hashes = _with(deal(_with(term_hashes(text), choose)), lambda terms: F.transform(
        subsets, lambda k: _digest(F.filter(terms, lambda t: t["subset"] == k))))
    return F.array_join(hashes, "")


def _digest(terms: Column) -> Column:
    short = F.lower(F.right(F.lpad(F.hex(F.xxhash64(terms)), 16, "0"), F.lit(DIGITS)))
    return F.when(F.size(terms) > 0, short).otherwise(F.lit(NO_TERMS))


def likeness(first: Column, second: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms in (0 to 1).

    Two texts without terms are alike.
    """
    places = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
    pairs = F.transform(places, lambda k: F.struct(
        F.substring(first, k * DIGITS + 1, F.lit(DIGITS)).alias("a"),
        F.substring(second, k * DIGITS + 1, F.lit(DIGITS)).alias("b")))
    used = F.size(F.filter(pairs, lambda p: (p["a"] != NO_TERMS) | (p["b"] != NO_TERMS)))
    same = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != NO_TERMS)))
    return F.when(used > 0, same / used).otherwise(1.0)


def with_next(rows: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the following row by descending ``order``; the last sees the first.

    ``rows`` has a unique column ``row``. Rows are dealt into ranges of ``order``. The first
    row of each range is also sent to the range before it, so each range is complete.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    steps = [k / ranges for k in range(1, ranges)]
    cuts = rows.select(F.percentile_approx(order, steps, 10_000)).first()[0] or []
    listed = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<bigint>")
    part = F.coalesce(F.size(F.filter(listed, lambda c: c < F.col(order))), F.lit(-1))
    dealt = rows.withColumn("part", F.when(F.col(order).isNull(), -1).otherwise(part))
    place = [F.col(order).desc_nulls_last(), F.col("row")]
    # One row for each range: the largest value there, and of equal ones the first row.
    top = dealt.groupBy("part").agg(F.max(order).alias("top"))
    heads = (dealt.join(F.broadcast(top), "part").where(F.col(order).eqNullSafe(F.col("top")))
             .groupBy("part").agg(F.min("row").alias("row")).orderBy(F.desc("part")).collect())
    if not heads:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    before = {head["row"]: heads[k - 1]["part"] for k, head in enumerate(heads)}
    also = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    copies = (dealt.where(F.col("row").isin(list(before)))
              .withColumn("part", also[F.col("row")]).withColumn("guest", F.lit(True)))
    line = Window.partitionBy("part").orderBy("guest", *place)
    return (dealt.withColumn("guest", F.lit(False)).unionByName(copies)
            .select("*", *[F.lead(c).over(line).alias(f"next_{c}") for c in columns])
            .where("not guest").drop("part", "guest"))


def edited_fingerprints(docs: DataFrame, lexicon: list[int]) -> DataFrame:
    """Fingerprints of a stored table's texts and of edited copies, and how alike they are.

    The edited copy ends in the beginning of the next document's text, half of its length at
    most. Null texts count as empty; rows without doc_id come last.
    """
    text = F.coalesce("text", F.lit(""))
    rows = number_rows(docs.select(F.col("doc_id").cast("long"), text.alias("text")), "row")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    return (with_next(rows.withColumn("fingerprint", fingerprint(F.col("text"), lexicon)), "doc_id",
                      ["text", "fingerprint"])
            .withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("edited", edited)
            .withColumn("edited_fingerprint", fingerprint(F.col("edited"), lexicon))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                    "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it."""
    docs = read_table(spark, base_dir, "documents")
    return edited_fingerprints(docs, build_lexicon(docs.select("text")))
