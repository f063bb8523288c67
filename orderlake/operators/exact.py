"""Sums of doubles that are the same to the last bit, however the rows are split and ordered.

Adding doubles rounds at each step, so the result depends on the order. Here every amount is
cut into whole multiples of a power of two. Those are added as decimals, which is exact, and
only the final sum is rounded to a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Amounts are sorted by size into bins of this many binary digits.
BIN_BITS = 32
#: A multiple is cut in two at this binary digit, so that each part fits a long.
PART_BITS = 43


def _power_of_two(exponent: Column) -> Column:
    return F.pow(F.lit(2.0), exponent)


def _parts(amount: str) -> tuple[Column, Column, Column]:
    """Bin, high and low part: amount = (high * 2 ** PART_BITS + low) * 2 ** (BIN_BITS * bin)."""
    x = F.col(amount)
    # A double has 53 digits; one more allows for the rounding of the logarithm.
    place = F.coalesce(F.floor((F.log2(F.abs(x)) - 54) / BIN_BITS), F.lit(0)).cast("int")
    half = F.floor(-place * BIN_BITS / 2)
    # Scaling by powers of two is exact; in two steps it stays within the range of doubles.
    multiple = x * _power_of_two(half) * _power_of_two(-place * BIN_BITS - half)
    high = F.floor(multiple / 2.0 ** PART_BITS)
    return place, high, (multiple - high.cast("double") * 2.0 ** PART_BITS).cast("long")


def _rounded_sum():
    # Built inside a function, so that Spark ships the code itself to the Python workers.
    shift, part = 40 * BIN_BITS, PART_BITS

    def rounded_sum(parts):
        total = sum(((int(p["high"]) << part) + int(p["low"])) << (shift + BIN_BITS * p["bin"]) for p in parts)
        try:
            return total / (1 << shift)  # division of whole numbers rounds once, to the nearest
        except OverflowError:
            return float("inf") if total > 0 else float("-inf")
    return F.udf(rounded_sum, "double")


def exact_sums(rows: DataFrame, groupings: dict[str, Sequence[str]], amount: str, name: str) -> DataFrame:
    """The sum of ``amount`` for every group of each grouping, rounded once to the nearest double.

    ``groupings`` maps a section's name to its columns, none for all rows together. Columns that
    don't group are null. Nulls are skipped; a group without any amount has the sum null. Where
    amounts are infinite or no number, the sum is what they add up to.
    """
    columns = list(dict.fromkeys(c for by in groupings.values() for c in by))
    finite = F.coalesce(F.abs(F.col(amount)) < float("inf"), F.lit(True)) & ~F.isnan(amount)
    split = rows.select(*columns, F.when(finite, F.col(amount)).alias("_amount"),
                        F.when(~finite, F.col(amount)).alias("_beyond"))
    place, high, low = _parts("_amount")
    whole = "decimal(28,0)"
    # One pass over the rows; what follows works on a few rows per group.
    small = (split.select(*columns, "_amount", "_beyond", place.alias("bin"), high.cast(whole).alias("high"),
                          low.cast(whole).alias("low"))
             .groupBy(*columns, "bin").agg(F.sum("high").alias("high"), F.sum("low").alias("low"),
                                           F.count("_amount").alias("amounts"), F.sum("_beyond").alias("beyond")))
    sets = [[*by, "bin"] for by in groupings.values()]
    per_bin = small.groupingSets([[F.col(c) for c in by] for by in sets], *columns, "bin").agg(
        F.grouping_id().alias("section"), F.sum("high").alias("high"), F.sum("low").alias("low"),
        F.sum("amounts").alias("amounts"), F.sum("beyond").alias("beyond"))
    total = per_bin.groupBy("section", *columns).agg(
        F.collect_list(F.struct("bin", F.coalesce("high", F.lit(0).cast(whole)).alias("high"),
                                F.coalesce("low", F.lit(0).cast(whole)).alias("low"))).alias("parts"),
        F.sum("amounts").alias("amounts"), F.sum("beyond").alias("beyond"))
    # A grouping's id has a bit for every column that is left out.
    ids = {section: sum((c not in by) << (len(columns) - k) for k, c in enumerate(columns))
           for section, by in groupings.items()}
    label = F.coalesce(*[F.when(F.col("section") == i, s) for s, i in ids.items()])
    exact = F.when(F.col("amounts") > 0, _rounded_sum()("parts"))
    return total.select(label.alias("section"), *columns, F.coalesce("beyond", exact).alias(name))
