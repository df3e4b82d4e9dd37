"""Exact percentiles of groups of any size.

A percentile is found digit by digit: the rows of a group are counted by the
leading digit of their value, the digit that holds the wanted rank is kept,
and only rows with it are counted by the next one. Counts are combined before
they are shuffled, so no task ever holds the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group has at most 2^11 counts for each digit.
DIGIT_BITS = 11


def nearest_rank(rows: DataFrame, keys: list[str], value: str, percent: int, name: str) -> DataFrame:
    """``keys`` and ``name``: the smallest value that at least ``percent`` % of the group do not exceed.

    ``value`` is a bigint without NULLs whose range in a group is below 2^63.
    ``rows`` is read once for each digit that the widest group needs, at most
    six times, and twice before; store it if it is costly.
    """
    spans = rows.groupBy(*keys).agg((F.max(value) - F.min(value)).alias("_span"))
    widest = spans.agg(F.max("_span")).first()[0] or 0
    # Ranks count from 1; the percentage of the rows is rounded up.
    rank = F.floor((F.count(F.lit(1)) * F.lit(percent) + F.lit(99)) / F.lit(100)).cast("long")
    state = rows.groupBy(*keys).agg(F.min(value).alias("_low"), rank.alias("_rank"), F.lit(0).cast("long").alias("_prefix"))
    for place in reversed(range(max(1, -(-widest.bit_length() // DIGIT_BITS)))):
        above = F.col(value) - F.col("_low")
        digits = F.shiftright(above, place * DIGIT_BITS)
        # The digits before this one are known. Shifting in two steps keeps each below 64 bits.
        open_rows = rows.join(state, keys).filter(F.shiftright(digits, DIGIT_BITS) == F.col("_prefix"))
        counts = open_rows.groupBy(*keys, "_low", "_rank", digits.alias("_digits")).agg(F.count(F.lit(1)).alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_digits"))
        holds = counts.withColumn("_upto", upto).filter((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank")))
        state = holds.select(*keys, "_low", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"), F.col("_digits").alias("_prefix"))
    return state.select(*keys, (F.col("_low") + F.col("_prefix")).alias(name))
