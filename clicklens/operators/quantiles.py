"""Exact quantiles of large groups from counts of equal values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def least_covering(counts: DataFrame, key: str, value: str, percent: int, bucket: int, out: str) -> DataFrame:
    """Per ``key``, the smallest ``value`` such that at least ``percent`` % of the rows have it or less.

    ``counts`` holds ``n``, the number of rows, for each key and whole-number
    value. Rows are added up per range of ``bucket`` values first; the range in
    which the share is reached is then searched value by value. No window holds
    more than a key's ranges or the values of one range.
    """
    ranged = counts.withColumn("range", F.floor(F.col(value) / F.lit(bucket)))
    upward = Window.partitionBy(key).orderBy("range")
    ranges = ranged.groupBy(key, "range").agg(F.sum("n").alias("n")).select(
        key, "range", F.sum("n").over(upward).alias("upto"), F.sum("n").over(Window.partitionBy(key)).alias("total"), F.col("n").alias("within")
    )
    enough = F.col("upto") * 100 >= F.col("total") * percent
    reached = ranges.where(enough & ((F.col("upto") - F.col("within")) * 100 < F.col("total") * percent))
    inside = ranged.join(reached, [key, "range"]).withColumn(
        "upto", F.col("upto") - F.col("within") + F.sum("n").over(Window.partitionBy(key, "range").orderBy(value))
    )
    return inside.where(enough).groupBy(key).agg(F.min(value).alias(out))
