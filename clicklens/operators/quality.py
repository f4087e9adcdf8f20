"""Validation reports over the raw log files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import PAGE_VIEW, hour_end_ms, is_view
from clicklens.operators.scan import earlier_max
from clicklens.sources.log_lines import parse_line


def _parsed_lines(lines: DataFrame) -> DataFrame:
    p = lines.select("file_name", "line_no", parse_line("line").alias("p"))
    valid = F.col("p.reason").isNull()
    return p.select(
        "file_name",
        "line_no",
        valid.alias("valid"),
        F.when(valid, F.col("p.ts")).alias("ts"),
        F.when(valid, F.col("p.behavior")).alias("behavior"),
    )


def log_file_quality(lines: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Per file: lines, valid and invalid lines, views, and valid lines older than an earlier valid line."""
    p = earlier_max(_parsed_lines(lines), "file_name", "line_no", "ts", "prev_max_ts")
    late = F.col("valid") & F.col("prev_max_ts").isNotNull() & (F.col("ts") < F.col("prev_max_ts"))

    def total(c: F.Column) -> F.Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        total(F.col("valid")).alias("valid_lines"),
        total(~F.col("valid")).alias("invalid_lines"),
        total(F.col("valid") & is_view("behavior", behavior)).alias("views"),
        total(late).alias("late_lines"),
    )


def late_view_drops(lines: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Hourly views kept and dropped when each file is replayed alone with a zero-delay watermark.

    Replaying a file in line order, the watermark after a line is the largest
    time seen so far in that file (valid lines of any behaviour). A view is
    dropped when that watermark had already reached its hour's end before it
    arrived: earlier max ts * 1000 >= window_end.
    """
    p = earlier_max(_parsed_lines(lines).where(F.col("valid")), "file_name", "line_no", "ts", "watermark_ts")
    views = p.where(is_view("behavior", behavior)).withColumn("window_end", hour_end_ms("ts"))
    dropped = F.col("watermark_ts").isNotNull() & (F.col("watermark_ts") * F.lit(1000) >= F.col("window_end"))
    return views.groupBy("window_end").agg(
        F.sum(F.when(dropped, 0).otherwise(1)).cast("bigint").alias("cnt"),
        F.sum(F.when(dropped, 1).otherwise(0)).cast("bigint").alias("dropped"),
    )
