"""Reading raw text log files into (file_name, line_no, line) rows.

Files are read with Spark's text source, split on line feeds only, so a
carriage return stays part of its line as a text reader delivers it. Line
numbers are rebuilt without gathering a file in one task: every row knows the
start of the file block it came from and its position among the rows of its
task, rows of one block are contiguous and in order, so a line's number is
the number of lines in the earlier blocks of its file (a running sum over the
blocks of a file) plus its position inside its block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Lines of the text files under ``path``: file_name, 1-based line_no and the line.

    ``file_name`` is the file's path relative to ``root`` when given, else the full path.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    rows = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    blocks = rows.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos")
    )
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_path", "block_start", "first_pos", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before")
    )
    numbered = rows.join(blocks, ["file_path", "block_start"]).select(
        "file_path",
        (F.col("lines_before") + F.col("pos") - F.col("first_pos") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )
    if root:
        prefix = root.rstrip("/") + "/"
        name = F.when(
            F.col("file_path").startswith(prefix), F.expr(f"substring(file_path, {len(prefix) + 1})")
        ).otherwise(F.col("file_path"))
    else:
        name = F.col("file_path")
    return numbered.select(name.alias("file_name"), "line_no", "line")

