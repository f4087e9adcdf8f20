"""Ordered running maximum over very long sequences, without one task per sequence.

Rows are cut into blocks of consecutive positions. Each block's maximum is
an ordinary aggregate; a running maximum over the blocks of a sequence (one
row per block) gives what every block inherits from the blocks before it;
and a window inside each block finishes the job. No window ever holds more
than one block of rows, or one row per block of a sequence, so a single log
file holding a third of all lines is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 20


def earlier_max(
    df: DataFrame,
    sequence: str,
    position: str,
    value: str,
    out: str = "earlier_max",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` at a smaller ``position`` of the same ``sequence``.

    Null where no earlier row has a value. Positions must be unique within a sequence.
    """
    b = df.withColumn("_block", F.floor(F.col(position) / F.lit(block_rows)).cast("bigint"))
    block_max = b.groupBy(sequence, "_block").agg(F.max(value).alias("_bmax"))
    before_blocks = Window.partitionBy(sequence).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(sequence, "_block", F.max("_bmax").over(before_blocks).alias("_carry"))
    before_rows = Window.partitionBy(sequence, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    inside = b.withColumn("_inside", F.max(value).over(before_rows))
    joined = inside.join(carried, [sequence, "_block"], "left")
    return joined.withColumn(out, F.greatest("_carry", "_inside")).drop("_block", "_carry", "_inside")
