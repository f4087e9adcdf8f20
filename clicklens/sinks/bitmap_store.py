"""Stored hourly visitor bitmaps and their latest counts.

Layout under the store folder:

* ``bits/day=<n>/`` - set bits (window_end, bit_offset) with the load and, if
  known, the log file that set them. Loads only ever add bits that were unset,
  so every set bit is there exactly once, and adding appends files.
* ``counts/day=<n>/`` - the latest count per window. Counts are recomputed from
  the bits for the days that a load touched, whose partitions are replaced.

A day is the number of whole days from the epoch to a window's end. A load
reads the days of its own windows alone, however long the history is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions import DAY_SECONDS
from clicklens.operators.bloom import bit_counts
from clicklens.sinks.files import read_or_empty, upsert_partitions

BITS_SCHEMA = "window_end long, bit_offset long, load string, file_name string, day long"
COUNTS_SCHEMA = "metric string, window_end long, cnt long, day long"


def _day() -> Column:
    return F.expr(f"window_end div {DAY_SECONDS * 1000}")


class BitmapStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bits_path = f"{self.path}/bits"
        self.counts_path = f"{self.path}/counts"

    def _bits_of_days(self, windows: DataFrame | None) -> DataFrame:
        """Every set bit of the days that ``windows`` touch, or of all days."""
        bits = read_or_empty(self.spark, self.bits_path, BITS_SCHEMA)
        if windows is None:
            return bits
        # One number for each day; as literals they select partitions before the scan.
        days = [r[0] for r in windows.select(_day().alias("day")).distinct().collect()]
        return bits.where(F.col("day").isin(days))

    def bits(self, windows: DataFrame | None = None) -> DataFrame:
        """Set bits, (window_end, bit_offset), each once: all, or those of the windows listed in ``windows``."""
        bits = self._bits_of_days(windows).select("window_end", "bit_offset")
        return bits if windows is None else bits.join(windows.select("window_end").distinct(), "window_end", "left_semi")

    def bits_after_file(self, file_name: str) -> DataFrame:
        """The bits as they were after this log file: without those that files of later names set."""
        bits = self._bits_of_days(None).where(F.col("file_name").isNull() | (F.col("file_name") <= file_name))
        return bits.select("window_end", "bit_offset")

    def add_bits(self, fresh: DataFrame, load: str | None = None) -> str:
        """Append bits that are not yet set as one new load; returns the load id.

        A column ``file_name``, if there is one, is kept with each bit.
        """
        load = load or uuid.uuid4().hex
        file_name = F.col("file_name") if "file_name" in fresh.columns else F.lit(None).cast("string").alias("file_name")
        rows = fresh.select("window_end", "bit_offset", F.lit(load).alias("load"), file_name, _day().alias("day"))
        # Rebalancing gives a small day one file and splits a large one.
        rows.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(self.bits_path)
        return load

    def counts(self) -> DataFrame:
        return read_or_empty(self.spark, self.counts_path, COUNTS_SCHEMA).select("metric", "window_end", "cnt")

    def refresh_counts(self, windows: DataFrame | None = None) -> None:
        """Recount the days that ``windows`` touch, or all days, and replace their counts."""
        counts = bit_counts(self._bits_of_days(windows)).withColumn("day", _day())
        upsert_partitions(counts.repartition("day"), self.counts_path, ["day"])
