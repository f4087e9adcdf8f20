"""Streaming sources over Parquet tables, and the closing marker for bounded replays.

Spark keeps a window open until the watermark passes its end, and a bounded
input never moves the watermark past its last windows. A bounded replay
therefore adds one marker row, far in the future and not a page view, in a
second source folder. The watermark is taken over the union, so the marker
moves it past every window and closes them all, while the view filter keeps
the marker out of every count. The marker is only ever added to a checkpoint
that will not be resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marker time in epoch seconds, near the last that a timestamp can hold. Times given in
# milliseconds by mistake lie in the year 57000 and must close before it too.
MARKER_TS = 9_000_000_000_000


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder.

    A single file becomes a one-name glob of its folder, since the stream
    source lists folders.
    """
    p = path.rstrip("/")
    at = spark._jvm.org.apache.hadoop.fs.Path(p)
    found = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(at)
    if "*" not in p and found and found[0].isFile():
        parent, name = p.rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return p


def read_parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def write_marker(spark: SparkSession, folder: str, schema: T.StructType, values: dict) -> None:
    """Write the one-row closing marker into ``folder`` (a folder of this run's own)."""
    row = {f.name: values.get(f.name) for f in schema.fields}
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
