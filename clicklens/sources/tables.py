"""Readers for the four input tables.

Each reader takes the table's path and declares its schema, so no inference
runs and Parquet pushes filters and column pruning down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOP_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("ts_type", T.IntegerType()),
    ]
)

VISITOR_BITS = T.StructType(
    [
        T.StructField("bitmap_key", T.StringType()),
        T.StructField("bit_offset", T.LongType()),
    ]
)

SCHEMAS = {
    "shop_actions": SHOP_ACTIONS,
    "log_lines": LOG_LINES,
    "topic_records": TOPIC_RECORDS,
    "visitor_bits": VISITOR_BITS,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_shop_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_actions")


def read_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_lines")


def read_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def read_visitor_bits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "visitor_bits")
