"""Topic records: redelivery removal and payload decoding.

A message is identified by (topic, kafka_partition, kafka_offset); a
redelivered copy is equal to the original in every column. A producer retry
is a new message (same payload, new offset) and is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.sources.log_lines import FIELDS, parse_line

MESSAGE_ID = ("topic", "kafka_partition", "kafka_offset")


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per message identity, all columns unchanged.

    Copies are equal in every column, so a hash aggregate over all columns
    combines them before the shuffle, without sorting payloads.
    """
    return records.distinct()


def decode_payload(records: DataFrame) -> DataFrame:
    """Add ``line``: the payload as text, or null when it is not valid UTF-8."""
    text = F.col("payload").cast("string")
    return records.withColumn("line", F.when(F.is_valid_utf8(text), text))


def _parsed(records: DataFrame) -> DataFrame:
    d = decode_payload(records)
    return d.withColumn("parsed", parse_line("line"))


def topic_actions(records: DataFrame, deduplicate: bool = True, with_topic: bool = False) -> DataFrame:
    """Typed actions of the messages whose payload is a valid log line.

    Copies are dropped after parsing, so the parse runs once and only typed fields are shuffled.
    """
    p = _parsed(records)
    typed = p.where(F.col("line").isNotNull() & F.col("parsed.reason").isNull()).select(
        *MESSAGE_ID, "publish_ts", *[F.col(f"parsed.{f}").alias(f) for f in FIELDS]
    )
    once = typed.distinct() if deduplicate else typed
    return once if with_topic else once.drop("topic")


def rejected_records(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Messages set aside: the identity, the raw payload and why it was rejected."""
    p = _parsed(records)
    reason = F.when(F.col("line").isNull(), F.lit("payload is not valid UTF-8")).otherwise(
        F.col("parsed.reason")
    )
    rejected = p.where(F.col("line").isNull() | F.col("parsed.reason").isNotNull()).select(
        *MESSAGE_ID, "payload", "publish_ts", reason.alias("reason")
    )
    return rejected.distinct() if deduplicate else rejected
