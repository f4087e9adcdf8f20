"""Publishing raw log lines as messages of the ``hotitems`` topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPIC = "hotitems"


def topic_messages(lines: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One keyless message per raw line, unparsed: (topic, key, value, headers).

    The headers ``file_name`` and ``line_no`` (as text) tell a consumer the
    line's place, since keyless messages of several producers have no common
    order. Rows are range-partitioned on (file_name, line_no) and sorted inside each
    partition, so partitions hold consecutive runs of lines in order and a
    large file spreads over many tasks instead of one.
    """
    ordered = lines.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    place = [F.struct(F.lit(c).alias("key"), F.encode(F.col(c).cast("string"), "UTF-8").alias("value")) for c in ("file_name", "line_no")]
    return ordered.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.col("line").alias("value"),
        F.array(*place).alias("headers"),
    )


def publish(messages: DataFrame, bootstrap_servers: str, extra_options: dict[str, str] | None = None) -> None:
    """Produce the messages to Kafka from the executors (needs the Kafka connector on the classpath).

    The idempotent producer keeps a task's own retries from duplicating
    messages. Each task produces its run of lines in order; the headers order
    a file that is spread over several tasks.
    """
    w = (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.enable.idempotence", "true")
        .option("kafka.max.in.flight.requests.per.connection", "1")
    )
    for k, v in (extra_options or {}).items():
        w = w.option(k, v)
    w.save()


def write_outbox(messages: DataFrame, path: str) -> None:
    """Write the messages to a Parquet outbox folder, in order, for a later relay to the broker."""
    messages.write.mode("overwrite").parquet(path)
