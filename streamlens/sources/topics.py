"""Message-queue topics as DataFrames.

A topic record is identified by ``(kafka_partition, kafka_offset)``.  Dumps of a topic may hold a
record twice (at-least-once delivery); the copies are identical rows.  Arrival order across
partitions is ``(arrival_ts, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ["kafka_partition", "kafka_offset"]
ARRIVAL_ORDER = ["arrival_ts", "kafka_partition", "kafka_offset"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per record: redelivered copies collapse.

    Copies of a record are identical rows, so this is ``distinct()``: a hash aggregate keyed by
    the whole row with a map-side partial step (local copies never cross the network) and no sort.
    ``key`` restricts the comparison to those columns when rows may differ (``dropDuplicates``).
    """
    return df.dropDuplicates(key) if key else df.distinct()


def arrival_order(*extra: str) -> list[Column]:
    """Sort columns of the arrival order, optionally refined by further columns."""
    return [F.col(c) for c in ARRIVAL_ORDER + list(extra)]


def kafka_topics(spark: SparkSession, servers: str, topics: str, group: str,
                 starting_offsets: str = "earliest", value_decoder=None, **options) -> DataFrame:
    """A streaming DataFrame over Kafka ``topics`` (comma-separated), in the topic-dump schema.

    ``servers`` and ``group`` are required.  Offsets live in the query checkpoint only: the
    consumer group never auto-commits, and a first start reads from ``starting_offsets``
    (``earliest`` by default).  ``value_decoder`` maps the binary ``value`` column to the decoded
    value (UTF-8 text by default).  Needs the Spark Kafka connector on the classpath.
    """
    if not servers:
        raise ValueError("Kafka servers are required")
    if not group:
        raise ValueError("a consumer group is required")
    if not topics or not [t for t in topics.split(",") if t.strip()]:
        raise ValueError("at least one topic is required")
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(t.strip() for t in topics.split(",") if t.strip()))
              .option("kafka.group.id", group)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return decode_kafka_records(reader.load(), value_decoder)


def decode_kafka_records(raw: DataFrame, value_decoder=None) -> DataFrame:
    """Kafka source rows (``topic, partition, offset, timestamp, value``) in the topic-dump shape."""
    decode = value_decoder or (lambda c: c.cast("string"))
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        decode(F.col("value")).alias("value"),
    )
