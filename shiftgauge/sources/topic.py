"""Kafka streaming source for agent events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.functions.dates import to_utc_ntz
from shiftgauge.functions.payloads import extract_json_fields, parse_json_object
from shiftgauge.tables import FACT_IDS


def read_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Read a Kafka topic as an event stream. Requires Spark's Kafka connector on the classpath."""
    kafka_options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
    return parse_kafka_records(reader.options(**kafka_options, **options).load())


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Parse Kafka records into the event feed schema.

    Each value is a JSON object with `event_id`, `event_ts` (UTC), the four IDs and a `payload` of
    KPIs. A record without a parseable `event_id` gets a negative ID hashed from its topic,
    partition and offset, and keeps its raw value as the payload, so it reaches the dead-letter
    table.
    """
    raw_value = F.col("value").cast("string")
    field_names = ["event_id", "event_ts", *FACT_IDS, "payload"]
    fields = extract_json_fields(F.col("parsed"))
    event_id = fields["event_id"].try_cast("bigint")
    envelope = F.when(event_id.isNotNull(), fields)
    fallback_id = -1 - F.shiftrightunsigned(
        F.xxhash64("topic", "partition", "offset"), 1
    )
    return records.withColumn(
        "parsed", parse_json_object(raw_value, field_names)
    ).select(
        F.coalesce(event_id, fallback_id).alias("event_id"),
        envelope["event_ts"].try_cast("timestamp_ntz").alias("event_ts"),
        to_utc_ntz(F.col("timestamp")).alias("received_at"),
        *[envelope[name].try_cast("bigint").alias(name) for name in FACT_IDS],
        F.when(event_id.isNull(), raw_value)
        .otherwise(fields["payload"])
        .alias("payload"),
    )
