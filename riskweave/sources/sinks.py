"""Message encoding and stream sinks of the scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import MONITOR_QUERY_NAME

# JSON options of published messages: UTC timestamps with milliseconds.
MESSAGE_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def encode_messages(df: DataFrame) -> DataFrame:
    """Pack every column of each row into one JSON ``value`` (no key).

    Null columns are left out of the object; timestamps are ISO-8601 text in
    UTC with milliseconds.  Works on batch and streaming frames.
    """
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), MESSAGE_JSON_OPTIONS).alias("value"))


def kafka_sink(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
               output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Publish each row as one JSON message to a Kafka topic.

    The Kafka sink delivers at least once: after a failure, the last
    micro-batch may be written again, so consumers must tolerate repeats.
    """
    writer = (encode_messages(df).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic)
              .option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
              output_mode: str = "append", trigger: dict | None = None,
              query_name: str | None = None) -> StreamingQuery:
    """Write a stream to a folder under a checkpoint.

    The file sink commits each micro-batch in its own log, so a restarted
    query never writes a batch twice: output is exactly once.
    """
    writer = (df.writeStream.format(fmt).option("path", path)
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def message_file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                      query_name: str | None = None) -> StreamingQuery:
    """Write each row as one JSON message (a ``value`` column) to a folder.

    A stand-in for a topic where no broker is reachable: same messages,
    exactly-once file commit.
    """
    return file_sink(encode_messages(df), path, checkpoint, fmt="parquet", trigger=trigger,
                     query_name=query_name)


def console_sink(df: DataFrame, query_name: str = MONITOR_QUERY_NAME, num_rows: int = 10,
                 output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Print up to ``num_rows`` untruncated rows of each micro-batch."""
    writer = (df.writeStream.format("console").queryName(query_name)
              .option("truncate", "false").option("numRows", str(num_rows))
              .outputMode(output_mode))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
