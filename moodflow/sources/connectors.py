"""Reading and publishing the message stream through any Spark connector.

File formats read with the declared message schema. Brokers that deliver
``key``/``value``/``partition``/``offset``/``timestamp`` columns (Kafka and
compatible sources) are renamed to the same message layout, so everything
downstream is the same plan whatever the transport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodflow.schemas import STREAM_MESSAGES

BROKER_FORMATS = ("kafka",)


def broker_to_messages(frame: DataFrame) -> DataFrame:
    """Broker records in the message layout: offset as seq_no, partition as shard."""
    return frame.select(
        F.col("offset").cast("bigint").alias("seq_no"),
        F.concat(F.lit("shard-"), F.col("partition").cast("string")).alias("shard_id"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("value").cast("binary").alias("data"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
        F.current_timestamp().alias("landed_ts"),
    )


def read_message_stream(
    spark: SparkSession, fmt: str, options: dict | None = None, path: str | None = None, streaming: bool = True
) -> DataFrame:
    """The message stream from ``fmt`` (a file format or a broker), in the message layout."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).options(**(options or {}))
    if fmt in BROKER_FORMATS:
        return broker_to_messages(reader.load())
    frame = reader.schema(STREAM_MESSAGES).load(path) if path else reader.schema(STREAM_MESSAGES).load()
    return frame.select(*[f.name for f in STREAM_MESSAGES.fields])


def publish_messages(
    messages: DataFrame, fmt: str, target: str | None = None, options: dict | None = None, checkpoint: str | None = None
) -> StreamingQuery | None:
    """Append keyed messages (``partition_key``, ``data``) to a stream location.

    A batch frame is appended once; a streaming frame starts a checkpointed
    query. Brokers get ``key``/``value`` columns, file formats the columns as
    they are.
    """
    out = messages
    if fmt in BROKER_FORMATS:
        out = messages.select(F.col("partition_key").alias("key"), F.col("data").alias("value"))
    if messages.isStreaming:
        writer = out.writeStream.format(fmt).options(**(options or {})).outputMode("append")
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start(target) if target else writer.start()
    writer = out.write.format(fmt).options(**(options or {})).mode("append")
    if target:
        writer.save(target)
    else:
        writer.save()
    return None
