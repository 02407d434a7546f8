"""Streaming sources for the article and count logs.

A log is a table of records ``part_no, log_offset, log_ts, msg_key, value``.
On a cluster it is usually a Kafka topic; landed copies of it are folders of
Parquet files. Both give the same columns, so every downstream operator is
shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType(), True),
        T.StructField("part_no", T.IntegerType(), True),
        T.StructField("log_ts", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)


def file_log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """A landed log folder read as a stream of records, oldest files first.

    ``file_glob`` keeps only the files whose names match it.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_log_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic as a stream of log records.

    Starts from the latest offset unless ``starting_offsets="earliest"`` (a
    replay); offsets lost to retention are skipped instead of failing. The
    checkpoint of the query that reads it keeps the position.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("part_no"),
        F.col("timestamp").alias("log_ts"),
        F.col("key").alias("msg_key"),
        "value",
    )


def kafka_sink_options(bootstrap_servers: str) -> dict[str, str]:
    """Options for writing ``topic, value`` rows to Kafka; rows carry no key."""
    return {"kafka.bootstrap.servers": bootstrap_servers}


def message_writer(
    messages: DataFrame, out: str, checkpoint: str, available_now: bool = False, kafka_servers: str | None = None
) -> DataStreamWriter:
    """A writer of a stream of ``topic, value`` messages: to Kafka topics if servers are given, else to Parquet files in ``out``."""
    if kafka_servers:
        writer = messages.writeStream.format("kafka").options(**kafka_sink_options(kafka_servers))
    else:
        writer = messages.writeStream.format("parquet").option("path", out)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer


def start_log_copy(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = False,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Copy a log to a Parquet folder as a stream; the checkpoint makes restarts exact."""
    stream = file_log_stream(spark, source, file_glob=file_glob)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out)


def start_article_quarantine(
    spark: SparkSession,
    article_log: str,
    valid_out: str,
    dead_letter_out: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Split the article log per micro-batch: valid records on to extraction, rejects with a reason to a dead-letter folder."""
    from tidemark.functions.codec import ARTICLE_SCHEMA, decode_json_fields, utf8_text
    from tidemark.operators.articles import quarantine, rejection_reason

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        marked = quarantine(batch)
        text = utf8_text("value")
        valid = batch.where(rejection_reason(text, decode_json_fields(text, ARTICLE_SCHEMA)).isNull())
        # One folder per batch, overwritten if the batch is retried, so each batch lands exactly once.
        part = f"batch_id={batch_id}"
        valid.write.mode("overwrite").parquet(f"{valid_out.rstrip('/')}/{part}")
        marked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{dead_letter_out.rstrip('/')}/{part}")
        batch.unpersist()

    writer = file_log_stream(spark, article_log).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
