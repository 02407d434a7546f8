"""The feed ingest stream: newly landed poll responses to the article log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import ingest

POLL_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType(), True),
        T.StructField("polled_at", T.TimestampType(), True),
        T.StructField("endpoint", T.StringType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)


def publish_batch(polls: DataFrame, out: str, batch_id: int) -> None:
    """Clean one batch of polls and write articles, rejects and per-poll statistics under ``out``.

    Articles become unkeyed UTF-8 JSON messages (a null body is written as
    null); each gets a fresh event id once, because the batch is persisted
    before the ids are drawn and written.
    """
    polls.persist()
    items = ingest.scan_items(polls, ("poll_id", "polled_at"))
    articles = ingest.assign_event_ids(ingest.normalize_articles(items)).persist()
    # One folder per batch, overwritten if the batch is retried, so each batch lands exactly once.
    part = f"batch_id={batch_id}"
    ingest.encode_articles_for_log(articles).write.mode("overwrite").parquet(os.path.join(out, "article_log", part))
    ingest.feed_rejects(polls).write.mode("overwrite").parquet(os.path.join(out, "rejects", part))
    ingest.ingest_stats(polls).write.mode("overwrite").parquet(os.path.join(out, "ingest_stats", part))
    articles.unpersist()
    polls.unpersist()


def start_feed_ingest(
    spark: SparkSession, landed_polls: str, out: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Ingest newly landed poll responses as they arrive."""
    polls = spark.readStream.schema(POLL_SCHEMA).parquet(landed_polls)
    writer = polls.writeStream.foreachBatch(lambda df, i: publish_batch(df, out, i)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
