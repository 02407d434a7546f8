"""Jobs that run a real sink or stream over the tables and read back what they wrote.

Outputs go to a fresh location under the session's shared folder, so a
rerun never writes onto an earlier run's data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.history import day_of_index_name
from tidemark.sources import tables
from tidemark.streaming import history as history_stream
from tidemark.streaming import logs
from tidemark.streaming.locations import fresh_location

HISTORY_COLUMNS = ("doc_id", "day", "indexed_ts", "window_start", "window_end", "entity", "entity_type", "count", "trigger_at")

# Equivalent SQL: the history read back equals the documents with their day.
DAILY_INDEX_SINK_SQL = r"""SELECT doc_id, regexp_extract(index_name, '(\d{4}\.\d{2}\.\d{2})$', 1) AS day,
       indexed_ts, window_start, window_end, entity, entity_type, count, trigger_at
FROM count_index"""


def article_source(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole article log from the earliest position into a table and read it back.

    The read position lives in a checkpoint, so a stopped run resumes
    without losing or repeating records.
    """
    out = fresh_location(spark, "article-source")
    source, glob = tables.stream_path(spark, root, tables.ARTICLE_LOG)
    query = logs.start_log_copy(spark, source, out + "/data", out + "/checkpoint", available_now=True, file_glob=glob)
    query.awaitTermination()
    return spark.read.parquet(out + "/data").select("part_no", "log_offset", "log_ts", "value")


def daily_index_sink(spark: SparkSession, root: str) -> DataFrame:
    """Append every stored count document to a fresh day-partitioned history and read it back."""
    out = fresh_location(spark, "daily-index")
    docs = tables.count_index(spark, root).withColumn("day", day_of_index_name("index_name"))
    written = docs.select(*HISTORY_COLUMNS)
    history_stream.append_history(written, out)
    # Read back with the written schema, so the day stays text.
    return spark.read.schema(written.schema).parquet(out).select(*HISTORY_COLUMNS)
