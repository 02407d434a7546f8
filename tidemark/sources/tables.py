"""Batch readers for the Parquet tables under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of the news pipeline, as they land under a data folder.
FEED_POLLS = "feed_polls"
ARTICLE_LOG = "article_log"
RECOGNIZED_SPANS = "recognized_spans"
ENTITY_LEXICON = "entity_lexicon"
COUNT_LOG = "count_log"
COUNT_INDEX = "count_index"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder or a ``name.parquet`` file)."""
    return os.path.join(root, f"{name}.parquet")


def stream_path(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter with which a file stream reads table ``name``.

    A file stream reads folders, so a single-file table is its folder plus its name.
    """
    path = table_path(root, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        return root, os.path.basename(path)
    return path, None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def article_log(spark: SparkSession, root: str) -> DataFrame:
    """The article topic: ``part_no, log_offset, log_ts, msg_key, value``."""
    return read_table(spark, root, ARTICLE_LOG)


def count_log(spark: SparkSession, root: str) -> DataFrame:
    """The count topic: ``part_no, log_offset, log_ts, msg_key, value``."""
    return read_table(spark, root, COUNT_LOG)


def recognized_spans(spark: SparkSession, root: str) -> DataFrame:
    """Spans a recognizer returned, one row per span."""
    return read_table(spark, root, RECOGNIZED_SPANS)


def entity_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The fixed list of known names."""
    return read_table(spark, root, ENTITY_LEXICON)


def count_index(spark: SparkSession, root: str) -> DataFrame:
    """Stored count documents of the daily index."""
    return read_table(spark, root, COUNT_INDEX)


def feed_polls(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed responses, one row per poll."""
    return read_table(spark, root, FEED_POLLS)
