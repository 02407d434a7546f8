"""Ranked full-text search of many phrases at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.articles import content

# How fast repeats of a word stop counting, and how much long texts are marked down (BM25's k1 and b).
SATURATION = 1.2
LENGTH_SHARE = 0.75


def words(text: Column) -> Column:
    """The runs of letters and digits in a text, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def latest_stories(timed: DataFrame) -> DataFrame:
    """Each story (URL) with the ``text`` of its latest article record.

    ``timed`` has ``log_ts``, ``part_no`` and ``log_offset``, which order records of the same time.
    """
    latest = F.struct("fetched_at_ts", "log_ts", "part_no", "log_offset")
    return timed.where("url IS NOT NULL").groupBy("url").agg(F.max_by(content(), latest).alias("text"))


def search(stories: DataFrame, phrases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most relevant stories for each phrase: ``term_id, rank, url, score``.

    Relevance is BM25 over the distinct words of a phrase; stories without any of
    them are left out, ties go to the smaller URL. Only words that occur in some
    phrase leave the texts, counted per story, so all phrases share one pass.
    """
    asked = phrases.select("term_id", F.explode(F.array_distinct(words(F.col("term")))).alias("word"))
    texts = stories.select("url", words(F.col("text")).alias("words"))
    size = texts.agg(F.count("*").alias("stories"), F.avg(F.size("words")).alias("mean"))
    counted = (
        texts.select("url", F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(asked.select("word").distinct(), "word")
        .groupBy("word", "url", "length")
        .agg(F.count("*").alias("f"))
    )
    spread = counted.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log1p((F.col("stories") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    # The size is one row.
    rarities = spread.join(F.broadcast(size)).select("word", "mean", rarity.alias("rarity"))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean"))
    weight = F.col("rarity") * (SATURATION + 1) * F.col("f") / (F.col("f") + damping)
    scored = (
        counted.join(rarities, "word")
        .select("word", "url", weight.alias("weight"))
        .join(asked, "word")
        .groupBy("term_id", "url")
        .agg(F.round(F.sum("weight"), 6).alias("score"))
    )
    place = F.row_number().over(Window.partitionBy("term_id").orderBy(F.desc("score"), "url"))
    return scored.withColumn("rank", place).where(F.col("rank") <= n).select("term_id", "rank", "url", "score")
