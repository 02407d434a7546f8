"""Report queries over window counts: totals, rankings and breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.functions.times import utc_instant
from tidemark.operators.ranking import global_row_number


def entity_totals(counts: DataFrame) -> DataFrame:
    """Sum of ``count`` per exact non-null name, all windows and types merged.

    Null counts add nothing; a name whose counts are all null totals 0.
    """
    return (
        counts.where(F.col("entity").isNotNull())
        .groupBy("entity")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"))
    )


def top_n(totals: DataFrame, n: int = settings.TOP_N, value: str = "total") -> DataFrame:
    """The ``n`` names with the highest value, ties by name; ``rank`` from 1.

    Sorting with a limit plans as ``TakeOrderedAndProject``: each task keeps
    its own best ``n`` and only those reach the final merge.
    """
    top = totals.orderBy(F.col(value).desc(), F.col("entity").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col("entity").asc())).cast("int")
    )
    return ranked.select("rank", "entity", value)


def top_n_per_group(totals: DataFrame, group: str, n: int = settings.TOP_N, value: str = "total") -> DataFrame:
    """Top ``n`` names within each group, ties by name.

    The ranking window is partitioned by the group, which is a handful of
    entity types; the totals it ranks are already aggregated per name.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col("entity").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(group, "rank", "entity", value)
    )


def in_time_range(df: DataFrame, column: str, start=None, end=None, condition: Column | None = None) -> DataFrame:
    """Rows with ``start <= column < end``; either bound may be absent."""
    out = df
    if start is not None:
        out = out.where(F.col(column) >= utc_instant(start))
    if end is not None:
        out = out.where(F.col(column) < utc_instant(end))
    if condition is not None:
        out = out.where(condition)
    return out


def entity_type_totals(counts: DataFrame) -> DataFrame:
    """Per entity type (null included): summed counts, documents and distinct names."""
    return counts.groupBy("entity_type").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("entity").alias("names"),
    )


def daily_entity_trend(counts: DataFrame, day: Column) -> DataFrame:
    """Per day and non-null name: summed counts and number of documents."""
    return (
        counts.where(F.col("entity").isNotNull())
        .groupBy(day.alias("day"), "entity")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"),
            F.count(F.lit(1)).alias("documents"),
        )
    )


def true_entity_totals(mentions: DataFrame) -> DataFrame:
    """Article records naming each name, once per record even under two types.

    A record stored twice counts twice, and a copy carries the same names, so
    per (record position, name) the number of records is the number of
    mention rows under any one of its types. All three steps aggregate
    partially before their shuffle; the final ranking is a distributed sort.
    """
    per_type = mentions.groupBy("part_no", "log_offset", "entity", "entity_type").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_record = per_type.groupBy("part_no", "log_offset", "entity").agg(F.max("copies").alias("copies"))
    totals = per_record.groupBy("entity").agg(F.sum("copies").cast("long").alias("mentions"))
    ranked = global_row_number(totals, [F.col("mentions").desc(), F.col("entity").asc()])
    return ranked.select("entity", "mentions", "rank")
