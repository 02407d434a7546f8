"""Dense global row numbers over a distributed sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.streaming.locations import shared_folder

# monotonically_increasing_id keeps the partition index in the bits above these.
_ROW_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number every row 1, 2, ... in ``order`` without pulling rows into one task.

    The sort is range-partitioned across tasks and checkpointed to the
    shared folder, so every later read sees the same partitions in the same
    order. Each row's number is its partition's offset (from a table of one
    row per partition) plus its position inside the partition. Use it on
    aggregated tables (one row per name), not on raw events.
    """
    shared_folder(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_rid", F.monotonically_increasing_id())
    part = F.shiftright("_rid", _ROW_BITS)
    pos = F.col("_rid") - F.shiftleft(part, _ROW_BITS)
    tagged = tagged.withColumn("_part", part).withColumn("_pos", pos)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias(
            "_offset"
        ),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + 1).cast("int")
    )
    return numbered.drop("_rid", "_part", "_pos", "_offset")
