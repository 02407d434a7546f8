"""Choosing rows by their ids: bounded samples, listed ids and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the map of listed ids: 8 MB, which a few million ids fill to a tenth.
LISTED_BITS = 1 << 26


def listed_rows(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is in ``ids``, and a few others.

    Use it before a join that only keeps such rows, if they have long columns:
    most of what the join would drop is then not shuffled. Every task gets a
    bitmap of the ids' hashes, whose size does not depend on their number.
    """

    def spot():
        return F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(LISTED_BITS))

    marks = ids.select(F.bitmap_bucket_number(spot()).alias("listed_part"), F.bitmap_bit_position(spot()).alias("bit"))
    # All marks of a part meet first: partial bitmaps would be larger than the marks.
    parts = marks.repartition("listed_part").groupBy("listed_part").agg(F.bitmap_construct_agg("bit").alias("listed_bits"))
    bit = F.bitmap_bit_position(spot()).cast("int")
    byte = F.conv(F.hex(F.substring("listed_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("listed_part", F.bitmap_bucket_number(spot())).join(F.broadcast(parts), "listed_part")
    return found.where(F.getbit(byte, bit % 8) == 1).select(*rows.columns)


def bounded_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """At most ``size`` ids' rows, chosen by a hash of the id: the same rows in every run.

    Only ids are sorted, and each task passes on ``size`` of them at most, so
    the broadcast list never exceeds ``size`` ids.
    """
    chosen = rows.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(size)
    return rows.join(F.broadcast(chosen), id_col, "left_semi")


def text_crc(id_col: str):
    """CRC-32 of an id written as text, for splitting rows into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary"))
