"""Mixing sources to target weights, in blocks of equally many words.

The number of blocks that each source gets is apportioned by highest quotients
(Sainte-Laguë): the next block always goes to the source with the highest
``target / (2 * blocks + 1)``. A source's blocks are apportioned to its shards
the same way. Within a shard, documents stand in a seeded random order and the
first blocks are taken, after every block has been taken as often as fits.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workers import ship_package

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
SHARD_WORDS = 2_000_000


def apportion(weights: list[float], seats: int) -> list[int]:
    """Seats for each weight by highest quotients; ties go to the earlier one.

    Starts from a smaller apportionment that the result is known to contain
    (rounding by a divisor that gives away at most ``seats``), so the time
    depends on the number of weights and not on the seats.
    """
    total, n = math.fsum(weights), len(weights)
    if total <= 0 or seats <= 0:
        return [0] * n
    given = [0] * n
    if seats > n:
        divisor = total / (seats - n / 2) * (1 + 1e-9)
        given = [max(0, math.ceil(w / divisor - 0.5)) for w in weights]
    queue = [(-w / (2 * g + 1), i) for i, (w, g) in enumerate(zip(weights, given)) if w > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        _, i = queue[0]
        given[i] += 1
        heapq.heapreplace(queue, (-weights[i] / (2 * given[i] + 1), i))
    return given


def source_targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Words to take from each source: ``total`` shared by weight, at most ``most`` times its size.

    What a source cannot take is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    left = total
    open_ = sorted((i for i in range(len(sizes)) if weights[i] > 0), key=lambda i: most * sizes[i] / weights[i])
    weight = math.fsum(weights[i] for i in open_)
    for i in open_:
        targets[i] = min(most * sizes[i], left * weights[i] / weight if weight > 0 else 0.0)
        left -= targets[i]
        weight -= weights[i]
    return targets


def mix(
    docs: DataFrame,
    weights: dict[str | None, float] | list[float],
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 1,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """How many words a mix takes from every document.

    The mix has ``share`` times the words of all documents. ``weights`` gives
    each source's weight, or is a list that repeats over the sources in code
    point order with null last; a source that a dict lacks is left out. No
    source, and no document, is taken more than ``most`` times.

    Returns the input columns and ``size`` (words of the text, 0 for null),
    ``source_size``, ``target`` (words the mix wants from the source) and
    ``taken`` (words it takes from the document, repeats counted). Input columns
    of these names are replaced. The same input and seed give the same mix.
    One row per source goes through the driver; documents do not.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # The input's columns stay together in one, so that none can clash with those made here.
    sized = docs.drop("size", "source_size", "target", "taken").select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    # UTF-8 bytes sort by code point.
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    totals.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    names, sizes = [r[0] for r in totals], [r["n"] for r in totals]
    by_source = (
        [weights.get(n, 0.0) for n in names]
        if isinstance(weights, dict)
        else [weights[i % len(weights)] for i in range(len(names))]
    )
    targets = source_targets(sizes, by_source, share * sum(sizes), most)
    blocks = apportion(targets, round(sum(targets) / block_words))
    plan = spark.createDataFrame(
        [
            (i, n, s, float(t), b, max(1, math.ceil(s / shard_words)))
            for i, (n, s, t, b) in enumerate(zip(names, sizes, targets, blocks))
        ],
        "source_no int, source_name string, source_size long, target double, source_blocks long, shards long",
    )
    placed = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("source_name"))).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "id"), "shards")
    )

    def deal(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("shard")
        cells["quota"] = apportion(cells["words"].astype(float).tolist(), int(cells["source_blocks"].iloc[0]))
        return cells[["source_no", "shard", "words", "quota"]]

    cells = placed.groupBy("source_no", "source_blocks", "shard").agg(F.sum("size").alias("words"))
    quotas = cells.groupBy("source_no").applyInPandas(deal, "source_no int, shard long, words long, quota long")

    line = (
        Window.partitionBy("source_no", "shard")
        .orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Whole rounds take every document once; the blocks that are left go to the first words in line.
    wanted = F.least(F.col("quota") * block_words, F.floor(F.col("words") * most))
    rounds = F.when(F.col("words") > 0, F.floor(wanted / F.col("words"))).otherwise(0)
    over = wanted - rounds * F.col("words")
    first = F.greatest(F.lit(0), F.least(F.col("size"), over - F.sum("size").over(line) + F.col("size")))
    taken = (rounds * F.col("size") + first).cast("long")
    return placed.join(quotas, ["source_no", "shard"]).select(
        "row.*", "size", "source_size", "target", taken.alias("taken")
    )


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it, rounded to whole documents."""
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(1)
    row = F.struct(*[mixed[f"`{c}`"] for c in mixed.columns if c not in ("size", "source_size", "target", "taken")])
    return mixed.select(row.alias("row"), F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
