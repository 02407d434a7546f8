"""Hard negatives: rows of another label that score almost as high as an anchor's true matches.

Scores are exact inner products of fixed-point vectors. All rows are dealt into
shards, and every shard gets all anchors, in blocks. A task builds cover trees
over its shard and searches them for its anchors; what it returns is bounded by
the number of anchors. No pair of rows is formed that a tree does not ask for.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.covertree import CoverTree, Queries
from tidemark.llm.vectors import fixed_point, is_finite, matrix, same_length
from tidemark.workers import returning_memory, ship_package

# Vectors of one tree, queries that one task holds, and the most shards that all rows are dealt into.
TREE_ROWS = 8192
BLOCK_QUERIES = 16_384
MOST_SHARDS = 1000

FOUND = "anchor long, positive long, id long, score long"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Cut batches where the part or the kind of row (query or candidate) changes."""
    for batch in batches:
        part = batch.column("part").to_numpy()
        candidate = batch.column("candidate").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(candidate.astype(int)) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if b > a:
                yield (part[a], candidate[a]), batch.slice(a, b - a)


def _trees(rows: Iterator[pa.RecordBatch]) -> Iterator[CoverTree]:
    waiting, held = [], 0
    for batch in rows:
        waiting.append(batch)
        held += len(batch)
        if held >= TREE_ROWS:
            yield _tree(waiting)
            waiting, held = [], 0
    if waiting:
        yield _tree(waiting)


def _tree(batches: list[pa.RecordBatch]) -> CoverTree:
    table = pa.Table.from_batches(batches)
    return CoverTree(table.column("id").to_numpy(), table.column("label").to_numpy(), matrix(table.column("x")))


def _searcher(same: bool, count: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for (part, candidate), runs in groupby(_runs(batches), key=lambda run: run[0]):
            rows = (batch for _, batch in runs)
            if not candidate:
                held = part, pa.Table.from_batches(rows)
            elif held and held[0] == part:
                asked = held[1]
                ids, labels, low, high = (asked.column(c).to_numpy() for c in ("id", "label", "low", "high"))
                queries = Queries(ids, labels, matrix(asked.column("x")), low, high, same, count)
                for tree in _trees(rows):
                    tree.search(queries)
                who, place = np.nonzero(queries.scores > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[who]),
                        asked.column("positive").combine_chunks().take(pa.array(who)),
                        pa.array(queries.found[who, place]),
                        pa.array(queries.scores[who, place].astype(np.int64)),
                    ],
                    names=["anchor", "positive", "id", "score"],
                )

    return search


def _best(queries: DataFrame, rows: DataFrame, n_rows: int, same: bool, count: int) -> DataFrame:
    """For every query the ``count`` best rows, as ``anchor, positive, id, score, rank``."""
    shards = max(1, min(MOST_SHARDS, ceil(n_rows / TREE_ROWS)))
    blocks = max(1, ceil(queries.count() / BLOCK_QUERIES))

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = queries.withColumn("block", F.pmod(F.xxhash64("id", "positive"), F.lit(blocks))).select(
        "*", F.lit(False).alias("candidate"), everywhere(shards).alias("shard")
    )
    offered = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).select(
        "*", F.lit(True).alias("candidate"), everywhere(blocks).alias("block")
    )
    both = asked.unionByName(offered, allowMissingColumns=True).withColumn("part", F.col("block") * shards + F.col("shard"))
    dealt = both.drop("block", "shard").repartition(shards * blocks, "part").sortWithinPartitions("part", "candidate")
    found = dealt.mapInArrow(returning_memory(_searcher(same, count)), FOUND)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    margin: float = 0.8,
    scale: int = 256,
) -> DataFrame:
    """Each anchor's best rows of its own label, and for each of them the hardest rows of other labels.

    A row's score is its inner product with the anchor, both with entries
    rounded down to multiples of 1/``scale``. Higher scores come first, ties by
    smaller id. An anchor's positives are its ``positives`` best other rows with
    its label. The negatives of a positive are the ``negatives`` best rows with
    another label that score at most as high as it and at least ``margin`` times
    as high (a whole percentage).

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without such rows has none. Rows without an id,
    a label or a finite vector take no part, nor do vectors of another length
    than the usual one. Rows that share an id count once each, but never match
    each other. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = is_finite(F.col(vector_col)) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()
    rows = vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(label_col).alias("label"),
        fixed_point(F.col(vector_col), scale).alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    rows = same_length(rows, "x").checkpoint()
    anchors, rows, n_rows = rows.where("anchor").drop("anchor"), rows.drop("anchor"), rows.count()

    anywhere = [F.lit(None).cast("long").alias("positive"), F.lit(-np.inf).alias("low"), F.lit(np.inf).alias("high")]
    matched = _best(anchors.select("*", *anywhere), rows, n_rows, same=True, count=positives).checkpoint()
    # Whole numbers: 100 * score >= percent * best.
    percent = round(100 * margin)
    least = F.ceil(percent * F.col("score") / 100)
    windows = anchors.join(
        matched.select(
            F.col("anchor").alias("id"), F.col("id").alias("positive"), least.cast("double").alias("low"), F.col("score").cast("double").alias("high")
        ).where("low <= high"),
        "id",
    )
    negative = _best(windows, rows, n_rows, same=False, count=negatives)
    scores = matched.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    return negative.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
