"""Connected components of a large link table."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workers import returning_memory, ship_package

# Links that one partition holds in a pass.
PARTITION_LINKS = 100_000
# Links that one task holds in memory (about 100 MB with its working arrays).
TASK_LINKS = 1_000_000


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each node to the smallest node that it reaches through them."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    low = np.arange(len(nodes))
    while len(i):
        np.minimum.at(low, np.maximum(i, j), np.minimum(i, j))
        while (low[low] != low).any():
            low = low[low]
        i, j = low[i], low[j]
        i, j = i[i != j], j[i != j]
    moved = low != np.arange(len(nodes))
    return nodes[moved], nodes[low[moved]]


def _contract(batches):
    """Shrink a task's links, holding a bounded number of them at a time."""
    a = b = np.zeros(0, np.int64)
    waiting, held = [], 0
    for batch in batches:
        waiting.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        held += len(batch)
        if held > TASK_LINKS:
            a, b = smallest_reached(*(np.concatenate(side) for side in zip((a, b), *waiting)))
            waiting, held = [], 0
            if len(a) > TASK_LINKS:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["u", "v"])
                a = b = np.zeros(0, np.int64)
    a, b = smallest_reached(*(np.concatenate(side) for side in zip((a, b), *waiting)))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["u", "v"])


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node``, ``component`` (its smallest node).

    ``links`` has two bigint columns ``a`` and ``b``; order, repeats, nulls and
    self-links do not matter. Every task first shrinks its own links to one for
    each node. If one task can hold what is left, it finishes the work. Otherwise
    two rewrites alternate until nothing changes:
    every node's larger neighbours, then its smaller ones, are re-attached to
    its smallest neighbour. Links stay as many as there are nodes, and the
    number of passes grows with the logarithm of the longest chain. Minima are
    combined before each shuffle, so a node with very many links is no
    bottleneck. Each pass is checkpointed. Tables are kept in as many partitions
    as their size asks for, since every pass writes files for each of them.
    """
    ship_package(links.sparkSession)
    up = links.where("a <> b").select("a", "b").mapInArrow(returning_memory(_contract), "u long, v long").checkpoint()
    left = up.count()
    parts = max(8, math.ceil(left / PARTITION_LINKS))
    done = left <= TASK_LINKS
    up = up.coalesce(1).mapInArrow(returning_memory(_contract), "u long, v long").checkpoint() if done else up.coalesce(parts)
    state = None
    while not done:
        # Larger neighbours of each node go to the smallest neighbour (or the node itself).
        both = up.union(up.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(parts)
        # Then each node's smaller neighbours, and the node, go to the smallest of them.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        up = low.select("u", F.col("m").alias("v")).union(moved).coalesce(parts).distinct().coalesce(parts).checkpoint()
        now = up.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = up.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return up.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
