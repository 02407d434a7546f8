"""Near-duplicate embeddings, found with a forest of random projection trees.

Each tree splits the vectors again and again at the median of a random
direction. Vectors close to a split go to both sides, so that near neighbours
seldom part, and those that do in one tree meet in another. Vectors are only
compared within leaves. The trees are fitted on a bounded sample; every vector
is sorted into all of them. Trees are as deep as the whole table asks for: nodes
below those that the sample can tell apart split where the sample of the node
above them does.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.workers import returning_memory, ship_package

TREES = 4
LEAF_VECTORS = 512
SAMPLE_VECTORS = 20_000
# Sample vectors that a median is taken of, at least.
NODE_SAMPLE = 16


class Forest:
    """Random projection trees for the vectors of each group (label and dimension)."""

    def __init__(self, trees: int, similarity: float):
        self.trees = trees
        self.distance = math.sqrt(max(0.0, 2 - 2 * similarity))
        self.splits: dict[tuple, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def fit(self, group: tuple, vectors: np.ndarray, expected: float, leaf_vectors: int) -> None:
        """Learn the splits of a group from sample vectors of length 1; ``expected`` is its full size."""
        depth = max(0, math.ceil(math.log2(max(expected, 1) / leaf_vectors)))
        known = min(depth, max(0, int(math.log2(max(len(vectors), 1) / NODE_SAMPLE))))
        random = np.random.default_rng([self.trees, vectors.shape[1]])
        directions = random.normal(size=(self.trees, depth, vectors.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        limits = np.zeros((self.trees, 2**known))
        deeper = np.zeros((self.trees, depth - known, 2**known))
        for t in range(self.trees):
            node = np.ones(len(vectors), dtype=np.int64)
            for level in range(known):
                along = vectors @ directions[t, level]
                for n in range(2**level, 2 ** (level + 1)):
                    own = along[node == n]
                    limits[t, n] = np.median(own) if len(own) else 0.0
                node = 2 * node + (along > limits[t, node])
            if depth > known:
                along = vectors @ directions[t, known:].T
                for n in np.unique(node):
                    deeper[t, :, n - 2**known] = np.median(along[node == n], axis=0)
        self.splits[group] = directions, limits, deeper

    def leaves(self, group: tuple, vectors: np.ndarray) -> list[list[int]]:
        """Leaves of each vector over all trees, in ascending order."""
        found: list[list[int]] = [[] for _ in range(len(vectors))]
        if group not in self.splits:
            return [[0] for _ in found]
        directions, limits, deeper = self.splits[group]
        known = limits.shape[1].bit_length() - 1
        margin = 1.25 * self.distance / math.sqrt(vectors.shape[1])
        for t in range(self.trees):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), dtype=np.int64)
            for level in range(directions.shape[1]):
                below = level - known
                limit = limits[t, node] if below < 0 else deeper[t, below, (node >> below) - 2**known]
                beyond = (vectors @ directions[t, level])[row] - limit
                right, left = beyond > -margin, beyond <= margin
                row, node = np.concatenate((row[left], row[right])), np.concatenate((2 * node[left], 2 * node[right] + 1))
            for i, n in zip(row.tolist(), node.tolist()):
                found[i].append(t << 40 | n)
        return [sorted(x) for x in found]


def _unit(column) -> np.ndarray:
    """Vectors of equal dimension as rows of length 1."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _comparer(similarity: float):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        leaf, i, j = key[2].as_py(), key[3].as_py(), key[4].as_py()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        vectors = _unit(table.column("vector"))
        close = vectors @ vectors.T >= similarity
        np.fill_diagonal(close, False)
        if i != j:  # pairs within one block are compared where the block meets itself
            block = table.column("block").to_numpy()
            close &= block[:, None] != block[None, :]
        # A pair that also meets in an earlier leaf is counted there.
        leaves = table.column("leaves").combine_chunks()
        owner = np.repeat(np.arange(len(ids)), np.diff(leaves.offsets.to_numpy()))
        earlier = leaves.flatten().to_numpy()
        owner, earlier = owner[earlier < leaf], earlier[earlier < leaf]
        names, column = np.unique(earlier, return_inverse=True)
        member = np.zeros((len(ids), len(names)), dtype=np.float32)
        member[owner, column] = 1
        close &= (member @ member.T) == 0
        linked = close.any(axis=1)
        # The smallest id that each vector reaches here.
        root = ids.copy()
        while True:
            lower = np.minimum(root, np.where(close, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        return pa.table({"id": ids[linked], "root": root[linked], "links": (close @ copies)[linked]})

    return compare


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    similarity: float = 0.98,
    trees: int = TREES,
    leaf_vectors: int = LEAF_VECTORS,
    sample_vectors: int = SAMPLE_VECTORS,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``similarity``.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors
    linked directly) and ``component_id`` (smallest id reachable by links,
    itself included). Vectors that are null, empty, zero or hold null or
    non-finite values, and those without a label, link with nothing; so do
    vectors of different dimensions. No pair below ``similarity`` is linked; a
    few pairs just above it may be missed.

    Equal vectors are collapsed first. Leaves with more than ``leaf_vectors``
    vectors are compared block by block. A task returns one row per vector
    that has links, never their pairs.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    value = F.col(vector_col).cast("array<double>")
    usable = (
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
        & F.col(label_col).isNotNull()
    )
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"),
        F.when(usable, value).alias("vector"),
    ).withColumns({"key": F.xxhash64("label", "vector"), "key2": F.xxhash64("vector", F.lit(1), "label")})
    classes = (
        rows.where("vector IS NOT NULL")
        .groupBy("label", "key", "key2")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("dimension", F.size("vector"))
        .checkpoint()
    )

    forest = Forest(trees, similarity)
    total = classes.count()
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(sample_vectors).select("label", "dimension", "vector").toArrow()
    groups: dict[tuple, list[int]] = {}
    for k, group in enumerate(zip(sample.column("label").to_pylist(), sample.column("dimension").to_pylist())):
        groups.setdefault(group, []).append(k)
    for group, own in groups.items():
        forest.fit(group, _unit(sample.column("vector").take(pa.array(own))), total * len(own) / len(sample), leaf_vectors)
    shared = spark.sparkContext.broadcast(forest)

    def route(batches):
        for batch in batches:
            labels, dimensions = batch.column("label").to_pylist(), batch.column("dimension").to_pylist()
            leaves: list[list[int]] = [[] for _ in labels]
            for group in set(zip(labels, dimensions)):
                own = [k for k, g in enumerate(zip(labels, dimensions)) if g == group]
                for k, found in zip(own, shared.value.leaves(group, _unit(batch.column("vector").take(pa.array(own))))):
                    leaves[k] = found
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    routed = classes.select("label", "dimension", "id", "copies", "vector").mapInArrow(
        returning_memory(route), "label string, dimension int, id long, copies long, vector array<double>, leaves array<long>"
    )
    placed = routed.checkpoint()
    leaf = ["label", "dimension", "leaf"]
    sizes = placed.select("label", "dimension", F.explode("leaves").alias("leaf")).groupBy(*leaf).agg(
        F.ceil(F.count("*") / (2 * leaf_vectors)).cast("int").alias("blocks")
    )
    compared = (
        placed.withColumn("leaf", F.explode("leaves"))
        .join(sizes, leaf)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*leaf, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies", "vector", "leaves")
        .groupBy(*leaf, "i", "j")
        .applyInArrow(_comparer(similarity), "id long, root long, links long")
        .checkpoint()
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (
        classes.select("id", "copies", "key", "key2")
        .join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "key",
            "key2",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    keyed = rows.select("id", F.when(F.col("vector").isNotNull(), F.col("key")).alias("key"), "key2")
    return keyed.join(found, ["key", "key2"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
