"""Which names are in the news together: links between names and clusters of linked names.

All functions take ``present``: ``window, entity``, one row per name that is
mentioned in a time window.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.streaming.locations import shared_folder
from tidemark.workers import ship_package

# Pairs of names, and rows of ``present``, that one group of the pair count has, about.
GROUP_PAIRS, GROUP_ROWS = 500_000, 4_000_000
# Shared windows that are listed at once.
LISTED = 2_000_000


def _pair_totals(pairs: pa.Table) -> pa.Table:
    summed = pairs.group_by(["a", "b"], use_threads=False).aggregate([("windows", "sum"), ("weight", "sum")])
    return summed.select(["a", "b", "windows_sum", "weight_sum"]).rename_columns(["a", "b", "windows", "weight"])


def _count_pairs(table: pa.Table) -> pa.Table:
    """Pairs of a name in ``names_a`` and one in ``names_b``, a row of the table being a window."""

    def side(column: str):
        lists = table.column(column).combine_chunks()
        return lists.offsets.to_numpy(), *(lists.values.field(x).to_numpy() for x in ("id", "count"))

    (at_a, id_a, count_a), (at_b, id_b, count_b) = side("names_a"), side("names_b")
    n_a, n_b = np.diff(at_a).astype(np.int64), np.diff(at_b).astype(np.int64)
    one_part = table.column("part_a")[0] == table.column("part_b")[0]
    ends = np.cumsum(n_a * n_b)
    held, low = [], 0
    while low < len(ends):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + LISTED)))
        # Every name of a, once for each name of b in its window.
        partners = np.repeat(n_b[low:high], n_a[low:high])
        left = np.repeat(np.arange(at_a[low], at_a[high]), partners)
        begin = np.repeat(at_b[low:high], n_a[low:high]) - (np.cumsum(partners) - partners)
        right = np.arange(len(left)) + np.repeat(begin, partners)
        if one_part:
            once = id_a[left] < id_b[right]
            left, right = left[once], right[once]
        weight = np.minimum(count_a[left], count_b[right])
        pairs = {"a": id_a[left], "b": id_b[right], "windows": np.ones(len(left), np.int64), "weight": weight}
        held.append(_pair_totals(pa.table(pairs)))
        if sum(map(len, held[1:])) > max(LISTED, len(held[0])):
            held = [_pair_totals(pa.concat_tables(held))]
        low = high
    return _pair_totals(pa.concat_tables(held))


def cooccurring_names(present: DataFrame) -> DataFrame:
    """Every pair of names that share a window: ``entity_a < entity_b``, ``windows`` they share and ``weight``.

    ``present`` also has ``count``. A shared window adds the smaller of the two
    counts to the weight. The result has a row per pair, so it grows with the
    square of what a window mentions; :func:`cooccurrence_clusters` does without.

    The names are dealt into parts, and each two parts are a group that counts
    its pairs over all windows. So only the windows' names are shuffled, and no
    row for each pair and window.
    """
    ship_package(present.sparkSession)
    shared_folder(present.sparkSession)
    here = present.where("window IS NOT NULL AND entity IS NOT NULL").select("window", "entity", F.col("count").cast("long")).checkpoint()
    names = here.select("entity").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    sizes = here.groupBy("window").agg(F.count("*").alias("n")).agg(F.sum("n"), F.sum(F.col("n").cast("double") * F.col("n"))).first()
    rows, shared = (x or 0 for x in sizes)
    parts = max(1, math.ceil(math.sqrt(min(shared, names.count() ** 2) / GROUP_PAIRS)), math.ceil(rows / GROUP_ROWS))

    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    lists = here.join(names, "entity").groupBy("window", part.alias("part")).agg(F.collect_list(F.struct("id", "count")).alias("names"))
    lists = lists.checkpoint()
    a, b = (lists.select("window", F.col("part").alias(f"part_{x}"), F.col("names").alias(f"names_{x}")) for x in "ab")
    groups = a.join(b, "window").where("part_a <= part_b").drop("window").repartition(parts * (parts + 1) // 2, "part_a", "part_b")
    pairs = groups.groupBy("part_a", "part_b").applyInArrow(_count_pairs, "a long, b long, windows long, weight long")
    x, y = (names.select(F.col("id").alias(k), F.col("entity").alias(f"name_{k}")) for k in "ab")
    return pairs.join(x, "a").join(y, "b").select(
        F.least("name_a", "name_b").alias("entity_a"), F.greatest("name_a", "name_b").alias("entity_b"), "windows", "weight"
    )


def cooccurrence_clusters(present: DataFrame, least: int = 5) -> DataFrame:
    """Clusters of names linked by at least ``least`` shared windows, directly or through others.

    Returns every name with ``component``, the smallest name of its cluster, and
    the cluster's ``size``. Names in too few windows cannot have a link. Of the
    others, each window first links its names with its most widely present one
    only. That finds most clusters at the cost of one row per name and window.
    Pairs are then counted only between names of different clusters, as a link
    inside a cluster changes nothing.
    """
    shared_folder(present.sparkSession)
    here = present.select("window", "entity").distinct()
    names = here.groupBy("entity").agg(F.count("*").alias("n")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    often = here.join(names.where(F.col("n") >= least), "entity").select("window", "id", "n").checkpoint()

    leaders = often.groupBy("window").agg(F.max_by("id", F.struct("n", "id")).alias("a"))
    led = often.join(leaders, "window").select("a", F.col("id").alias("b")).where("a <> b")
    links = led.groupBy("a", "b").count().where(F.col("count") >= least).select("a", "b").checkpoint()

    found = connected_components(links).withColumnRenamed("node", "id")
    apart = often.join(found, "id", "left").select("window", "id", F.coalesce("component", "id").alias("cluster"))
    a = apart.select("window", F.col("id").alias("a"), F.col("cluster").alias("cluster_a"))
    b = apart.select("window", F.col("id").alias("b"), F.col("cluster").alias("cluster_b"))
    between = a.join(b, "window").where("a < b AND cluster_a <> cluster_b").groupBy("a", "b").count()
    links = links.union(between.where(F.col("count") >= least).select("a", "b"))

    groups = connected_components(links).withColumnRenamed("node", "id")
    placed = names.join(groups, "id", "left").select("entity", F.coalesce("component", "id").alias("cluster"))
    clusters = placed.groupBy("cluster").agg(F.min("entity").alias("component"), F.count("*").alias("size"))
    return placed.join(clusters, "cluster").select("entity", "component", "size")
