"""Global row numbers and top-k against plain Python sorting."""

import random

from pyspark.sql import functions as F

from tidemark.operators.ranking import global_row_number
from tidemark.operators.report import top_n, top_n_per_group


def test_global_row_number_over_many_partitions(spark):
    rng = random.Random(7)
    rows = [(f"name{i:05d}", rng.randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "entity string, total long").repartition(13)
    got = global_row_number(df, [F.col("total").desc(), F.col("entity").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r.entity, r.total) for r in got) == [(i + 1, e, t) for i, (e, t) in enumerate(want)]


def test_top_n_breaks_ties_by_name(spark):
    rows = [("b", 5), ("a", 5), ("c", 9), ("d", 1), ("e", 5)]
    df = spark.createDataFrame(rows, "entity string, total long")
    assert [(r["rank"], r.entity) for r in top_n(df, 3).collect()] == [(1, "c"), (2, "a"), (3, "b")]
    typed = spark.createDataFrame([("ORG", e, t) for e, t in rows] + [("GPE", "x", 1)], "entity_type string, entity string, total long")
    got = {(r.entity_type, r["rank"], r.entity) for r in top_n_per_group(typed, "entity_type", 2).collect()}
    assert got == {("ORG", 1, "c"), ("ORG", 2, "a"), ("GPE", 1, "x")}
