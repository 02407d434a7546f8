"""Fingerprints, whitening and hard negatives against plain Python and numpy versions."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import covertree, negatives, whitening
from tidemark.llm.fingerprints import ANCHORS, PLAIN_SHARE, fingerprint, likeness, with_signatures

WORDS = ["the", "of", "river", "stone", "market", "und", "la", "green", "Harbour", "x9", "élan", "night", "is"]


def chains(text: str | None) -> set:
    """A text's signatures as tuples of words, straight from the definition."""
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    content = [(i, w) for i, w in enumerate(words) if w not in ANCHORS]
    found = set()
    for k, (i, word) in enumerate(content):
        picked = ((xxhash.xxh64_intdigest(word.encode(), seed=42) >> 1) + 1) % PLAIN_SHARE == 0
        if i == 0 or words[i - 1] in ANCHORS or picked:
            found.add(tuple(w for _, w in content[k : k + 2]))
    return found or {text or ""}


def test_likeness_equals_jaccard_of_chains(spark):
    r = random.Random(5)
    texts = [None, "", " ", "the of", "THE OF", "...", "river", "the river", "a" * 50_000, "river stone " * 20_000]
    texts += [" ".join(r.choices(WORDS, k=r.randint(1, 60))) for _ in range(60)]
    texts += [t + ", the END!" for t in texts[-20:]]
    # Input columns named like the operator's own are replaced or left alone.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, signatures string")
    signed = with_signatures(docs).select("id", "signatures")
    other = signed.select(F.col("id").alias("id2"), F.col("signatures").alias("s2"))
    rows = signed.join(other, (F.col("id2") - F.col("id")).isin(0, 1, 20)).select(
        "id", "id2", likeness(F.col("signatures"), F.col("s2")).alias("near"),
        likeness(F.col("signatures"), F.col("s2"), 0.5).alias("half"),
        (fingerprint(F.col("signatures")) == fingerprint(F.col("s2"))).alias("equal"),
    )
    for row in rows.collect():
        a, b = chains(texts[row.id]), chains(texts[row.id2])
        want = len(a & b) / len(a | b)
        assert row.near == pytest.approx(want), (texts[row.id], texts[row.id2])
        assert row.half == pytest.approx(want if want >= 0.5 else 0)
        assert row.equal == (a == b)


def vectors(spark, rows):
    return spark.createDataFrame([([float(x) for x in row],) for row in rows], "v array<double>").repartition(3).checkpoint()


@pytest.mark.parametrize("case", ["full", "dependent", "steep", "few", "constant", "one", "none"])
def test_whitening_equals_eigenvectors_of_the_covariance(spark, case):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 5)) + 7
    rows = {
        "full": base,
        "dependent": np.hstack((base, base[:, :2] - base[:, 2:4], np.ones((300, 1)))),
        "steep": base * np.logspace(0, -5, 5),
        "few": base[:3],
        "constant": np.ones((9, 4)),
        "one": base[:1],
        "none": base[:0],
    }[case]
    rank = {"full": 5, "dependent": 5, "steep": 5, "few": 2}.get(case, 0)
    table = vectors(spark, rows)
    model = whitening.fit(table, "v")
    assert model.n == len(rows) and len(model.variances) == rank
    assert whitening.identity_error(table, "v", model) < 1e-9
    white = whitening.whiten(table.withColumn("whitened", F.lit("old")), "v", model).collect()
    assert len(white) == len(rows) and all(len(r.whitened) == rank for r in white)
    if rank:
        values, directions = np.linalg.eigh(np.cov(rows.T, bias=True))
        assert np.allclose(model.variances, values[::-1][:rank], rtol=1e-7)
        assert np.allclose(model.explained, model.variances / values.sum())
        own = np.array([r.v for r in white]) - rows.mean(axis=0)
        for k, row in enumerate(model.components):
            assert abs(row @ directions[:, -1 - k]) == pytest.approx(1, abs=1e-6)
            assert np.allclose([r.whitened[k] for r in white], own @ row / np.sqrt(model.variances[k]))


def brute_negatives(rows, positives=5, count=5, percent=80):
    """``rows``: (id, label, vector) that take part."""
    grid = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, label, v in rows}
    found = set()
    for a in (i for i in grid if i % 10 == 0):
        label, x = grid[a]
        order = sorted((-int(x @ v), i, other) for i, (other, v) in grid.items() if i != a)
        for best, p, _ in [o for o in order if o[2] == label][:positives]:
            fits = [o for o in order if o[2] != label and percent * -best <= 100 * -o[0] <= 100 * -best][:count]
            found |= {(a, p, r + 1, n, -best, -s) for r, (s, n, _) in enumerate(fits)}
    return found


@pytest.mark.parametrize("seed", [0, 1])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, seed):
    # Small trees, blocks and tiles, so that every bound is in use.
    monkeypatch.setattr(covertree, "LEAF_ROWS", 8)
    monkeypatch.setattr(covertree, "TILE", 64)
    monkeypatch.setattr(negatives, "TREE_ROWS", 100)
    monkeypatch.setattr(negatives, "MOST_SHARDS", 2)
    monkeypatch.setattr(negatives, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 6))
    rows = [(i, int(rng.integers(0, 3)), (centres[i % 12] + 0.1 * rng.normal(size=6)).tolist()) for i in range(400)]
    # A third of the rows share one vector; some are zero or much longer.
    rows = [(i, label, centres[0].tolist() if i % 3 == 0 else v) for i, label, v in rows]
    rows += [(500 + i, i % 2, [0.0] * 6) for i in range(15)] + [(600 + i, i % 2, (9 * centres[i]).tolist()) for i in range(12)]
    odd = [(700, None, rows[0][2]), (710, 1, None), (720, 1, [None] * 6), (730, 1, [float("nan")] * 6), (740, 1, [1.0]), (750, 1, [])]
    table = spark.createDataFrame(
        [(*row, "x", "y") for row in rows + odd], "vec_id long, label int, embedding array<double>, part string, score string"
    )
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_negatives(rows)


def test_hard_negatives_of_nothing(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<double>")
    assert negatives.hard_negatives(table, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0])], table.schema)
    assert negatives.hard_negatives(alone, F.lit(True)).count() == 0


def test_cover_tree_skips_what_cannot_match():
    """In well separated groups, a query scores few vectors beyond its own group's."""
    rng = np.random.default_rng(0)
    centres = np.eye(16) * 100
    rows = np.vstack([c + rng.normal(size=(500, 16)) for c in centres]).round()
    ids = np.arange(len(rows))
    tree = covertree.CoverTree(ids, ids % 2, rows)
    scored = itertools.count()
    verify = tree._verify
    tree._verify = lambda q, who, members: ([next(scored) for _ in range(len(who) * len(members))], verify(q, who, members))
    queries = covertree.Queries(ids[:1], ids[:1] % 2, rows[:1], np.array([-np.inf]), np.array([np.inf]), False, 5)
    tree.search(queries)
    assert next(scored) < 1000
    other = np.flatnonzero(ids % 2 == 1)
    assert queries.scores[0].tolist() == sorted((rows[other] @ rows[0]).tolist(), reverse=True)[:5]
