"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, followed by
a linear softmax. The embeddings and the softmax are trained together by
stochastic gradient descent. Both are linear, so for prediction they collapse
into one score per n-gram and language, and whole texts are scored with a few
array operations.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import bounded_sample
from tidemark.llm.textarrays import TextRun, text_runs
from tidemark.workers import returning_memory, ship_package

UNKNOWN = "und"
BUCKETS = 1 << 14
DIMENSIONS = 16
SAMPLE_TEXTS = 4_000
ORDERS = (2, 3, 4)

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def _subwords(run: TextRun) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order: buckets of all n-grams of a run, and the number of n-grams before each text."""
    codes = _FOLD[run.data]
    value = codes.copy()
    for n in range(2, max(ORDERS) + 1):
        value = value[:-1] * np.uint32(0x01000193) ^ codes[n - 1 :] if len(value) else value
        if n in ORDERS:
            # N-grams that reach into the next text do not count.
            inside = np.zeros(len(run.data) + 1, dtype=bool)
            lengths = np.diff(run.bounds)
            keep = np.maximum(lengths - n + 1, 0)
            start = run.bounds[:-1]
            marks = np.zeros(len(run.data) + 1, dtype=np.int32)
            np.add.at(marks, start[keep > 0], 1)
            np.add.at(marks, (start + keep)[keep > 0], -1)
            inside = np.cumsum(marks)[: len(value)] > 0
            hashed = value * np.uint32(0x9E3779B1)
            yield (hashed >> np.uint32(18))[inside].astype(np.int64), np.concatenate(([0], np.cumsum(keep)))


class LanguageModel:
    """N-gram scores per language, with a calibrated probability and a rejection threshold."""

    def __init__(self, languages: list[str], table: np.ndarray, bias: np.ndarray, scale: float, least: float):
        self.languages, self.table, self.bias, self.scale, self.least = languages, table, bias, scale, least

    def probabilities(self, run: TextRun) -> np.ndarray:
        """Calibrated probability of each language for each text of a run."""
        total = np.zeros((len(run), len(self.languages)))
        count = np.zeros(len(run))
        for buckets, bounds in _subwords(run):
            count += np.diff(bounds)
            for k in range(len(self.languages)):
                sums = np.concatenate(([0.0], np.cumsum(self.table[k][buckets], dtype=np.float64)))
                total[:, k] += sums[bounds[1:]] - sums[bounds[:-1]]
        return _softmax((total / np.maximum(count, 1)[:, None] + self.bias) * self.scale)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _featurize(batches):
    for batch in batches:
        rows = []
        for run in text_runs(batch.column(1)):
            parts = list(_subwords(run))
            for i in range(len(run)):
                buckets = np.concatenate([b[at[i] : at[i + 1]] for b, at in parts])
                used, counts = np.unique(buckets, return_counts=True)
                rows.append((used.astype(np.int32), (counts / max(len(buckets), 1)).astype(np.float32)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                pa.array([r[1] for r in rows], pa.list_(pa.float32())),
            ],
            names=["lang", "buckets", "shares"],
        )


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    epochs: int = 12,
    kept: float = 0.999,
) -> LanguageModel:
    """Fit a model to at most ``sample_texts`` rows that have a text and a language.

    A fifth of the sample is held back to calibrate: the softmax's scale is the
    one with the least log loss there, and texts are rejected below the
    probability that ``kept`` of the rightly recognized texts reach.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull())
    sample = bounded_sample(known.select(id_col, text_col, lang_col), id_col, sample_texts)
    rows = (
        sample.select(lang_col, text_col)
        .mapInArrow(returning_memory(_featurize), "lang string, buckets array<int>, shares array<float>")
        .toArrow()
    )
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.zeros(1), 1.0, 0.0)
    label = np.array([languages.index(x) for x in names])
    # Views of the Arrow memory: as Python numbers the features would take ten times as much.
    texts = []
    for batch in rows.to_batches():
        buckets, shares = batch.column("buckets"), batch.column("shares")
        used, counts, at = buckets.values.to_numpy(), shares.values.to_numpy(), buckets.offsets.to_numpy()
        texts += [(used[i:j], counts[i:j]) for i, j in zip(at[:-1], at[1:])]
    # Rows arrive in no fixed order; their features put them in one.
    order = sorted(range(len(texts)), key=lambda i: (label[i], zlib.crc32(texts[i][0]), zlib.crc32(texts[i][1])))
    random = np.random.default_rng(5)
    order = random.permutation(np.array(order))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]

    def dense(rows) -> np.ndarray:
        x = np.zeros((len(rows), BUCKETS), dtype=np.float32)
        for k, i in enumerate(rows):
            x[k, texts[i][0]] = texts[i][1]
        return x

    embeddings = random.normal(0, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    steps = 0
    while steps < max(400, epochs * len(used) // 64):
        for low in range(0, len(used), 64):
            rows = used[low : low + 64]
            x = dense(rows)
            mean = x @ embeddings
            wrong = _softmax(mean @ softmax + bias)
            wrong[np.arange(len(rows)), label[rows]] -= 1
            wrong = (wrong / len(rows)).astype(np.float32)
            back = wrong @ softmax.T
            softmax -= 2.0 * mean.T @ wrong
            bias -= 0.1 * wrong.sum(axis=0)
            embeddings -= 50.0 * (x.T @ back)
            steps += 1
        used = random.permutation(used)

    held = held if len(held) else used
    raw = np.concatenate([dense(held[i : i + 256]) @ (embeddings @ softmax) for i in range(0, len(held), 256)]) + bias
    right = (np.arange(len(held)), label[held])
    scales = np.geomspace(0.1, 10, 41)
    scale = min(scales, key=lambda s: -np.log(_softmax(raw * s)[right] + 1e-9).mean())
    sure = _softmax(raw * scale)
    good = sure.argmax(axis=1) == label[held]
    least = float(np.quantile(sure.max(axis=1)[good], 1 - kept)) if good.any() else 0.0
    # No text is turned away at a probability that calibration finds likely right.
    return LanguageModel(languages, (embeddings @ softmax).T.copy(), bias, float(scale), min(least, 0.5))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted`` to every row.

    ``lang_pred`` is a language of the model, or ``und`` with score 0 where the
    text is null or has no letter. ``lang_accepted`` is false for those and for
    texts whose score is under the model's threshold. Input columns of these
    names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "lang_score", "lang_accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        names = np.array(model.languages)
        for batch in batches:
            parts = [model.probabilities(run) for run in text_runs(batch.column(text_col))]
            p = np.concatenate(parts) if parts else np.zeros((0, len(names)))
            batch = batch.append_column("lang_pred", pa.array(names[p.argmax(axis=1)].tolist(), pa.string()))
            yield batch.append_column("lang_score", pa.array(p.max(axis=1) if len(p) else p[:, 0]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    scored = docs.mapInArrow(returning_memory(score), f"{schema}, lang_pred string, lang_score double")
    letters: Column = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return scored.select(
        *docs.columns,
        F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(letters, F.col("lang_score")).otherwise(0.0).alias("lang_score"),
        (letters & (F.col("lang_score") >= model.least)).alias("lang_accepted"),
    )
