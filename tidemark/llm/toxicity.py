"""Toxicity scores that see through disguised spelling.

A noisy-channel decoder restores disguised words before they are scored:
digits and signs that stand for letters, letters repeated for effect, and
letters pulled apart by spaces or dots. Every way to read a token is a path
through a lattice of characters, and the Viterbi algorithm finds the path that
a language model and the costs of the disguises like best. Where letters are
pulled apart, each space is read as nothing or as the border of two words.
Plain words have one path only and skip the decoder.

The score is a calibrated naive Bayes model over words that mark toxic documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import listed_rows
from tidemark.streaming.locations import fresh_location, remove_written
from tidemark.workers import drop_old_shuffles, returning_memory, ship_package

# Letters of a word's stem.
STEM = 5

# Signs and digits that stand for letters.
STANDS_FOR = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "@": "a",
    "|": "il",
    "+": "t",
}
# Signs that may stand between the letters of one word.
SEPARATORS = ".-_*~"

_TRIM = ".,;:!?\"'()[]{}<>%&*#|/\\"
# Single letters, or signs that stand for some, with one to three separators between them.
_PULLED_APART = re.compile(r"(?<!\S)(?:(?:[^\W_]|[!$@|+])[ .*_~-]{1,3}){2,}(?:[^\W_]|[!$@|+])(?![^\W_])")
_DISGUISE = re.compile(r"[^\W\d_]?(?:[0-9!$@|+.*_~-]|(.)\1\1)")
_LETTER = re.compile(r"[^\W\d_]")
# Costs in nats of reading a sign as a letter, dropping a separator and dropping a repeat.
_SWAP, _DROP = 1.0, 0.5


class CharacterModel:
    """Bigram probabilities of characters within words; a blank marks both ends.

    ``words`` are known words and how often they occur. Where a known word is
    likelier as a whole than by its characters, ``gain`` has the difference.
    """

    def __init__(self, pairs: dict[str, int], words: dict[str, int]):
        firsts = Counter()
        for pair, n in pairs.items():
            firsts[pair[0]] += n
        letters = len({p[1] for p in pairs}) + 1
        self.cost = {p: -math.log((n + 0.1) / (firsts[p[0]] + 0.1 * letters)) for p, n in pairs.items()}
        self.rare = {c: -math.log(0.1 / (n + 0.1 * letters)) for c, n in firsts.items()}
        self.gain = {}
        for word, n in words.items():
            by_letter = sum(self.step(a, b) for a, b in zip(" " + word, word + " "))
            self.gain[word] = max(0.0, by_letter + math.log(n / max(n, firsts[" "])))
        self.begun = {word[:i] for word in words for i in range(len(word) + 1)}

    def step(self, before: str, after: str) -> float:
        return self.cost.get(before + after) or self.rare.get(before, 12.0)


def restore(token: str, model: CharacterModel) -> str:
    """The likeliest plain spelling of a lower-case token; one with spaces can be several words."""
    # Best path for each last letter and known word begun (None: no known word): its cost and the letters so far, newest first.
    paths: dict[tuple[str, str | None], tuple[float, tuple]] = {(" ", ""): (0.0, ())}
    for i, sign in enumerate(token):
        readings = [(c, _SWAP) for c in STANDS_FOR.get(sign, "")]
        if sign in SEPARATORS:
            readings.append(("", _DROP))
        if sign == " ":
            readings.append(("", 0.0))
        # Two equal letters are ordinary spelling; in a longer run some are there for effect.
        if i and sign == token[i - 1] and sign * 3 in token[max(0, i - 2) : i + 3]:
            readings.append(("", _DROP))
        if sign not in SEPARATORS and sign not in STANDS_FOR:
            readings.append((sign, 0.0))
        after: dict[tuple[str, str | None], tuple[float, tuple]] = {}
        for (last, word), (cost, letters) in paths.items():
            for c, extra in readings:
                key, now = (last, word), (cost + extra, letters)
                if c == " ":
                    if last == " ":
                        continue
                    key, now = (" ", ""), (cost + model.step(last, " ") - model.gain.get(word, 0.0), (c, letters))
                elif c:
                    begun = None if word is None or word + c not in model.begun else word + c
                    key, now = (c, begun), (cost + extra + model.step(last, c), (c, letters))
                if key not in after or now[0] < after[key][0]:
                    after[key] = now
        paths = after
    ends = ((cost + model.step(last, " ") - model.gain.get(word, 0.0), way) for (last, word), (cost, way) in paths.items())
    _, letters = min(ends, key=lambda p: p[0])
    out = []
    while letters:
        c, letters = letters
        out.append(c)
    return "".join(reversed(out))


def _with_stems(found: set[str]) -> set[str]:
    """Add the first letters of longer words, as ``lette~``: inflected forms then count together."""
    return found | {w[:STEM] + "~" for w in found if len(w) > STEM}


def words(text: str | None, decode) -> set[str]:
    """The distinct lower-case words of a text, disguised ones also as restored."""
    text = (text or "").lower()
    found = set(text.split())
    plain = {w.strip(_TRIM) for w in found}
    for token in found:
        # Signs at the end of a word are punctuation or noise, not letters.
        core = token.lstrip("\"'([{<").rstrip(_TRIM + "$@+0123456789") if token[-1:] not in "0123456789" else token
        if _DISGUISE.search(core) and _LETTER.search(core):
            plain.add(decode(core))
    for match in _PULLED_APART.finditer(text):
        if _LETTER.search(match.group()):
            plain.update(decode(match.group()).split())
    return _with_stems(plain)


class ToxicityModel:
    """Word weights, the character model that restores disguised words, and a calibrated scale."""

    def __init__(self, weights: dict[str, float], characters: CharacterModel, prior: float, scale: float = 1.0):
        self.weights, self.characters, self.prior, self.scale = weights, characters, prior, scale

    def scores(self, texts: list[str | None]) -> list[float]:
        """Probability that each text is toxic."""
        return [1 / (1 + math.exp(-self.prior - self.scale * e)) for e in self.evidence(texts)]

    def evidence(self, texts: list[str | None]) -> list[float]:
        """Summed weights of each text's words, 40 at most."""
        decode = lru_cache(maxsize=100_000)(lambda token: restore(token, self.characters))
        known = self.weights.keys()
        return [min(40.0, sum(self.weights[w] for w in known & words(text, decode))) for text in texts]


def _calibrate(evidence: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """Offset and scale of the logistic curve that fits counted rows best, by Newton's method."""
    x = np.column_stack((np.ones(len(evidence)), evidence))
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        # A weak pull towards offset -2 and scale 1 keeps the fit finite when the classes do not overlap.
        slope = x.T @ (rows * (toxic - p)) - (fit - [-2.0, 1.0])
        step = np.linalg.solve((x.T * (rows * p * (1 - p))) @ x + np.eye(2), slope)
        fit += np.clip(step, -1, 1)
    return float(fit[0]), max(0.01, float(fit[1]))


def _labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Distinct ``text, y`` of the documents (``id_col, text``) that have a label (``id_col, y``).

    Labels find their texts by hash, so that each text is shuffled once at most.
    """
    key = ["text_a", "text_b"]
    hashed = listed_rows(docs, labels, id_col).select(
        id_col, "text", F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b")
    )
    marked = hashed.select(id_col, *key).join(labels, id_col).select(*key, "y").distinct()
    return hashed.groupBy(*key).agg(F.first("text").alias("text")).join(marked, key).select("text", "y")


def train(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    least_share: float = 0.015,
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
) -> ToxicityModel:
    """Fit to all labelled rows (label 1 is toxic, 0 is not; others are left out).

    A word or stem counts if it is in four toxic texts and in ``least_share`` of them,
    and at least five times as common there as in the other texts. Words are
    counted on the cluster; only those that count come to the driver, with the
    number of times each pair of characters occurs. Equal texts count once.
    Labels can be in a table of their own, ``labels``, with the ids of their documents.
    """
    ship_package(docs.sparkSession)
    docs = docs.where(F.col(text_col).isNotNull())
    text, y = F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("y")
    known = F.col(label_col).isin(0, 1)
    if labels is None:
        texts = docs.where(known).select(text, y).distinct()
    else:
        texts = _labelled_texts(docs.select(id_col, text), labels.where(known).select(id_col, y), id_col)
    place = fresh_location(docs.sparkSession, "labelled-texts")
    texts.write.parquet(place)
    drop_old_shuffles(docs.sparkSession)
    texts = docs.sparkSession.read.parquet(place)
    sizes = {r["y"]: r["count"] for r in texts.groupBy("y").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)

    def split(frames):
        for frame in frames:
            rows = []
            for text, y in zip(frame["text"], frame["y"]):
                plain = {w.strip(_TRIM) for w in text.lower().split()} - {""}
                rows += [(w, y) for w in _with_stems(plain)]
            yield pd.DataFrame(rows, columns=["word", "y"])

    counts = (
        texts.mapInPandas(split, "word string, y int")
        .groupBy("word")
        .agg(F.sum("y").alias("bad"), F.sum(1 - F.col("y")).alias("good"))
        .checkpoint()
    )
    marks = counts.where(F.col("bad") >= max(4, least_share * bad)).collect()
    weights = {}
    for r in marks:
        # As if five more harmless texts had the word: one rare word alone then decides nothing.
        weight = math.log((r["bad"] + 0.5) / (bad + 1)) - math.log((r["good"] + 5) / (good + 5))
        if weight > math.log(5):
            weights[r["word"]] = weight

    # Marking words weigh more in the character model: they are what disguises hide.
    plain = counts.where(F.col("word").rlike(r"^\p{L}+$"))
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    pairs = plain.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.length(padded) - 1), lambda i: F.substring(padded, i, 2))).alias(
            "pair"
        ),
        (F.col("bad") + F.col("good")).alias("n"),
    )
    table = Counter({r["pair"]: r["n"] for r in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect()})
    boost = max(1, sum(table.values()) // (20 * max(1, len(weights))))
    for word in (w for w in weights if not w.endswith("~")):
        for a, b in zip(" " + word, word + " "):
            table[a + b] += boost
    known = {r["word"]: r["bad"] + r["good"] + boost for r in marks if r["word"] in weights and r["word"].isalpha()}
    model = ToxicityModel(weights, CharacterModel(table, known), prior=-2.0)

    def weigh(frames):
        for frame in frames:
            yield pd.DataFrame({"evidence": np.round(model.evidence(frame["text"].tolist()), 1), "y": frame["y"]})

    seen = texts.mapInPandas(weigh, "evidence double, y int").groupBy("evidence", "y").count().toPandas()
    remove_written(docs.sparkSession, place)
    if len(seen):
        seen = seen.sort_values(["evidence", "y"])
        model.prior, model.scale = _calibrate(*(seen[c].to_numpy(float) for c in ("evidence", "y", "count")))
    return model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability (0 to 1) that each row's text is toxic.

    Null and empty texts get the prior. An input column ``toxicity`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches):
        for batch in batches:
            scores = shared.value.scores(batch.column(text_col).to_pylist())
            yield batch.append_column("toxicity", pa.array(scores, pa.float64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(returning_memory(add), f"{schema}, toxicity double")
