"""Passages that documents share, found by content-defined chunking.

A rolling gear hash runs over every text and ends a chunk wherever it is lowest
among its neighbours. Cuts depend on nearby characters only, so inserted or
removed text moves them along. The characters before each cut are compared by
digest. Equal ones only say where to look: the texts themselves are then
compared with the first document that has them, which gives exact ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workers import returning_memory, ship_package

# Characters that the gear hash remembers.
_WINDOW = 16
_GEAR = np.random.default_rng(13).integers(0, 2**32, 4096, dtype=np.uint32)
_MIX = 0x9E3779B97F4A7C15
# Ends move out of a cut word if it began at most this many characters away.
_LONGEST_WORD = 32


def _sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    """The lowest or highest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: size - width], values[width - size :]) if width > size else values


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def cuts(text: str, least_characters: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Places of the cuts in a text, in code points, and digests of the characters before each.

    A digest covers half of ``least_characters``. Every stretch of
    ``least_characters`` holds a cut with all its digested characters, and
    equal stretches hold the same one.
    """
    covered = least_characters // 2
    width = least_characters - covered + 1
    if len(text) < least_characters:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = _points(text)
    rolled = _GEAR[points % 4096]
    # The sum of the last 16 gears, each shifted by its age, from sums of 1, 2, 4 and 8.
    size = 1
    while size < min(_WINDOW, covered):
        older = np.zeros_like(rolled)
        older[size:] = rolled[:-size] << np.uint32(size)
        rolled = rolled + older
        size *= 2
    rolled = rolled[covered - 1 :]
    lowest = _sliding(np.minimum, rolled, width)
    ends = np.flatnonzero(rolled == _sliding(np.maximum, np.pad(lowest, width - 1), width)) + covered

    letters = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(_MIX)
    letters ^= letters >> np.uint64(29)
    digests = np.zeros(len(ends), dtype=np.uint64)
    for i in range(covered):
        digests = digests * np.uint64(_MIX) + letters[ends - covered + i]
    digests ^= digests >> np.uint64(32)
    # Text that repeats itself within a few characters needs no cut at each repeat.
    kept, last, last_digest = [], -covered, None
    for k, (end, digest) in enumerate(zip(ends.tolist(), digests.tolist())):
        if digest != last_digest or end - last >= covered:
            kept.append(k)
            last, last_digest = end, digest
    return ends[kept], digests[kept].view(np.int64)


def chunk_ends(docs: DataFrame, least_characters: int) -> DataFrame:
    """One row per cut of ``id, text``: ``id``, ``end``, ``digest`` and ``first_end``, where the text has the digest first."""

    def split(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                found = [cuts(text or "", least_characters) for text in part.column(1).to_pylist()]
                firsts = []
                for ends, digests in found:
                    _, first, which = np.unique(digests, return_index=True, return_inverse=True)
                    firsts.append(ends[first[which]])
                owner = np.repeat(np.arange(len(found)), [len(ends) for ends, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(owner, pa.int64())),
                        pa.array(np.concatenate([ends for ends, _ in found]).astype(np.int32)),
                        pa.array(np.concatenate([digests for _, digests in found])),
                        pa.array(np.concatenate(firsts).astype(np.int32)),
                    ],
                    names=["id", "end", "digest", "first_end"],
                )

    return docs.mapInArrow(returning_memory(split), "id long, end int, digest long, first_end int")


def equal_stretches(one: str, other: str, least_characters: int) -> list[tuple[int, int]]:
    """Where two aligned texts agree for ``least_characters`` or more, without words cut at the ends."""
    size = min(len(one), len(other))
    same = np.zeros(size + 2, dtype=np.int8)
    same[1:-1] = _points(one[:size]) == _points(other[:size])
    turns = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    found = []
    for start, end in turns[turns[:, 1] - turns[:, 0] >= least_characters].tolist():
        inside = one[start:end]
        if start and not inside[0].isspace() and not (one[start - 1].isspace() and other[start - 1].isspace()):
            start += next((i for i in range(1, _LONGEST_WORD) if inside[i : i + 1].isspace()), 0)
        if start:
            # The space before a passage stays, so that words do not grow together without it.
            start = end - len(one[start:end].lstrip())
        after = one[end : end + 1], other[end : end + 1]
        if not inside[-1].isspace() and any(c and not c.isspace() for c in after):
            end -= next((i for i in range(1, _LONGEST_WORD) if inside[-i - 1 : -i].isspace()), 0)
        if start < end:
            found.append((start, end))
    return found


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_characters: int = 128
) -> DataFrame:
    """Passages of at least ``least_characters`` that a document shares with another one.

    Returns one row per passage and document: ``id_col``, ``start`` and ``end``
    (code points), ``first_id`` (the document that keeps the passage),
    ``n_copies`` (occurrences of its most common chunk end) and ``duplicate``:
    false in the document that keeps the passage, true in the others. Passages
    may overlap: a document can share a page with one document and a line of it
    with an earlier one. Without all duplicate passages, each text is still there once.
    Ends lie between words where there are any. Documents that share nothing
    have no row; nor have null and empty texts. Repeats within one document
    alone do not count.

    Each chunk end is compared with the first document that has it. A passage is
    missed if all its chunk ends are in still earlier documents that share less
    than ``least_characters`` around them.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = chunk_ends(texts, least_characters)
    # Counted before the shuffle as far as possible; a very common chunk end is one row per task.
    common = (
        found.groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            F.min_by("first_end", "id").alias("first_end"),
            F.max("id").alias("last_id"),
            F.count("*").alias("n"),
        )
        .where("first_id < last_id")
        .drop("last_id")
    )
    # Chunk ends that lie equally far apart in both documents are looked at together, with some text around them.
    around = 3 * least_characters
    shift = (F.col("end") - F.col("first_end")).alias("shift")
    places = (
        found.drop("first_end")
        .join(common, "digest")
        .where("first_id < id")
        .groupBy("id", "first_id", shift)
        .agg(F.min("end").alias("low"), F.max("end").alias("high"), F.max("n").alias("n"))
        .withColumn("low", F.greatest(F.col("low") - around, F.lit(0), "shift"))
        .withColumn("size", F.col("high") + around - F.col("low"))
    )

    def part(start):
        return F.substring("text", (start + 1).cast("int"), F.col("size").cast("int"))

    firsts = texts.withColumnRenamed("id", "first_id")
    both = places.join(firsts, "first_id").withColumn("other", part(F.col("low") - F.col("shift"))).drop("text")
    both = both.join(texts, "id").withColumn("own", part(F.col("low")))

    def compare(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                for start, end in equal_stretches(r["own"], r["other"], least_characters):
                    start, end = start + r["low"], end + r["low"]
                    rows.append((r["id"], start, end, r["first_id"], r["n"]))
                    rows.append((r["first_id"], start - r["shift"], end - r["shift"], r["first_id"], r["n"]))
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            names = ["id", "start", "end", "first_id", "n"]
            yield pa.RecordBatch.from_arrays([pa.array(table[:, i]) for i in range(5)], names=names)

    shown = both.select("id", "first_id", "shift", "low", "n", "own", "other")
    passages = shown.mapInArrow(returning_memory(compare), "id long, start long, end long, first_id long, n long")
    return (
        passages.groupBy("id", "start", "end", "first_id")
        .agg(F.max("n").alias("n_copies"))
        .select(
            F.col("id").alias(id_col),
            F.col("start").cast("int").alias("start"),
            F.col("end").cast("int").alias("end"),
            "first_id",
            "n_copies",
            (F.col("first_id") < F.col("id")).alias("duplicate"),
        )
    )
