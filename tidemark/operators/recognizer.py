"""Running a recognizer on article text, one article's failure isolated from the rest.

A recognizer is a Python object with ``spans(text, row) -> list[(text, label)]``.
It runs in Arrow batches inside ``mapInPandas``: the text arrives already
bounded and blank text never reaches it. An exception on one article gives
that article an empty list and an error note; loading the recognizer is
outside the per-row guard, so a missing model fails the job instead of
silently producing no names. Normalization, type filtering and
de-duplication of the returned spans stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import settings
from tidemark.functions.text import normalize_entity
from tidemark.operators.extract import ENTITY_LIST
from tidemark.workers import ship_package

RAW_SPANS = T.ArrayType(
    T.StructType([T.StructField("span_text", T.StringType()), T.StructField("label", T.StringType())])
)

# Loaded recognizers, one per Python worker and name.
_LOADED: dict[str, object] = {}


def loaded(name: str, loader: Callable[[], object]):
    """The recognizer ``name``, loaded on first use in this worker and reused after."""
    if name not in _LOADED:
        _LOADED[name] = loader()
    return _LOADED[name]


class RecordedSpans:
    """Replays spans a recognizer returned earlier; the row carries them in ``recorded``.

    ``fail_on`` lists event ids on which it raises, to exercise isolation.
    """

    def __init__(self, fail_on: frozenset[str] = frozenset()):
        self.fail_on = frozenset(fail_on)

    def spans(self, text: str, row) -> list[tuple[str, str]]:
        if row["event_id"] in self.fail_on:
            raise RuntimeError(f"recognizer failed on event {row['event_id']}")
        recorded = row["recorded"]
        if recorded is None:
            return []
        items = sorted(list(recorded), key=lambda s: s["span_no"])
        return [(s["span_text"], s["label"]) for s in items]


class SpacyModel:
    """A pretrained spaCy pipeline, imported and loaded lazily on the worker."""

    def __init__(self, model: str = "en_core_web_sm"):
        self.model = model

    def load(self):
        import spacy

        return spacy.load(self.model)

    def spans(self, text: str, row) -> list[tuple[str, str]]:
        nlp = loaded(f"spacy:{self.model}", self.load)
        return [(ent.text, ent.label_) for ent in nlp(text).ents]


def _run(recognizer, text_col: str, keep: list[str]):
    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if hasattr(recognizer, "load"):
            loaded(f"{type(recognizer).__name__}:{getattr(recognizer, 'model', '')}", recognizer.load)
        for pdf in it:
            spans, errors = [], []
            for row in pdf.to_dict("records"):
                text = row[text_col]
                if text is None:
                    spans.append([])
                    errors.append(None)
                    continue
                try:
                    found = recognizer.spans(text, row)
                    spans.append([{"span_text": t, "label": lab} for t, lab in found])
                    errors.append(None)
                except Exception as exc:
                    spans.append([])
                    errors.append(f"{type(exc).__name__}: {exc}" or "recognizer error")
            out = pdf[keep].copy()
            out["spans"] = spans
            out["error"] = errors
            yield out

    return batches


def recognize(
    articles: DataFrame,
    recognizer,
    text_col: str = "bounded",
    keep: tuple[str, ...] = ("part_no", "log_offset", "event_id"),
    types: tuple[str, ...] = settings.ENTITY_TYPES,
) -> DataFrame:
    """``keep`` columns plus ``entities`` (distinct typed names in order) and ``error``."""
    ship_package(articles.sparkSession)
    schema = T.StructType(
        [f for f in articles.schema.fields if f.name in keep]
        + [T.StructField("spans", RAW_SPANS), T.StructField("error", T.StringType())]
    )
    raw = articles.mapInPandas(_run(recognizer, text_col, list(keep)), schema)
    named = F.transform(
        F.filter("spans", lambda s: s["label"].isin(*types)),
        lambda s: F.struct(normalize_entity(s["span_text"]).alias("entity"), s["label"].alias("entity_type")),
    )
    entities = F.array_distinct(F.filter(named, lambda e: e["entity"] != "")).cast(ENTITY_LIST)
    return raw.select(*keep, entities.alias("entities"), "error")
