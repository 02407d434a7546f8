"""Quality rules: text statistics and decision lists learned from labelled ones.

Sequential covering learns one rule at a time. A rule is a conjunction of
thresholds on statistics. It grows by the condition with the most information
gain, is pruned on rows it was not grown on, and is kept if it is precise there.
The rows it covers are then removed and the next rule is learned. The rules
become one Spark ``when`` expression that people can read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import bounded_sample
from tidemark.llm.textarrays import TextRun, distinct, grouped, text_runs, triples
from tidemark.workers import returning_memory, ship_package

SAMPLE_ROWS = 50_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks"]
# What rules may test: shares that do not depend on a text's length.
MEASURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}


def _table(chars: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(chars)] = True
    return found


_SYMBOLS = _table(b"#*$%&|<>")
_UPPER = _table(bytes(range(65, 91)))
_DIGITS = _table(b"0123456789")
_MARKS = _table(b"!?.,;:")


def _run_counts(run: TextRun) -> np.ndarray:
    """One row of ``COUNTS`` for each text of a run."""
    data, bounds = run.data, run.bounds
    out = np.zeros((len(run), len(COUNTS)), dtype=np.int64)
    if not len(data):
        return out
    out[:, 0] = np.diff(run.word_bounds)
    # Code points in words: bytes that are no white space and do not continue a character.
    space = _table(b"\x20\x09\x0a\x0b\x0c\x0d")
    out[:, 1] = run.per_text(~space[data] & ((data & 0xC0) != 0x80))
    out[:, 2] = run.per_text(_SYMBOLS[data])
    for k, marks in ((6, _UPPER), (7, _DIGITS), (8, _MARKS)):
        out[:, k] = run.per_text(marks[data])

    # Lines that hold a word, hashed whole.
    breaks = np.flatnonzero(data == 0x0A)
    start = distinct(np.concatenate((bounds[:-1], breaks + 1)))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - ((end > start) & (data[end - 1] == 0x0A))
    filled = np.searchsorted(run.word_start, end) > np.searchsorted(run.word_start, start)
    start, end = start[filled], end[filled]
    lines = run.hashes(start, end)
    line_bounds = np.searchsorted(start, bounds)

    words = run.word_hashes()
    for i in range(len(run)):
        own = lines[line_bounds[i] : line_bounds[i + 1]]
        out[i, 5] = len(own)
        out[i, 3] = len(own) - len(distinct(own)) if len(own) > 1 else 0
        own = words[run.word_bounds[i] : run.word_bounds[i + 1]]
        if len(own) > 3:
            _, _, which = grouped(triples(own))
            again = np.bincount(which)[which] > 1
            covered = np.zeros(len(own), dtype=bool)
            for shift in range(3):
                covered[shift : len(own) - 2 + shift] |= again
            out[i, 4] = covered.sum()
    return out


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text of each row by its counts (see ``COUNTS``); a null text has none of anything.

    ``word_chars`` are code points in words, ``n_symbols`` characters of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words in three-word windows that occur twice or more,
    ``n_marks`` punctuation marks. Input columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*COUNTS)
    others = [c for c in docs.columns if c != text_col]

    def count(batches):
        for batch in batches:
            parts = [_run_counts(run) for run in text_runs(batch.column(text_col))]
            counts = np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)
            columns = [batch.column(c) for c in others] + [pa.array(counts[:, k]) for k in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays(columns, names=others + COUNTS)

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others] + [f"{c} long" for c in COUNTS]
    return docs.mapInArrow(returning_memory(count), ", ".join(fields))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.measure].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        part, whole = MEASURES[self.measure]
        value = F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
        return value > self.threshold if self.above else value <= self.threshold


def _covered(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    found = np.ones(len(rows), dtype=bool)
    for condition in rule:
        found &= condition.holds(rows)
    return found


def _grow(rows: pd.DataFrame, bad: np.ndarray) -> list[Condition]:
    rule: list[Condition] = []
    while bad.any() and not bad.all() and len(rule) < 4:
        before = math.log2(bad.mean())
        best = (0.0, None)
        for measure in MEASURES:
            values = rows[measure].to_numpy()
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, 65)[:-1])):
                for above in (True, False):
                    hit = values > threshold if above else values <= threshold
                    hits = int((bad & hit).sum())
                    if hits:
                        gain = hits * (math.log2(hits / hit.sum()) - before)
                        if gain > best[0] + 1e-9:
                            best = (gain, Condition(measure, above, float(threshold)))
        if best[1] is None:
            break
        rule.append(best[1])
        hit = best[1].holds(rows)
        rows, bad = rows[hit], bad[hit]
    return rule


def learn_rules(rows: pd.DataFrame, good: np.ndarray, precision: float = 0.9, least: int = 5) -> list[list[Condition]]:
    """Rules that find low-quality rows, in the order they were learned.

    ``rows`` has the columns of ``MEASURES``. Two thirds of the rows grow rules,
    the rest prunes them. A rule stays if ``precision`` of the pruning rows it
    covers are bad, ``least`` rows at least over both parts.
    """
    part = np.random.default_rng(3).random(len(rows)) < 2 / 3
    rules: list[list[Condition]] = []
    left, bad = rows, ~good
    while True:
        rule = _grow(left[part], bad[part])
        if not rule:
            return rules

        def value(candidate: list[Condition]) -> float:
            hit = _covered(candidate, left[~part])
            hits = int((bad[~part] & hit).sum())
            return (2 * hits - int(hit.sum())) / max(1, int(hit.sum()))

        while len(rule) > 1 and value(rule[:-1]) >= value(rule):
            rule = rule[:-1]
        hit = _covered(rule, left)
        tested = hit & ~part
        share = bad[tested].mean() if tested.any() else 0.0
        if hit.sum() < least or share < precision or bad[hit].mean() < precision:
            return rules
        rules.append(rule)
        left, bad, part = left[~hit], bad[~hit], part[~hit]


def train(counts: DataFrame, id_col: str = "doc_id", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS):
    """Learn rules from at most ``sample_rows`` rows of counts that are labelled 1 (good) or 0 (bad)."""
    labelled = bounded_sample(counts.where(F.col(label_col).isin(0, 1)), id_col, sample_rows)
    rows = labelled.select(id_col, label_col, *COUNTS).toPandas().sort_values([id_col, *COUNTS]).reset_index(drop=True)
    for name, (part, whole) in MEASURES.items():
        rows[name] = np.where(rows[whole] > 0, rows[part] / rows[whole].clip(lower=1), 0.0)
    return learn_rules(rows, (rows[label_col] == 1).to_numpy())


def broken_rule(rules: list[list[Condition]]) -> Column:
    """Number (from 1) of the first rule that a row of counts meets; 0 for a row that is good."""
    verdict = None
    for number, rule in enumerate(rules, 1):
        test = rule[0].column()
        for condition in rule[1:]:
            test &= condition.column()
        verdict = F.when(test, number) if verdict is None else verdict.when(test, number)
    return F.lit(0) if verdict is None else verdict.otherwise(0)
