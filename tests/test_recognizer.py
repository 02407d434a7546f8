"""Recognizer runs: one call per article, failures isolated, load failures fatal, rules stay in the JVM."""

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidemark.operators.recognizer import recognize
from tidemark.plans import entities


class CountingModel:
    """A stand-in model: every capitalised word is a name; 'boom' in the text raises."""

    model = "counting-stub"

    def __init__(self, counter):
        self.counter = counter

    def load(self):
        return object()

    def spans(self, text, row):
        self.counter.add(1)
        if "boom" in text:
            raise ValueError("stub model failed")
        return [(w, "ORG") for w in text.split() if w[:1].isupper()] + [("x", "DATE")]


class BrokenModel:
    model = "broken-stub"

    def load(self):
        raise RuntimeError("model files missing")

    def spans(self, text, row):
        return []


# The stand-in models travel to the Python workers by value, not by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _articles(spark):
    # Made-up article texts for the test.
    rows = [(1, "Acme meets Globex in Paris"), (2, "boom goes Acme"), (3, None), (4, "nothing here"), (5, "acme ACME Acme")]
    return spark.createDataFrame(rows, "log_offset long, bounded string").withColumn("part_no", F.lit(0)).withColumn(
        "event_id", F.col("log_offset").cast("string")
    )


def test_one_call_per_article_and_isolated_errors(spark):
    counter = spark.sparkContext.accumulator(0)
    got = {r.log_offset: r for r in recognize(_articles(spark), CountingModel(counter)).collect()}
    assert counter.value == 4  # the null text is never sent to the model
    assert [(e.entity, e.entity_type) for e in got[1].entities] == [("Acme", "ORG"), ("Globex", "ORG"), ("Paris", "ORG")]
    assert got[2].entities == [] and "stub model failed" in got[2].error
    assert got[3].entities == [] and got[3].error is None
    assert [(e.entity, e.entity_type) for e in got[5].entities] == [("Acme", "ORG")]


def test_load_failure_fails_the_job(spark):
    with pytest.raises(Exception, match="model files missing"):
        recognize(_articles(spark), BrokenModel()).collect()


def test_rule_extraction_plans_have_no_python_step(spark, small):
    for job in (entities.lexicon_entity_extraction, entities.recorded_span_extraction, entities.windowed_counts):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, (job.__name__, node)


def test_name_patterns_run_once_per_article(spark, small):
    from tidemark.operators import lexicon
    from tidemark.sources import tables

    pattern = lexicon.compile_lexicon(tables.entity_lexicon(spark, small))[0]
    plan = entities.lexicon_window_counts(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(pattern[:60]) == 1
