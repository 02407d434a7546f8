"""Counting short forms of a name under the full name they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.extract import entity_lists
from tidemark.streaming.locations import shared_folder

_NAME = ["entity", "entity_type"]


def _extends(full: Column, short: Column) -> Column:
    """Whether a name of the same type holds all words of another, side by side, and more."""
    space = F.lit(" ")
    inside = F.contains(F.concat(space, full.entity, space), F.concat(space, short.entity, space))
    return (full.entity_type == short.entity_type) & (full.entity != short.entity) & inside


def short_forms(named: DataFrame) -> DataFrame:
    """Names that stand for a longer one: ``entity, entity_type, full_name``.

    ``named`` has ``entities`` and ``records``, how many article records have this
    list. A name is short for the longer name that occurs in more than half of the
    records naming it together with any longer form. Both are in one article's
    list, so candidates come from each row alone, without a join of all names.
    """
    each = named.select("records", "entities", F.explode("entities").alias("e"))
    longer = F.filter("entities", lambda f: _extends(f, F.col("e")))
    forms = each.select("records", "e.*", F.transform(longer, lambda f: f.entity).alias("longer")).where(F.size("longer") > 0)
    # The row without a longer name counts the records that have any.
    any_of_them = F.array(F.lit(None).cast("string"))
    counted = forms.select(*_NAME, "records", F.explode(F.concat(any_of_them, "longer")).alias("full_name"))
    counted = counted.groupBy(*_NAME, "full_name").agg(F.sum("records").alias("n"))
    best = F.min(F.when(F.col("full_name").isNotNull(), F.struct((-F.col("n")).alias("fewer"), "full_name")))
    total = F.max(F.when(F.col("full_name").isNull(), F.col("n")))
    chosen = counted.groupBy(*_NAME).agg(best.alias("best"), total.alias("total"))
    return chosen.where(-2 * F.col("best.fewer") > F.col("total")).select(*_NAME, "best.full_name")


def _followed(forms: DataFrame) -> DataFrame:
    """Short forms with the last name of their chain. Every step doubles the length that is followed."""
    while True:
        forms = forms.checkpoint()
        onward = forms.select(F.col("entity").alias("full_name"), "entity_type", F.col("full_name").alias("next"))
        forms_on = forms.join(onward, ["full_name", "entity_type"], "left")
        if forms_on.where("next IS NOT NULL").isEmpty():
            return forms
        forms = forms_on.select(*_NAME, F.coalesce("next", "full_name").alias("full_name"))


def full_name_totals(timed: DataFrame, spans: DataFrame) -> DataFrame:
    """Article records per full name, with the short names counted under it.

    A record that has several forms of a name counts once. Records of one event
    have the same names, so they are grouped before anything else. Records without
    an event id have no names.
    """
    shared_folder(timed.sparkSession)
    records = timed.where("event_id IS NOT NULL").groupBy("event_id").agg(F.count("*").alias("records"))
    named = records.join(entity_lists(spans), "event_id").checkpoint()
    forms = _followed(short_forms(named))
    mentions = named.select("event_id", "records", F.explode("entities").alias("e")).select("event_id", "records", "e.*")
    full = mentions.join(forms, _NAME, "left").withColumn("entity", F.coalesce("full_name", "entity"))
    articles = full.select("event_id", "records", *_NAME).distinct().groupBy(*_NAME).agg(F.sum("records").alias("articles"))
    shorts = forms.groupBy(F.col("full_name").alias("entity"), "entity_type").agg(
        F.sort_array(F.collect_list("entity")).alias("short_names")
    )
    none = F.array().cast("array<string>")
    return articles.join(shorts, _NAME, "left").select(*_NAME, "articles", F.coalesce("short_names", none).alias("short_names"))
