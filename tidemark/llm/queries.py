"""The corpus operators applied to whole tables: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, mixing, neighbours, ngram_join, packing, passages, quality, secrets, toxicity, whitening
from tidemark.llm.samples import text_crc
from tidemark.llm.vectors import fixed_point, is_finite, same_length
from tidemark.sources.tables import read_table


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of 2048, one row per piece."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(read_table(spark, folder, "documents"), tokenizer))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.9 or more between their three-word shingles."""
    groups = ngram_join.ngram_components(read_table(spark, folder, "documents"), ngram=3, similarity=0.9)
    return groups.select("doc_id", groups.n_ngrams.alias("n_shingles"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = text_crc("doc_id") % 3 == 1
    model = language.train(docs.where(~held_out))
    found = language.predict(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document when sources weigh 5, 2, 1 in turn and the mix is 1.5 times the corpus."""
    mixed = mixing.mix(read_table(spark, folder, "documents").select("doc_id", "text", "source"), [5, 2, 1])
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = text_crc("doc_id") % 5 == 0
    model = toxicity.train(docs, labels=labels.where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text counts, and whether fixed limits and the learned rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = quality.text_counts(docs).checkpoint()
    rules = quality.train(counts.join(read_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rule = quality.broken_rule(rules)
    return counts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (rule == 0)).alias("kept"),
        rule.alias("broken_rule"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many each pattern finds, and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(docs)).select("doc_id", "secret_spans")
    base = F.filter("secret_spans", lambda s: s.kind != "model")

    def count(kind):
        return F.size(F.filter("secret_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.KINDS],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secret_spans")).alias("spans"),
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with others, one row per passage and document."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links to others of its label, and whether it stands for its group."""
    found = neighbours.near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in terms of the table's four main components, one row per component.

    Entries are taken as whole multiples of 1/256, and equal vectors count once
    when the components are learned. ``deviation`` is the squared distance from
    the mean times the squared number of fitted vectors; null where a long
    cannot hold it.
    """
    vectors = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    vectors = same_length(vectors.select("vec_id", fixed_point(F.col("embedding"), 256).alias("x")), "x")
    fitted = vectors.select("x").distinct().checkpoint()
    model = whitening.fit(fitted, "x", components=4)
    error = whitening.identity_error(fitted, "x", model)

    def total(products):
        return F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b).cast("decimal(38,0)")

    # The sum of (n * x - sum) ** 2, multiplied out so that it stays exact at any size.
    sums = [int(s) for s in model.sums]
    n = F.lit(model.n).cast("decimal(38,0)")
    squares = total(F.transform("x", lambda v: v * v))
    crossed = total(F.zip_with("x", F.lit(sums).cast("array<bigint>"), lambda v, s: v * s))
    deviation = n * n * squares - 2 * n * crossed + F.lit(sum(s * s for s in sums)).cast("decimal(38,0)")
    white = whitening.whiten(vectors, "x", model)
    return white.select(
        "vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("component", "whitened")
    ).select(
        "vec_id",
        (F.col("component") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "component").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
