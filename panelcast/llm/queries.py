"""The corpus operators applied to a dataset folder; each takes (spark, folder)."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    sharding,
    toxicity,
)
from panelcast.workspace import checkpointed


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers and names."""
    return decontamination.find_leaks(_table(spark, folder, "documents"),
                                      _table(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text measures and whether it passes the quality rules."""
    measured = quality_rules.measure(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.passes()).alias("kept"),
        "symbols_per_word", "mean_word_chars", "dup_line_share", "stop_word_share")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in 16 equally filled, randomly ordered shards."""
    plan = sharding.plan_shards(_table(spark, folder, "documents"), shards=16)
    return plan.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; one of each is kept."""
    return near_duplicates.find_groups(_table(spark, folder, "documents"), width=2)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _fold(parts: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality; fold 2 of 4 is held out of training."""
    statistics = checkpointed(quality_model.text_statistics(_table(spark, folder, "documents")))
    labels = _table(spark, folder, "labels").filter(_fold(4) != 2).select(
        "doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(statistics, quality_model.fit(statistics.join(labels, "doc_id")))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; fold 2 of 4 is held out of training."""
    docs = _table(spark, folder, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.fit(docs.filter(_fold(4) != 2), vocabulary)
    return language.identify(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity with the examples behind it; fold 0 of 5 is held out."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").filter(_fold(5) != 0).select(
        "doc_id", F.col("toxic").alias("label"))
    index = toxicity.fit(docs, labels)
    return toxicity.score(docs, index).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states in a line, a paragraph or its whole text."""
    return licenses.find_licenses(_table(spark, folder, "documents"), licenses.known_notices(spark))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_spans(docs, personal_data.fit(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    exact = F.filter("spans", lambda s: s["exact"])
    counts = [F.size(F.filter(exact, _is(kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
