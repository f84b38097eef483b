"""Each text operator applied to its whole table; every function takes (spark, data_dir)."""

from __future__ import annotations

import os
import posixpath
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    bpe,
    decontamination,
    fingerprints,
    language,
    near_duplicates,
    quality,
    quality_rules,
    repeated_passages,
    source_divergence,
    spelling_variants,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to: doc_id, class_id."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents hold."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeated_passages(documents)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """Text of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of what they decode to."""
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents"), vocabulary_file())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def _held_out() -> Column:
    """One document in five, by its id, from which nothing is learnt."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document contains: doc_id, item_id, similarity, first_word."""
    documents, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_passages(documents, benchmark).drop("text_key")


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, and whether it is more likely than not well-formed."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    ratings = quality.rating_of_labels(_table(spark, data_dir, "labels"))
    graded = quality.grade_documents(documents, quality.learn_grades(documents, ratings), 1)
    return graded.select("doc_id", "expected_grade", "good_enough", (F.coalesce("good_enough", F.lit(1.0)) >= 0.5).alias("keep"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document and of a half-replaced copy, with their likeness."""
    found = fingerprints.fingerprint_with_next(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learnt from four fifths of the labelled ones."""
    documents = _table(spark, data_dir, "documents")
    model = language.learn_languages(documents.where(~_held_out()))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of the labelled ones."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels.where(~_held_out())))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source."""
    return source_divergence.audit_sources(_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether limits and its distance from usual documents let it pass."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents"))


def variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent words of the documents, each with the common form that it is a variant of."""
    return spelling_variants.group_variants(_table(spark, data_dir, "documents"))
