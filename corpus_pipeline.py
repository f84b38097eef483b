"""From raw documents to token counts: quality, duplicates, repeats, benchmark leaks, encoding.

Each stage takes (spark, docs, data_dir) and gives a DataFrame; `run` writes it as Parquet under
the session's checkpoint folder and reads it again for the next stage, so a lost executor never
costs more than the stage at hand. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, decontamination, near_duplicates, quality, repeated_passages
from riskloom.llm.passengers import pack, unpack
from riskloom.llm.queries import vocabulary_file
from riskloom.session import output_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.drop_poor_documents(docs, _table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.keep_first_of_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A character that a cut runs through goes as a whole; n_chars follows the new text. Null texts become empty."""
    cut = repeated_passages.remove_repeated_passages(pack(docs))
    text = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
    return unpack(cut, docs.columns, text=text, n_chars=F.length(text).cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_leaking_documents(docs, _table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bpe.encode_documents(docs, vocabulary_file()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents of `data_dir`."""
    docs = _table(spark, data_dir, "documents")
    folder = output_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
