"""Carries the columns that an operator doesn't look at past the names it uses itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(documents: DataFrame) -> DataFrame:
    """doc_id, text and row: all columns but the text in one struct, whatever their names are."""
    others = [F.col("`" + name.replace("`", "``") + "`").alias(name) for name in documents.columns if name != "text"]
    return documents.select("doc_id", "text", F.struct(*others).alias("row"))


def unpack(packed: DataFrame, columns: list[str], **replaced: Column) -> DataFrame:
    """The packed `columns` again, some of them replaced; `packed` has row, and text unless that is replaced."""
    replaced = {"text": F.col("text"), **replaced} if "text" not in replaced else replaced
    return packed.select(*[replaced.get(name, F.col("row").getField(name)).alias(name) for name in columns])
