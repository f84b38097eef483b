"""Reading raw transaction exports into the typed transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import nan_to_null, parse_time
from riskloom.schema import TIME_COLUMN, TRANSACTION_SCHEMA


class MissingColumnsError(ValueError):
    """The input lacks columns of the declared schema."""


def conform(df: DataFrame, schema=TRANSACTION_SCHEMA) -> DataFrame:
    """Select the declared columns in declared order and types; a missing column fails at once."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"input lacks declared columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw transactions as stored, with the declared 16-column schema; read afresh each time.

    Parquet is read with its own footer schema and then conformed, so filters and column
    pruning still reach the scan. CSV folders are read as `csv_files.write_csv` leaves them.
    """
    if fmt == "csv":
        from riskloom.sources.csv_files import read_csv

        return read_csv(spark, path)
    return conform(spark.read.format(fmt).load(path))


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Normalise missing values and times: NaN Amount becomes null and the time text is
    parsed to a UTC `TransactionTime`. Text columns keep their values exactly."""
    return raw.withColumn("Amount", nan_to_null("Amount")).withColumn(TIME_COLUMN, parse_time("TransactionStartTime"))


def load_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """`read_transactions` followed by `typed_transactions`."""
    return typed_transactions(read_transactions(spark, path, fmt))
