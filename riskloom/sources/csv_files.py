"""Headed CSV folders that round-trip the transaction table without loss.

Options are set so that the text survives exactly: a null is written as an unquoted empty
field and an empty string as `""`; leading and trailing blanks are kept; quotes are escaped
by doubling; values may span lines; NaN is written and read as `NaN`.

On reading, Spark would turn both kinds of empty field into null, so a quoted empty field
is first read as a marker, drawn anew for each read, and then turned back into the empty string.

As values may span lines, Spark reads each file in one task. `write_csv` therefore bounds the rows of
a file, so that a large table is read in parallel. For the same reason compressed files (`gzip`) are read as fast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.schema import TRANSACTION_SCHEMA
from riskloom.sources.transactions import conform

ROWS_PER_FILE = 500_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, compression: str = "none") -> None:
    df.write.mode("overwrite").options(**_COMMON, emptyValue='""', maxRecordsPerFile=rows_per_file, compression=compression).csv(path)


def read_csv(spark: SparkSession, path: str, schema=TRANSACTION_SCHEMA) -> DataFrame:
    """The rows of a headed CSV folder. A header that lacks a column of the schema, or has them in another order, fails the job."""
    empty = uuid.uuid4().hex
    reader = spark.read.options(**_COMMON, emptyValue=empty, multiLine="true", mode="FAILFAST", enforceSchema="false")
    fixed = {
        f.name: F.when(F.col(f.name) == F.lit(empty), F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return conform(reader.schema(schema).csv(path).withColumns(fixed), schema)
