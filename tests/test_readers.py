"""Readers see what is in a folder at the time of the call; exact edges of times and bins."""

import os
import tempfile

from pyspark.sql import functions as F

from riskloom.functions.scalars import parse_time, whole_days
from riskloom.operators.profiling import histogram
from riskloom.plans import catalog
from riskloom.sources.csv_files import write_csv
from riskloom.sources.tables import read_table
from riskloom.sources.transactions import read_transactions
from tests.builders import AGGREGATION_ROWS, transactions


def test_files_that_arrive_between_two_reads_are_seen(spark):
    folder = tempfile.mkdtemp(prefix="riskloom-readers-")
    path = os.path.join(folder, "numbers.parquet")
    for n in (1, 2):
        spark.range(1).coalesce(1).write.mode("append").parquet(path)
        assert read_table(spark, folder, "numbers").count() == n


def test_csv_gives_the_rows_of_parquet(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="riskloom-readers-"), "csv")
    rows = AGGREGATION_ROWS + [dict(CustomerId='a "quoted", name\nover two lines', TransactionId="", Amount=None)]
    written = transactions(spark, rows)
    write_csv(written, path)
    assert sorted(map(str, read_transactions(spark, path, "csv").collect())) == sorted(map(str, written.collect()))


def test_times_ending_in_a_line_break_and_spans_of_centuries(spark):
    row = spark.createDataFrame([("2024-03-05T14:02:11Z\n", "0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z")], "t string, a string, b string")
    found = row.select(parse_time("t"), whole_days(parse_time("a"), parse_time("b")), whole_days(parse_time("b"), parse_time("a"))).first()
    assert tuple(found) == (None, 3652058, -3652059)


def test_values_on_bin_edges_fall_into_the_bin_that_begins_there(spark):
    ends = spark.createDataFrame([("s", 0.1), ("s", 7.3)], "series string, value double")
    edges = histogram(ends, 60).select("series", F.col("lower").alias("value"))
    counts = [r["count"] for r in histogram(edges.unionByName(ends), 60).orderBy("bin").collect()]
    assert counts == [2] + [1] * 58 + [2]


def test_the_exported_transactions_are_compressed(spark, tmp_path):
    transactions(spark, AGGREGATION_ROWS).write.parquet(str(tmp_path / "transactions.parquet"))
    assert all(path.endswith(".csv.gz") for path in catalog.csv_roundtrip(spark, str(tmp_path)).inputFiles())
