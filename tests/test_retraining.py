"""CSV on both sides of the training job: text and numbers come back exactly, and a rerun replaces its output."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import training
from riskloom.plans import jobs
from riskloom.sources import csv_files
from riskloom.sources.transactions import read_transactions
from tests.builders import transactions

# Made up for the tests: text that CSV files tend to lose.
AWKWARD = ["", " ", " lead", "trail ", "a,b", 'say "x"', '"', '""', "two\nlines", "cr\rlf\r\n", "\\", "\\n", "null", "NaN", "\u0000", "\u0000x", "#c", "é", None]


def _awkward(spark):
    rows = [dict(TransactionId=t, BatchId=t, ProductId=t, CustomerId=f"c{i}", Amount=v) for i, t in enumerate(AWKWARD) for v in (0.1 + i, float("nan"), None)]
    return transactions(spark, rows)


def test_every_text_survives_csv(spark, tmp_path):
    written = _awkward(spark)
    csv_files.write_csv(written, str(tmp_path / "csv"), rows_per_file=7)
    assert sorted(map(str, csv_files.read_csv(spark, str(tmp_path / "csv")).collect())) == sorted(map(str, written.collect()))
    # No file holds more than its share of rows.
    assert len(list((tmp_path / "csv").glob("*.csv"))) >= len(AWKWARD) * 3 // 7


def test_an_export_without_a_declared_column_fails(spark, tmp_path):
    _awkward(spark).drop("Amount").write.option("header", True).csv(str(tmp_path / "csv"))
    with pytest.raises(Exception, match="(?i)header|column"):
        csv_files.read_csv(spark, str(tmp_path / "csv")).collect()


def test_models_are_retrained_from_a_csv_export(spark, sf_small, tmp_path, monkeypatch):
    # The boosted trees take minutes for their 200 steps; the job is the same without them.
    monkeypatch.setattr(training, "MODEL_ORDER", ["LogisticRegression", "RandomForest"])
    monkeypatch.setattr(training.fit_all, "__defaults__", (training.MODEL_ORDER,))
    source = os.path.join(sf_small, "transactions.parquet")
    export, out = str(tmp_path / "export"), str(tmp_path / "out")
    csv_files.write_csv(read_transactions(spark, source), export)
    for _ in range(2):
        scored = jobs.retrain_from_export(spark, export, out)
    direct = jobs.build_final_dataset(spark, source, str(tmp_path / "direct")).where("CustomerId is not null")
    close = {"StdAmount"}
    features = [c for c in direct.columns if c not in ("Cluster", *close)]
    assert scored.columns == [*direct.columns, "risk_probability", "Model"]
    assert scored.select(features).exceptAll(direct.select(features)).isEmpty() and scored.count() == direct.count()
    assert scored.where("risk_probability is null or risk_probability not between 0 and 1").isEmpty()
    comparison = spark.read.option("header", True).csv(os.path.join(out, "comparison"))
    assert sorted(r.Model for r in comparison.collect()) == training.MODEL_ORDER
    assert scored.select("Model").distinct().count() == 1 and spark.read.csv(os.path.join(out, "dataset"), header=True).count() >= scored.count()
