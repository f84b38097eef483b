"""Bins, drift and weights of evidence on small tables worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import binning, scorecard, training
from riskloom.schema import CUSTOMER_KEY, LABEL
from riskloom.sources.tables import read_table

NAN = float("nan")


def _numbers(spark, values, name="x"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} double")


def test_edges_are_observed_values_and_equal_ones_count_once(spark):
    tens = [float(i) for i in range(1, 11)]
    assert binning.decile_edges(_numbers(spark, [*tens, None, NAN]), ["x"]) == {"x": tens[:9]}
    # Of five values the first covers two tenths, and so on; the seventh to ninth tenth end at the 4s and the 5.
    assert binning.decile_edges(_numbers(spark, [5, 1, 4, 4, 2]), ["x"]) == {"x": [1.0, 2.0, 4.0, 5.0]}
    assert binning.decile_edges(_numbers(spark, [-0.0, 0.0, 0.0]), ["x"]) == {"x": [0.0]}
    assert binning.decile_edges(_numbers(spark, [None, NAN]), ["x"]) == {"x": []}


def test_drift_counts_both_populations_in_the_bins_of_the_first(spark):
    trained = _numbers(spark, [1, 1, 1, 1, 2, None])
    requested = _numbers(spark, [0, 1, 1.5, 9, NAN, NAN, 2, 3])
    rows = [tuple(r) for r in binning.distribution_drift(trained, requested, ["x"]).collect()]
    # The deciles of 1, 1, 1, 1, 2 are 1 (up to the eighth) and 2.
    assert [r[:6] for r in rows] == [
        ("x", 0, None, None, 1, 2),
        ("x", 1, None, 1.0, 4, 2),
        ("x", 2, 1.0, 2.0, 1, 2),
        ("x", 3, 2.0, None, 0, 2),
    ]
    apart = (abs(1 / 6 - 2 / 8) + abs(4 / 6 - 2 / 8) + abs(1 / 6 - 2 / 8) + 2 / 8) / 2
    assert all(math.isclose(r[8], apart) for r in rows)
    assert all(math.isclose(sum(r[i] for r in rows), 1) for i in (6, 7))


def test_drift_of_a_population_without_rows_or_values(spark):
    trained = _numbers(spark, [None, NAN])
    rows = [tuple(r) for r in binning.distribution_drift(trained, trained.limit(0), ["x"]).collect()]
    assert rows == [("x", 0, None, None, 2, 0, 1.0, 0.0, 0.5), ("x", 1, None, None, 0, 0, 0.0, 0.0, 0.5)]


def test_weights_of_evidence_worked_out_by_hand(spark):
    rows = spark.createDataFrame([(1.0, 0), (1.0, 0), (1.0, 1), (2.0, 1), (None, 0)], f"x double, {LABEL} int")
    model = scorecard.WeightOfEvidence(inputCols=["x"]).fit(rows)
    # Three low-risk and two high-risk rows; the bins are missing, up to 1, up to 2, and above.
    missing, one, two = math.log((1.5 / 3) / (0.5 / 2)), math.log((2.5 / 3) / (1.5 / 2)), math.log((0.5 / 3) / (1.5 / 2))
    value = (0.5 - 0.25) * missing + (2.5 / 3 - 0.75) * one + (0.5 / 3 - 0.75) * two
    found = [tuple(r) for r in model.evidence(rows).orderBy("bin").collect()]
    assert [r[:6] for r in found] == [("x", 0, None, None, 1, 0), ("x", 1, None, 1.0, 2, 1), ("x", 2, 1.0, 2.0, 0, 1)]
    assert [r[6] for r in found] == pytest.approx([missing, one, two]) and found[0][7] == pytest.approx(value)
    weighed = model.transform(_numbers(spark, [None, NAN, 0.5, 2, 3])).collect()
    assert [r.x for r in weighed] == pytest.approx([missing, missing, one, two, 0.0])


def test_scorecard_stage_survives_saving(spark, tmp_path):
    rows = spark.createDataFrame([(float(i % 7), i % 2) for i in range(40)], f"x double, {LABEL} int")
    model = scorecard.WeightOfEvidence(inputCols=["x"]).fit(rows)
    model.write().overwrite().save(str(tmp_path / "woe"))
    loaded = scorecard.WeightOfEvidenceModel.load(str(tmp_path / "woe"))
    assert loaded.transform(rows).collect() == model.transform(rows).collect()


def test_scorecard_tests_only_on_customers_that_it_has_not_seen(spark, sf_mid):
    labelled = read_table(spark, sf_mid, "labelled_customers").where(F.col(LABEL).isNotNull())
    # A number that gives away the label of the test part alone is worth nothing to a scorecard of the train part.
    split = training.labelled_split(labelled).select(CUSTOMER_KEY, "Recency", LABEL, "split")
    told = F.when(F.col("split") == "test", F.col(LABEL).cast("double")).otherwise(F.rand(1).cast("int").cast("double"))
    split = split.withColumn("told", told).cache()
    card = scorecard.woe_scorecard(split, ["told"]).toPandas()
    assert card.test_auc.unique().tolist() == [0.5] and card.information_value.min() > 0
    card = scorecard.woe_scorecard(split, ["Recency"]).toPandas()
    assert card.low_risk.sum() + card.high_risk.sum() == labelled.count()
    assert 0.7 < card.test_auc[0] < 1 and card.coefficient.nunique() == 1 and card.coefficient[0] < 0
