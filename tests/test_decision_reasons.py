"""Reasons for decisions add up to the model's own probability. The requests are made up for the tests."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.operators import explanations, training
from riskloom.schema import CUSTOMER_KEY, MODEL_FEATURES
from riskloom.sources.tables import read_table


@pytest.fixture(scope="module")
def model(spark, sf_small):
    labelled = read_table(spark, sf_small, "labelled_customers").withColumn("MaxValue", F.lit(None).cast("long"))
    return training.fit_candidate(training.labelled_split(labelled), "LogisticRegression")


def _requests(spark, sf_small):
    rows = read_table(spark, sf_small, "labelled_customers").na.drop().orderBy(CUSTOMER_KEY).limit(20)
    return rows.select(F.xxhash64(CUSTOMER_KEY).alias("request_id"), F.lit(None).cast("string").alias("customer_id"), *MODEL_FEATURES)


def test_baseline_and_contributions_give_the_probability(spark, sf_small, model):
    requests = _requests(spark, sf_small)
    values = {r.request_id: r for r in requests.collect()}
    probability = {r.request_id: r.risk_probability for r in training.score(model, requests).collect()}
    found = defaultdict(list)
    for r in explanations.decision_reasons(model, requests).collect():
        assert r.value == float(values[r.request_id][r.feature]) and r.risk_probability == probability[r.request_id]
        found[r.request_id].append(r)
    assert found.keys() == values.keys()
    for reasons in found.values():
        assert sorted(r.feature for r in reasons) == sorted(MODEL_FEATURES)
        total = reasons[0].baseline + sum(r.contribution for r in reasons)
        assert math.isclose(1 / (1 + math.exp(-total)), reasons[0].risk_probability, rel_tol=1e-9)
        ranked = sorted(reasons, key=lambda r: (-r.contribution, r.feature))
        assert [r.reason_rank for r in ranked] == list(range(1, 26))
        # The model never saw a value of it.
        assert next(r.contribution for r in reasons if r.feature == "MaxValue") == 0


def test_a_feature_contributes_in_proportion_to_its_value(spark, sf_small, model):
    request = _requests(spark, sf_small).limit(1).drop("request_id", "Recency")
    asked = request.crossJoin(spark.createDataFrame([(i, 10 * i) for i in range(4)], "request_id long, Recency long"))
    reasons = explanations.decision_reasons(model, asked)
    at = [r.contribution for r in reasons.where("feature = 'Recency'").orderBy("request_id").collect()]
    steps = [b - a for a, b in zip(at, at[1:], strict=False)]
    assert steps[0] != 0 and steps == pytest.approx([steps[0]] * 3)
    assert reasons.where("feature = 'Frequency'").select("contribution").distinct().count() == 1
