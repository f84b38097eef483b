import pytest

from riskloom.operators import evaluation


def _scores(spark, rows):
    return spark.createDataFrame(rows, "model_name string, train_order int, label int, probability double")


def test_auc_counts_ties_as_half_and_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [("m", 1, rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    got = evaluation.roc_auc(_scores(spark, rows)).first().roc_auc
    pos = [p for _, _, y, p in rows if y == 1]
    neg = [p for _, _, y, p in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(brute, abs=1e-12)


def test_auc_of_one_class_is_null_and_ties_pick_first_trained(spark):
    rows = [("a", 2, 1, 0.9), ("a", 2, 0, 0.1), ("b", 1, 1, 0.8), ("b", 1, 0, 0.2), ("c", 3, 1, 0.5)]
    auc = {r.model_name: r.roc_auc for r in evaluation.roc_auc(_scores(spark, rows)).collect()}
    assert auc == {"a": 1.0, "b": 1.0, "c": None}
    best = evaluation.best_model(_scores(spark, rows)).first()
    assert (best.Model, best.train_order) == ("b", 1)


def test_half_probability_predicts_zero_but_decides_high_risk(spark):
    df = _scores(spark, [("m", 1, 1, 0.5), ("m", 1, 0, 0.49996)])
    m = evaluation.binary_metrics(df).first()
    assert (m.tp, m.fn, m.tn, m.fp) == (0, 1, 1, 0)
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    d = {r.probability: r for r in evaluation.risk_decisions(df, "probability", "v").collect()}
    assert (d[0.5].is_high_risk, d[0.5].risk_label) == (True, "HIGH RISK")
    assert (d[0.49996].risk_probability, d[0.49996].is_high_risk, d[0.49996].risk_label) == (0.5, False, "LOW RISK")
