import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import features
from riskloom.schema import CUSTOMER_FEATURES
from tests.builders import AGGREGATION_ROWS, transactions, typed


def by_key(df, key="CustomerId"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_each_customer_gets_every_feature(spark):
    out = by_key(features.customer_features(typed(spark, AGGREGATION_ROWS)))
    assert set(out) == {"M7", "K3"}
    several = dict(TotalTransactions=3, UniqueBatches=2, TotalAmount=2700.0, AvgAmount=900.0, StdAmount=1500.0, MaxAmount=2400.0,
                   MinAmount=-600.0, MedianAmount=900.0, TotalValue=3950, AvgValue=3950 / 3, MaxValue=2450, UniqueProducts=2,
                   UniqueCategories=2, UniqueProviders=2, UniqueChannels=2, FraudCount=1, PositiveCount=2, NegativeCount=1,
                   FraudRate=1 / 3, PositiveAmountRatio=2 / 3, TenureDays=7, TransactionVelocity=3 / 7)
    single = dict(TotalTransactions=1, UniqueBatches=1, TotalAmount=75.0, StdAmount=0.0, MedianAmount=75.0, TotalValue=80,
                  FraudCount=0, PositiveAmountRatio=1.0, TenureDays=0, TransactionVelocity=1.0)
    for customer, expected in (("M7", several), ("K3", single)):
        for k, v in expected.items():
            assert out[customer][k] == pytest.approx(v), k
    assert list(features.customer_features(typed(spark, AGGREGATION_ROWS)).columns) == ["CustomerId", *CUSTOMER_FEATURES]


def test_rfm_counts_days_to_one_day_after_the_last_transaction(spark):
    out = by_key(features.rfm(typed(spark, AGGREGATION_ROWS)))
    assert (out["M7"]["Recency"], out["M7"]["Frequency"], out["M7"]["Monetary"]) == (1, 3, 3300.0)
    assert (out["K3"]["Recency"], out["K3"]["Frequency"], out["K3"]["Monetary"]) == (7, 1, 75.0)


def test_null_customer_with_latest_time_sets_snapshot_but_gets_no_row(spark):
    rows = AGGREGATION_ROWS + [dict(CustomerId=None, TransactionId="T9", Amount=5.0, TransactionStartTime="2024-04-20T07:00:00Z")]
    out = by_key(features.rfm(typed(spark, rows)))
    assert set(out) == {"M7", "K3"}
    assert out["M7"]["Recency"] == 11  # counted to 2024-04-21T07:00


def test_amounts_all_missing_refunds_only_and_zero(spark):
    rows = [
        dict(CustomerId="N", TransactionId="a", Amount=None, TransactionStartTime="2024-03-01T00:00:00Z"),
        dict(CustomerId="N", TransactionId="b", Amount=float("nan"), TransactionStartTime="2024-03-02T00:00:00Z"),
        dict(CustomerId="R", TransactionId="c", Amount=-100.0, TransactionStartTime="2024-03-01T00:00:00Z"),
        dict(CustomerId="R", TransactionId="d", Amount=0.0, TransactionStartTime="2024-03-01T00:00:00Z"),
    ]
    f = by_key(features.customer_features_rfm(typed(spark, rows)))
    n, r = f["N"], f["R"]
    assert (n["TotalAmount"], n["AvgAmount"], n["StdAmount"], n["Monetary"], n["MedianAmount"]) == (0.0, None, 0.0, 0.0, None)
    assert (n["PositiveCount"], n["NegativeCount"]) == (0, 0)
    assert (r["Monetary"], r["PositiveCount"], r["NegativeCount"]) == (0.0, 0, 1)


def test_days_are_floored_24_hour_spans(spark):
    rows = [
        dict(CustomerId="X", TransactionId="1", Amount=1.0, TransactionStartTime="2024-03-01T23:00:00Z"),
        dict(CustomerId="X", TransactionId="2", Amount=1.0, TransactionStartTime="2024-03-02T01:00:00Z"),
    ]
    f = by_key(features.customer_features(typed(spark, rows)))["X"]
    assert (f["TenureDays"], f["TransactionVelocity"]) == (0, 2.0)
    snapshot = F.to_timestamp(F.lit("2024-03-01T23:00:00Z"))
    r = by_key(features.rfm(typed(spark, rows), snapshot=snapshot))["X"]
    assert r["Recency"] == -1  # the last time is two hours after the snapshot


def test_null_transaction_id_counts_in_frequency_only(spark):
    rows = AGGREGATION_ROWS + [dict(CustomerId="M7", TransactionId=None, Amount=1.0, TransactionStartTime="2024-04-06T00:00:00Z")]
    f = by_key(features.customer_features_rfm(typed(spark, rows)))["M7"]
    assert f["TotalTransactions"] == f["Frequency"] - 1


def test_time_parts_and_offsets(spark):
    rows = [
        dict(TransactionId="1", CustomerId="C1", Amount=42.0, TransactionStartTime="2024-03-09T17:05:30Z"),
        dict(TransactionId="2", CustomerId="C2", Amount=7.0, TransactionStartTime="2024-04-30T00:59:59Z"),
        dict(TransactionId="3", CustomerId="C3", Amount=1.0, TransactionStartTime="2024-05-01T01:30:00+03:00"),
        dict(TransactionId="4", CustomerId="C4", Amount=1.0, TransactionStartTime="junk"),
    ]
    out = {r["TransactionId"]: r for r in features.time_features(transactions(spark, rows)).collect()}
    parts = lambda r: (r.TransactionHour, r.TransactionDay, r.TransactionMonth, r.TransactionYear, r.TransactionDayOfWeek, r.IsWeekend)
    assert parts(out["1"]) == (17, 9, 3, 2024, 5, 1)
    assert parts(out["2"]) == (0, 30, 4, 2024, 1, 0)
    assert parts(out["3"])[:2] == (22, 30)
    assert parts(out["4"]) == (None, None, None, None, None, 0)


def test_skewed_customer_medians_are_exact_and_partition_independent(spark):
    import random

    import numpy as np

    rnd = random.Random(7)
    rows = []
    for i in range(3000):  # one hot customer holds a third of the rows
        cust = "HOT" if i % 3 == 0 else f"C{rnd.randint(1, 60)}"
        rows.append(dict(CustomerId=cust, TransactionId=str(i), Amount=float(rnd.choice([-1, 1]) * rnd.lognormvariate(7, 2) // 1),
                         TransactionStartTime="2024-03-01T00:00:00Z"))
    rows.append(dict(CustomerId="HOT", TransactionId="x", Amount=float("nan")))
    tx = typed(spark, rows)
    got = {r["CustomerId"]: r["MedianAmount"] for r in features.customer_medians(tx).collect()}
    again = {r["CustomerId"]: r["MedianAmount"] for r in features.customer_medians(tx.repartition(7)).collect()}
    assert got == again
    by = {}
    for r in rows:
        a = r.get("Amount")
        if a is not None and not math.isnan(a):
            by.setdefault(r["CustomerId"], []).append(a)
    for c, vals in by.items():
        assert got[c] == pytest.approx(float(np.median(vals))), c


def test_customers_with_many_rows_get_the_same_measures(spark):
    rows = typed(spark, AGGREGATION_ROWS)
    assert by_key(features.customer_rollup(rows, hot_rows=2)) == by_key(features.customer_rollup(rows))
    assert features.hot_customers(rows, 2) == ["M7"]


def test_the_features_of_ordinary_customers_take_one_narrow_exchange(spark):
    plan = features.customer_features(typed(spark, AGGREGATION_ROWS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Expand" not in plan


def test_more_rows_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(features, "ROWS_PER_TASK", 1)
    rows = typed(spark, [dict(CustomerId=f"c{i}") for i in range(23)])
    plan = features.customer_features(rows)._jdf.queryExecution().executedPlan().toString()
    assert ", 23), REPARTITION_BY_NUM" in plan
