import pytest

from riskloom.functions.quantiles import exact_quantiles
from riskloom.functions.scalars import round_half_even
from riskloom.operators import profiling
from tests.builders import typed


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    q = exact_quantiles(df, "x", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).first()
    assert (q.q1, q.q2, q.q3) == (1.75, 2.5, 4.75)


def test_small_values_are_spread_and_stay_exact(spark):
    from pyspark.sql import functions as F

    from riskloom.functions.quantiles import value_bucket

    df = spark.range(-300, 301).select((F.col("id") / 10_000).alias("x"))
    buckets = [r[0] for r in df.orderBy("x").select(value_bucket(F.col("x"))).collect()]
    assert buckets == sorted(buckets) and len(set(buckets)) > 400
    q = exact_quantiles(df, "x", {"low": 0.25, "middle": 0.5, "top": 1.0}).first()
    assert (q.low, q.middle, q.top) == (-0.015, 0.0, 0.03)


def test_rounding_ties_go_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (-0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 0.14, -0.12]


def _tx(spark, amounts):
    return typed(spark, [dict(TransactionId=str(i), CustomerId="C", Amount=a, Value=7, FraudResult=i % 2,
                              TransactionStartTime="2024-03-01T00:00:00Z") for i, a in enumerate(amounts)])


def test_skewness_is_bias_corrected_and_constant_is_zero(spark):
    out = {r["column"]: r for r in profiling.skew_profile(_tx(spark, [1.0, 2.0, 3.0, 10.0])).collect()}
    assert out["Amount"]["skewness"] == pytest.approx(1.7636, abs=1e-4)
    assert out["Amount"]["shape"] == "right-skewed"
    assert out["Value"]["skewness"] == 0.0 and out["Value"]["shape"] == "roughly normal"


def test_constant_column_gives_null_correlation_and_half_unit_histogram(spark):
    tx = _tx(spark, [1.0, 2.0, 3.0, 10.0])
    corr = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(tx).collect()}
    assert corr[("Value", "Value")] is None and corr[("CountryCode", "Amount")] is None
    assert corr[("Amount", "Amount")] == 1.0
    hist = [r for r in profiling.amount_histogram(tx).collect() if r.series == "value"]
    assert len(hist) == 60 and hist[0].lower == 6.5 and hist[-1].upper == 7.5
    assert sum(r["count"] for r in hist) == 4


def test_histogram_counts_sum_to_series_size_and_max_lands_in_last_bin(spark):
    tx = _tx(spark, [1.0, 2.0, 3.0, 10.0, -5.0])
    rows = [r for r in profiling.amount_histogram(tx).collect() if r.series == "amount"]
    assert sum(r["count"] for r in rows) == 5
    assert rows[-1]["count"] == 1 and rows[0]["count"] == 1


def test_drop_constant_columns_matches_brute_force(spark, odd_dir):
    from riskloom.operators.preprocessing import DropConstantColumns
    from riskloom.sources.transactions import read_transactions

    raw = read_transactions(spark, f"{odd_dir}/transactions.parquet")
    pdf = raw.toPandas()
    constant = [c for c in pdf.columns if pdf[c].dropna().nunique() <= 1]
    out = DropConstantColumns().fit(raw).transform(raw)
    assert out.columns == [c for c in raw.columns if c not in constant]
    assert out.count() == raw.count()
    protected = DropConstantColumns(protectedCols=["CountryCode"]).fit(raw).transform(raw)
    assert "CountryCode" in protected.columns
