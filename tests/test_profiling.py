import pytest

from riskloom.operators import profiling
from riskloom.plans import catalog
from riskloom.sql_statements import sql_text
from tests.oracle import assert_same

# (job, key columns used to line rows up; None means the job's own order is compared)
CASES = [
    ("time_span", []),
    ("portfolio_facts", []),
    ("describe", None),
    ("skew_profile", None),
    ("amount_histogram", None),
    ("customer_histogram", None),
    ("value_counts", None),
    ("cardinality", ["column"]),
    ("correlation_matrix", ["col_a", "col_b"]),
    ("target_correlation", None),
    ("missing_values", None),
    ("iqr_outliers", None),
    ("box_summary", None),
    ("customer_stats", ["CustomerId"]),
    ("fraud_comparison", None),
    ("fraud_rate_by_category", None),
    ("preview", None),
    ("rfm_describe", None),
    ("table_overview", None),
    ("column_catalog", ["column_name"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql(spark, sf_small, odd_dir, name, keys):
    for d in (sf_small, odd_dir):
        out = getattr(catalog, name)(spark, d)
        assert_same(out, sql_text(name), d, keys=keys, ordered=keys is None)


def test_approx_cardinality_within_five_percent(spark, sf_mid):
    exact = {r["column"]: r["distinct_values"] for r in catalog.cardinality(spark, sf_mid).collect()}
    approx = {r["column"]: r["distinct_values"] for r in catalog.approx_cardinality(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n, (c, n, approx[c])


def test_approx_describe_ranks(spark, sf_mid):
    import math

    import numpy as np

    from riskloom.sources.transactions import load_transactions

    tx = load_transactions(spark, f"{sf_mid}/transactions.parquet").toPandas()
    out = {r["column"]: r for r in catalog.approx_describe(spark, sf_mid).collect()}
    for col in ("Amount", "Value"):
        vals = np.sort(tx[col].dropna().astype(float).to_numpy())
        n = len(vals)
        assert out[col]["count"] == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(p * n)
            q = out[col][name]
            lo = np.searchsorted(vals, q, "left") + 1
            hi = np.searchsorted(vals, q, "right")
            assert lo <= hi, (col, name, q)
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (col, name, lo, hi, target)


def test_approx_customer_medians_rank_bound(spark, odd_dir):
    import math

    from riskloom.sources.transactions import load_transactions

    tx = load_transactions(spark, f"{odd_dir}/transactions.parquet").toPandas()
    tx = tx[tx.CustomerId.notna() & tx.Amount.notna()]
    out = catalog.approx_customer_medians(spark, odd_dir).toPandas().set_index("CustomerId")
    assert set(out.index) == set(tx.CustomerId)
    for cust, grp in tx.groupby("CustomerId"):
        vals = sorted(grp.Amount)
        n = len(vals)
        assert out.loc[cust, "amounts"] == n
        m = out.loc[cust, "median_amount"]
        ranks = [i + 1 for i, v in enumerate(vals) if v == m]
        assert ranks, (cust, m)
        tol = max(1, 0.01 * n)
        assert min(abs(r - math.ceil(n / 2)) for r in ranks) <= tol


def test_distinct_values_are_counted_without_rows_as_wide_as_all_columns(spark):
    table = spark.createDataFrame([("a", "x"), ("b", "x"), (None, "x")], "one string, two string")
    counts = profiling.cardinality(table)
    assert {tuple(r) for r in counts.collect()} == {("one", 2), ("two", 1)}
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()


def test_correlations_take_one_group_for_each_pair(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0)], "a double, b double, c double")
    found = profiling.correlation_matrix(rows, ["a", "b", "c"])
    assert found._jdf.queryExecution().optimizedPlan().toString().lower().count("regr_sxy(") <= 1
    assert {(r[0], r[1]): r[2] for r in found.collect() if r[2] is not None} == {(x, y): 1.0 for x in "ab" for y in "ab"}
