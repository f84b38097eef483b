import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskloom.operators import preprocessing as pre


def _nums(spark):
    return spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0), (None, None)], "x double, c double")


def test_fitted_statistics_follow_their_definitions(spark):
    df = _nums(spark)
    imp = pre.MedianImputer(inputCols=["x"]).fit(df)
    assert imp.getOrDefault(imp.medians) == [2.5]
    std = pre.StandardScaler(inputCols=["x", "c"]).fit(df)
    assert std.getOrDefault(std.scales)[0] == pytest.approx(3.5355, abs=1e-4)
    assert std.getOrDefault(std.scales)[1] == 1.0  # constant: spread read as 1
    rob = pre.RobustScaler(inputCols=["x"]).fit(df)
    assert (rob.getOrDefault(rob.centers), rob.getOrDefault(rob.scales)) == ([2.5], [3.0])
    mm = pre.MinMaxScaler(inputCols=["c"]).fit(df)
    assert [r.c for r in mm.transform(df).collect()][:4] == [0.0] * 4


def test_mode_ties_pick_smallest_and_unseen_category_is_all_zero(spark):
    df = spark.createDataFrame([("b", 4), ("a", 4), ("b", 1), ("a", 1), (None, None)], "cat string, ps int")
    m = pre.ModeImputer(inputCols=["cat", "ps"]).fit(df)
    filled = m.transform(df).collect()[-1]
    assert (filled.cat, filled.ps) == ("a", 1)
    enc = pre.OneHotEncoder(inputCols=["cat", "ps"], dropInputs=True).fit(df)
    new = spark.createDataFrame([("z", 9), ("a", 4)], "cat string, ps int")
    rows = enc.transform(new).collect()
    assert rows[0].asDict() == {"a": 0, "b": 0, "ps_1": 0, "ps_4": 0}
    assert rows[1].asDict() == {"a": 1, "b": 0, "ps_1": 0, "ps_4": 1}


def test_categories_that_differ_in_case_or_hold_a_dot_get_their_own_columns(spark):
    df = spark.createDataFrame([("A", 1.0), ("a", 2.0), ("x.y", 3.0), ("n", 4.0)], "cat string, n double")
    out = pre.fit_preprocessing(df, ["n"], ["cat"]).transform(df)
    assert out.columns == ["n", "A", "a_2", "n_2", "x.y"]
    assert [tuple(r)[1:] for r in out.collect()] == [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 0, 1), (0, 0, 1, 0)]


def test_columns_without_any_value_do_not_stop_a_fit(spark):
    df = spark.createDataFrame([(1.0, None, None, "b"), (3.0, None, None, None)], "n double, m double, c string, d string")
    out = pre.fit_preprocessing(df, ["n", "m"], ["c", "d"]).transform(df)
    assert [r.asDict() for r in out.collect()] == [{"n": -1.0, "b": 1.0}, {"n": 1.0, "b": 1.0}]


def test_unknown_scaling_is_rejected(spark):
    with pytest.raises(ValueError):
        pre.fit_preprocessing(_nums(spark), ["x"], [], scaling="log")


def test_stages_survive_save_and_load(spark, tmp_path):
    df = _nums(spark)
    model = Pipeline(stages=[pre.MedianImputer(inputCols=["x"]), pre.StandardScaler(inputCols=["x"])]).fit(df)
    path = str(tmp_path / "pipe")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    assert model.transform(df).collect() == again.transform(df).collect()


def test_feature_pipeline_reloads_and_ignores_row_order(spark, sf_small, tmp_path):
    from riskloom.operators.feature_stages import feature_pipeline
    from riskloom.sources.transactions import read_transactions

    raw = read_transactions(spark, f"{sf_small}/transactions.parquet")
    model = feature_pipeline().fit(raw)
    path = str(tmp_path / "features")
    model.write().overwrite().save(path)
    before = sorted(model.transform(raw).collect())
    after = sorted(PipelineModel.load(path).transform(raw.orderBy("Amount", "TransactionId")).collect())
    assert len(before) == len(after)
    # The sample deviation is accumulated in row order, so it may differ in the last bit.
    for b, a in zip(before, after):
        assert b.asDict().keys() == a.asDict().keys()
        for k, v in b.asDict().items():
            assert a[k] == (pytest.approx(v, rel=1e-12) if isinstance(v, float) else v), k


def test_fraud_free_table_keeps_the_fraud_column(spark):
    from riskloom.operators.feature_stages import feature_pipeline
    from tests.builders import AGGREGATION_ROWS, transactions

    rows = [dict(r, FraudResult=0) for r in AGGREGATION_ROWS]
    out = feature_pipeline().fit(transactions(spark, rows)).transform(transactions(spark, rows))
    assert {r.CustomerId: r.FraudCount for r in out.collect()} == {"K3": 0, "M7": 0}


def test_one_hot_learns_every_category(spark):
    df = spark.range(1_200).selectExpr("concat('v', id) as c")
    assert len(pre.OneHotEncoder(inputCols=["c"]).fit(df).indicator_names()) == 1_200
