import pytest
from pyspark.sql import functions as F

from riskloom.operators import training
from riskloom.plans import jobs
from riskloom.schema import LABEL, LABEL_SOURCES
from riskloom.sources.tables import read_table


@pytest.fixture
def quick_models(monkeypatch):
    # The boosted trees take minutes for their 200 steps; the jobs are the same without them.
    monkeypatch.setattr(training, "MODEL_ORDER", ["LogisticRegression", "RandomForest"])
    monkeypatch.setattr(training.fit_all, "__defaults__", (training.MODEL_ORDER,))


def test_saved_model_keeps_its_holdout_result_and_is_judged_on_new_customers(spark, sf_small, tmp_path, quick_models):
    labelled = read_table(spark, sf_small, "labelled_customers")
    best = jobs.train_and_select(spark, labelled, str(tmp_path)).first()
    # Turned labels, one customer without a label and one without an id, made up for the test.
    current = labelled.withColumn(LABEL, 1 - F.col(LABEL)).where(F.col(LABEL).isNotNull()).orderBy("CustomerId").limit(50)
    odd = [current.limit(1).withColumn(c, F.lit(None).cast(current.schema[c].dataType)) for c in (LABEL, "CustomerId")]
    model = jobs.load_model(str(tmp_path / "model"))
    rows = {r.population: r for r in jobs.revalidate_model(model, labelled, current.union(odd[0]).union(odd[1])).collect()}
    assert sorted(rows) == ["current", "holdout"]
    measures = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    assert [rows["holdout"][m] for m in measures] == [best[m] for m in measures]
    assert rows["current"].customers == 50 and rows["current"].high_risk == current.where(f"{LABEL} = 1").count()
    assert rows["current"].roc_auc < 0.5 < rows["holdout"].roc_auc


def test_models_without_label_sources_do_not_see_them(spark, sf_small, tmp_path, quick_models):
    labelled = read_table(spark, sf_small, "labelled_customers")
    board = jobs.leakage_report(spark, labelled, str(tmp_path / "one"))
    assert board.columns == ["Model", "feature_set", "accuracy", "precision", "recall", "f1", "roc_auc"]
    assert sorted((r.Model, r.feature_set) for r in board.collect()) == [
        (m, s) for m in training.MODEL_ORDER for s in ("all", "without_rfm")
    ]
    direct = {r.Model: r for r in jobs.train_and_select(spark, labelled, str(tmp_path / "direct")).collect()}
    assert all(direct[r.Model].roc_auc == r.roc_auc for r in board.where("feature_set = 'all'").collect())
    changed = labelled.withColumns({c: (F.col(c) * 0 + 7).cast(labelled.schema[c].dataType) for c in LABEL_SOURCES})
    again = jobs.leakage_report(spark, changed, str(tmp_path / "two"))
    kept = board.where("feature_set = 'without_rfm'")
    assert kept.exceptAll(again).isEmpty() and not board.exceptAll(again).isEmpty()
