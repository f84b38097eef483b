import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskloom.operators import training
from riskloom.plans import jobs
from riskloom.schema import CUSTOMER_KEY, MODEL_FEATURES
from riskloom.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, sf_mid, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("models"))
    labelled = read_table(spark, sf_mid, "labelled_customers")
    board = jobs.train_and_select(spark, labelled, out).toPandas()
    return labelled, board, out


def test_three_models_compared_with_sane_metrics(trained):
    _, board, _ = trained
    assert list(board.Model) and sorted(board.Model) == sorted(training.MODEL_ORDER)
    for col in ("accuracy", "precision", "recall", "f1", "roc_auc"):
        assert board[col].between(0, 1).all(), col
    assert (board.roc_auc > 0.75).all()


def test_saved_best_model_reloads_and_scores_every_customer(spark, trained):
    labelled, board, out = trained
    model = jobs.load_model(f"{out}/model")
    scored = jobs.score_batch(model, labelled).toPandas()
    assert len(scored) == labelled.count()
    assert scored.risk_probability.between(0, 1).all()
    assert training.model_version(model).endswith("_v1")


def test_excluded_and_empty_features_are_left_out(spark, sf_small, tmp_path):
    labelled = read_table(spark, sf_small, "labelled_customers").withColumn("StdAmount", F.lit(None).cast("double"))
    board = jobs.train_one(spark, labelled, "LogisticRegression", str(tmp_path), exclude=["Recency", "Frequency", "Monetary"])
    assert 0 <= board.first()["roc_auc"] <= 1
    used = jobs.load_model(str(tmp_path / "LogisticRegression")).stages[0].getInputCols()
    assert used == [f for f in MODEL_FEATURES if f not in ("StdAmount", "Recency", "Frequency", "Monetary")]


def test_missing_model_fails_before_scoring(tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.load_model(str(tmp_path / "nothing"))


def test_save_and_reload_score_identically(spark, sf_mid, tmp_path):
    labelled = read_table(spark, sf_mid, "labelled_customers")
    split = training.labelled_split(labelled)
    model = training.fit_candidate(split, "RandomForest")
    path = str(tmp_path / "rf")
    model.write().overwrite().save(path)
    rows = labelled.select(CUSTOMER_KEY, *MODEL_FEATURES)
    before = {r[0]: r[1] for r in training.score(model, rows).select(CUSTOMER_KEY, "risk_probability").collect()}
    after = {r[0]: r[1] for r in training.score(PipelineModel.load(path), rows).select(CUSTOMER_KEY, "risk_probability").collect()}
    assert before == after


def test_every_core_takes_an_equal_part_in_training():
    assert [training.training_partitions(rows, 12) for rows in (0, 4_800, 48_000, 480_000, 2_880_000)] == [1, 1, 4, 12, 36]


def test_medians_are_learned_once_for_all_candidates(spark, sf_small, monkeypatch):
    learned = []
    learn = training.MedianImputer._fit
    monkeypatch.setattr(training.MedianImputer, "_fit", lambda self, df: learned.append(1) or learn(self, df))
    split = training.labelled_split(read_table(spark, sf_small, "labelled_customers"))
    models = training.fit_all(split, ["LogisticRegression", "RandomForest"])
    assert len(learned) == 1
    imputers = [m.stages[0] for m in models.values()]
    assert [i.getInputCols() for i in imputers] == [MODEL_FEATURES] * 2
