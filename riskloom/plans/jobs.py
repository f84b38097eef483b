"""Whole jobs: read, transform, write, and return what was written.

Each job writes with overwrite semantics to the folder it is given and returns the table
read back from there, so the returned rows are exactly the stored ones and the lineage is
cut at the write.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import nan_to_null, round_half_even
from riskloom.operators import evaluation, features, training
from riskloom.operators.feature_stages import feature_pipeline
from riskloom.operators.segmentation import label_segments
from riskloom.schema import CLUSTER, CUSTOMER_KEY, LABEL, LABEL_SOURCES, MODEL_FEATURES
from riskloom.session import checkpoint_root, path_exists
from riskloom.sources import csv_files
from riskloom.sources.transactions import read_transactions, typed_transactions

log = logging.getLogger(__name__)


def write_and_reload(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        csv_files.write_csv(df, path)
        return csv_files.read_csv(df.sparkSession, path, df.schema)
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def ingest_transactions(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Raw export with the declared schema -> typed table (NaN amounts null, UTC time added)."""
    return write_and_reload(typed_transactions(read_transactions(spark, source, fmt)), target)


def repeated_ids(transactions: DataFrame) -> DataFrame:
    """Each non-null TransactionId that stands in several rows."""
    rows = transactions.where("TransactionId is not null").groupBy("TransactionId").count()
    return rows.where("count > 1").select("TransactionId")


def reconcile_transactions(transactions: DataFrame, out_dir: str) -> DataFrame:
    """One row for each transaction, however often it was delivered, with the number of deliveries.

    Deliveries under one TransactionId agree if every column is equal, nulls included (NaN amounts are read as null).
    All rows of a transaction whose deliveries differ go to `out_dir/quarantine` as they came; the others are written
    to `out_dir/transactions`. Rows without a TransactionId are kept one by one. Both tables are overwritten.
    """
    columns = transactions.columns
    # Most transactions are delivered once. Only the rows of the others are compared, so that whole rows needn't be sorted.
    repeated = repeated_ids(transactions).persist()
    repeated.count()  # Kept from here on, so that the joins know its size.
    several = transactions.join(repeated, "TransactionId", "left_semi").select(columns).persist()
    amount = (nan_to_null(F.col("Amount")) + 0.0).alias("Amount")
    version = F.struct(*[amount if c == "Amount" else F.col(c) for c in columns])
    # Equal extremes mean equal rows.
    found = several.groupBy("TransactionId").agg(F.min(version).alias("low"), F.max(version).alias("high"), F.count("*").alias("deliveries"))
    agreed = found.where("low <=> high").select("low.*", "deliveries")
    single = transactions.join(repeated, "TransactionId", "left_anti").select(columns)
    single = single.withColumn("Amount", amount).withColumn("deliveries", F.lit(1).cast("long"))
    kept = write_and_reload(agreed.unionByName(single), posixpath.join(out_dir, "transactions"))
    differing = several.join(found.where("not (low <=> high)").select("TransactionId"), "TransactionId", "left_semi")
    differing.select(columns).write.mode("overwrite").parquet(posixpath.join(out_dir, "quarantine"))
    several.unpersist()
    repeated.unpersist()
    return kept


def process_raw_data(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Raw transactions -> time parts -> constant-column removal -> customer features, written."""
    raw = read_transactions(spark, source, fmt)
    feats = feature_pipeline().fit(raw).transform(raw)
    return write_and_reload(feats, target)


def fit_feature_transformer(spark: SparkSession, source: str, model_path: str, fmt: str = "parquet") -> DataFrame:
    """Fit the feature pipeline, save it, reload it and apply the reloaded copy."""
    raw = read_transactions(spark, source, fmt)
    feature_pipeline().fit(raw).write().overwrite().save(model_path)
    return PipelineModel.load(model_path).transform(raw)


def build_final_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    fmt: str = "parquet",
    starts: int = 10,
    max_iter: int = 300,
    target_fmt: str = "parquet",
) -> DataFrame:
    """Transactions -> the 28-column labelled customer dataset, written.

    Features and RFM come from one aggregate per customer and are checkpointed once; k-means,
    the profile and the label all read the checkpoint.
    """
    checkpoint_root(spark)
    tx = typed_transactions(read_transactions(spark, source, fmt))
    customers = features.customer_features_rfm(tx).checkpoint(eager=True)
    labelled = label_segments(customers.select(CUSTOMER_KEY, "Recency", "Frequency", "Monetary"), starts=starts, max_iter=max_iter)
    out = customers.join(labelled.select(CUSTOMER_KEY, CLUSTER, LABEL), CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY, *MODEL_FEATURES, CLUSTER, LABEL
    )
    return write_and_reload(out, target, target_fmt)


def labelled_rfm(spark: SparkSession, source: str, fmt: str = "parquet", starts: int = 10, max_iter: int = 300) -> DataFrame:
    """RFM, logs, cluster and proxy label per customer from raw transactions."""
    checkpoint_root(spark)
    tx = typed_transactions(read_transactions(spark, source, fmt))
    r = features.rfm(tx).checkpoint(eager=True)
    out = label_segments(r, starts=starts, max_iter=max_iter)
    return out.select(CUSTOMER_KEY, "Recency", "Frequency", "Monetary", "LogFrequency", "LogMonetary", CLUSTER, LABEL)


def _train_all(split: DataFrame):
    """Fit the candidates and stack their hold-out scores, tagged with the training order."""
    models = training.fit_all(split)
    scores = [training.holdout_scores(models[n], split, n, i) for i, n in enumerate(training.MODEL_ORDER, start=1)]
    all_scores = scores[0]
    for s in scores[1:]:
        all_scores = all_scores.unionByName(s)
    return models, all_scores


def train_and_select(
    spark: SparkSession,
    labelled: DataFrame,
    out_dir: str,
    seed: int = 42,
    exclude: Sequence[str] = (),
    comparison_fmt: str = "parquet",
) -> DataFrame:
    """Split, train the three candidates on the training part, compare them on the test part,
    write the comparison and save the best whole pipeline under `out_dir/model`.

    The best model has the highest AUC rounded to 4 places; the first trained wins a tie.
    """
    checkpoint_root(spark)
    split = training.labelled_split(labelled, seed, exclude).checkpoint(eager=True)
    models, all_scores = _train_all(split)
    all_scores = write_and_reload(all_scores, posixpath.join(out_dir, "test_scores"))
    board = evaluation.model_leaderboard(all_scores)
    board = write_and_reload(board, posixpath.join(out_dir, "comparison"), comparison_fmt)
    best = evaluation.best_model(all_scores).first()["Model"]
    models[best].write().overwrite().save(posixpath.join(out_dir, "model"))
    log.info("best model: %s", best)
    return board.orderBy(F.col("roc_auc").desc_nulls_last(), F.array_position(F.array(*[F.lit(m) for m in training.MODEL_ORDER]), F.col("Model")))


def retrain_from_export(spark: SparkSession, export: str, out_dir: str) -> DataFrame:
    """From a raw CSV export of transactions to every customer's probability of high risk.

    Writes to `out_dir`, replacing what an earlier run left: `dataset` (the labelled customers, CSV), `comparison`
    (one row for each model, CSV), `test_scores` and `model` (the best whole pipeline). Models are trained on the
    dataset as read back from its files. Returns the dataset with risk_probability, also for customers without a
    label, and Model, the best model's name.
    """
    dataset = build_final_dataset(spark, export, posixpath.join(out_dir, "dataset"), "csv", target_fmt="csv")
    best = train_and_select(spark, dataset, out_dir, comparison_fmt="csv").first()["Model"]
    # The model's preparation replaces the features, so their values travel beside them.
    rows = dataset.where(F.col(CUSTOMER_KEY).isNotNull()).withColumn("given", F.struct(*MODEL_FEATURES))
    scored = training.score(load_model(posixpath.join(out_dir, "model")), rows)
    return scored.select(CUSTOMER_KEY, "given.*", CLUSTER, LABEL, "risk_probability", F.lit(best).alias("Model"))


def train_one(
    spark: SparkSession, labelled: DataFrame, name: str, out_dir: str, seed: int = 42, exclude: Sequence[str] = ()
) -> DataFrame:
    """Train one candidate on the training split, save it whole, and report its test metrics."""
    checkpoint_root(spark)
    split = training.labelled_split(labelled, seed, exclude).checkpoint(eager=True)
    model = training.fit_candidate(split, name)
    model.write().overwrite().save(posixpath.join(out_dir, name))
    order = training.MODEL_ORDER.index(name) + 1
    return evaluation.model_leaderboard(training.holdout_scores(model, split, name, order))


def load_model(path: str) -> PipelineModel:
    """The saved whole pipeline; a missing model fails here, before any data is read."""
    if not path_exists(SparkSession.active(), path):
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(path)


def score_batch(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Probability of high risk for each customer feature record."""
    return training.score(model, customers.select(CUSTOMER_KEY, *MODEL_FEATURES)).select(CUSTOMER_KEY, "risk_probability")


def revalidate_model(model: PipelineModel, labelled: DataFrame, current: DataFrame, seed: int = 42) -> DataFrame:
    """A saved model's quality on newly labelled customers beside its quality when it was trained.

    `labelled` is the table it was trained on, with the same seed: its test part is the population `holdout`.
    `current` has the same features and label; its customers make up the population `current`. Rows without a label
    or, in `current`, without a customer are left out. The model is used as it is.
    """
    split = training.labelled_split(labelled, seed)
    known = current.where(F.col(CUSTOMER_KEY).isNotNull() & F.col(LABEL).isNotNull())
    populations = {"holdout": split.where(F.col("split") == "test"), "current": known}
    rows = [df.select(F.lit(name).alias("population"), LABEL, *MODEL_FEATURES) for name, df in populations.items()]
    scored = training.score(model, rows[0].unionByName(rows[1]))
    # Scored once, for the counts and for the curve.
    scored = scored.select("population", LABEL, "risk_probability").checkpoint()
    names = {"model": "population", "label": LABEL, "prob": "risk_probability"}
    quality = evaluation.binary_metrics(scored, **names).join(evaluation.roc_auc(scored, **names), "population")
    return quality.select(
        "population",
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("customers"),
        (F.col("tp") + F.col("fn")).alias("high_risk"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        round_half_even("roc_auc", 4).alias("roc_auc"),
    )


def leakage_report(
    spark: SparkSession, labelled: DataFrame, out_dir: str, leaking: Sequence[str] = LABEL_SOURCES, seed: int = 42
) -> DataFrame:
    """Hold-out quality of each candidate on all features, and on those the label doesn't derive from.

    A model that only does well with the `leaking` features repeats the rule behind the label. Both feature sets
    use the same training and test rows. The hold-out scores are written to `out_dir`.
    """
    checkpoint_root(spark)
    split = training.labelled_split(labelled, seed).checkpoint(eager=True)
    sets = {"all": split, "without_rfm": split.drop(*leaking)}
    with ThreadPoolExecutor(max_workers=len(sets)) as pool:
        scores = [scored for _, scored in pool.map(_train_all, sets.values())]
    tagged = [
        df.withColumn("trained", F.struct(F.col("model_name").alias("Model"), F.lit(name).alias("feature_set")))
        for name, df in zip(sets, scores, strict=True)
    ]
    kept = write_and_reload(tagged[0].unionByName(tagged[1]), posixpath.join(out_dir, "test_scores"))
    board = evaluation.model_leaderboard(kept, model="trained").withColumnRenamed("Model", "trained")
    return board.select("trained.*", "accuracy", "precision", "recall", "f1", "roc_auc")


def model_roundtrip(spark: SparkSession, labelled: DataFrame, out_dir: str) -> DataFrame:
    """Train as `train_and_select` does, then score every customer with the in-memory best
    model and with its reloaded copy."""
    checkpoint_root(spark)
    split = training.labelled_split(labelled).checkpoint(eager=True)
    models, all_scores = _train_all(split)
    best = evaluation.best_model(all_scores).first()["Model"]
    path = posixpath.join(out_dir, "model")
    models[best].write().overwrite().save(path)
    reloaded = load_model(path)
    rows = labelled.select(CUSTOMER_KEY, *MODEL_FEATURES)
    before = training.score(models[best], rows).select(CUSTOMER_KEY, F.col("risk_probability").alias("probability_before"))
    after = training.score(reloaded, rows).select(
        CUSTOMER_KEY, F.col("risk_probability").alias("probability_after"), "model_version"
    )
    return before.join(after, CUSTOMER_KEY).select(CUSTOMER_KEY, "probability_before", "probability_after", "model_version")
