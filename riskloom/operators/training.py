"""Training, comparing and saving the risk classifiers.

Each candidate is one `pyspark.ml.Pipeline`: exact median imputation, optional standard
scaling, vector assembly in the fixed model feature order, the classifier, and a final stage
that stamps the model version. The whole fitted pipeline is what gets saved, so scoring needs
nothing but the saved folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scalars import nan_to_null
from riskloom.operators.preprocessing import MedianImputer, MedianImputerModel, StandardScaler, _Persist
from riskloom.operators.sampling import stratified_split
from riskloom.schema import CUSTOMER_KEY, LABEL, MODEL_FEATURES

# Rows in one partition while a model is trained, at most and at least. The learners run a job for every step, so all
# cores should share each step, but a small table split into many tiny tasks would spend its time on starting them.
ROWS_PER_TRAINING_PARTITION = 100_000
LEAST_ROWS_PER_TRAINING_PARTITION = 10_000
MODEL_ORDER = ["LogisticRegression", "RandomForest", "BoostedTrees"]


def select_model_columns(df: DataFrame, features=MODEL_FEATURES, label: str = LABEL) -> DataFrame:
    """Key as a passenger, the model features in order, then the label, values as stored."""
    cols = [CUSTOMER_KEY, *features] + ([label] if label in df.columns else [])
    return df.select(*cols)


class ModelVersion(Transformer, _Persist):
    """Last pipeline stage: adds the model's version string to every scored row."""

    version = Param(Params._dummy(), "version", "version string saved with the model", TypeConverters.toString)

    @keyword_only
    def __init__(self, version: str = "v1"):
        super().__init__()
        self._setDefault(version="v1")
        self._set(version=version)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("model_version", F.lit(self.getOrDefault(self.version)))


def model_version(model: PipelineModel) -> str:
    for stage in reversed(model.stages):
        if isinstance(stage, ModelVersion):
            return stage.getOrDefault(stage.version)
    raise ValueError("the pipeline carries no model version")


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Per label: customers, balanced weight n / (2 n_label), and the boosting weight
    (negatives / positives for label 1, 1 for label 0)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    # The totals are taken over the counts, of which there is one row for each label.
    both = Window.partitionBy(F.lit(0))
    n = F.sum("customers").over(both)
    pos, neg = (F.sum(F.when(F.col(label) == value, F.col("customers"))).over(both) for value in (1, 0))
    out = counts.select(
        label,
        "customers",
        (n / (2.0 * F.col("customers"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, F.try_divide(neg.cast("double"), pos)).otherwise(F.lit(1.0)).alias("boost_weight"),
    )
    return out.orderBy(label)


@dataclass(frozen=True)
class Candidate:
    """A learner and its settings; the defaults are the settings the risk models are specified with."""

    name: str
    weight: str = "balanced_weight"
    scale: bool = False

    def estimator(self, n_train_weight: float):
        if self.name == "LogisticRegression":
            # L2 penalty C = 1 on the summed weighted log loss; Spark averages the loss by the
            # total weight, so the equivalent regParam is 1 / (C * total weight).
            return LogisticRegression(
                regParam=1.0 / max(n_train_weight, 1.0),
                elasticNetParam=0.0,
                standardization=False,
                maxIter=1000,
                tol=1e-6,
                weightCol=self.weight,
                labelCol=LABEL,
            )
        if self.name == "RandomForest":
            return RandomForestClassifier(
                numTrees=100,
                maxDepth=10,
                featureSubsetStrategy="sqrt",
                maxBins=64,
                seed=42,
                weightCol=self.weight,
                labelCol=LABEL,
            )
        if self.name == "BoostedTrees":
            return GBTClassifier(
                maxIter=200,
                maxDepth=6,
                stepSize=0.1,
                maxBins=64,
                seed=42,
                weightCol=self.weight,
                labelCol=LABEL,
                checkpointInterval=10,
            )
        raise ValueError(f"unknown model {self.name!r}")


CANDIDATES = {
    "LogisticRegression": Candidate("LogisticRegression", scale=True),
    "RandomForest": Candidate("RandomForest"),
    "BoostedTrees": Candidate("BoostedTrees", "boost_weight"),
}


def model_pipeline(candidate: Candidate, n_train_weight: float, version: str, imputer: MedianImputerModel) -> Pipeline:
    """The candidate's whole pipeline behind an imputer that has learned its medians already."""
    features = imputer.getInputCols()
    stages = [imputer]
    if candidate.scale:
        stages.append(StandardScaler(inputCols=list(features)))
    stages += [
        VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"),
        candidate.estimator(n_train_weight),
        ModelVersion(version=version),
    ]
    return Pipeline(stages=stages)


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("risk_probability", vector_to_array(F.col("probability"))[1])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Probability of class 1 (and the model version) for each row of a feature table."""
    return positive_probability(model.transform(df))


def labelled_split(labelled: DataFrame, seed: int = 42, exclude: Sequence[str] = ()) -> DataFrame:
    """Labelled rows with their part, without the excluded features (such as those the label was made from)."""
    rows = select_model_columns(labelled).drop(*exclude).where(F.col(LABEL).isNotNull())
    return stratified_split(rows, LABEL, CUSTOMER_KEY, 0.2, seed)


def training_partitions(rows: int, cores: int) -> int:
    """As many partitions as the cores work off in full turns, unless they would get too few rows."""
    turns = -(-rows // (ROWS_PER_TRAINING_PARTITION * cores))
    return max(min(turns * cores, rows // LEAST_ROWS_PER_TRAINING_PARTITION), 1)


def weighted_training_rows(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Labelled rows with both class weights, dealt by customer over as many partitions as they fill."""
    weights = class_weights(rows, label).drop("customers")
    parts = training_partitions(rows.count(), rows.sparkSession.sparkContext.defaultParallelism)
    # Two rows of weights, one for each label.
    return rows.join(F.broadcast(weights), label).repartition(parts, CUSTOMER_KEY)


def _fit_imputer(train: DataFrame) -> MedianImputerModel:
    """Medians of the features that have a value in the training rows."""
    present = [f for f in MODEL_FEATURES if f in train.columns]
    values = train.agg(*[F.count(nan_to_null(F.col(f).cast("double"))).alias(f) for f in present]).first()
    return MedianImputer(inputCols=[f for f in present if values[f]]).fit(train)


def _fit(train: DataFrame, name: str, imputer: MedianImputerModel) -> PipelineModel:
    """Fit one candidate on weighted rows, on the features that the imputer fills."""
    cand = CANDIDATES[name]
    weight = train.agg(F.sum(cand.weight)).first()[0]
    return model_pipeline(cand, float(weight or 1.0), f"{name}_v1", imputer).fit(train)


def fit_all(split: DataFrame, names=MODEL_ORDER) -> dict[str, PipelineModel]:
    """Fit every candidate on the training part, which all of them read from one kept copy.

    All of them fill gaps with the same medians, which are exact and so take a shuffle of every value: they are found once.
    The fits are independent, so they are submitted from separate driver threads and Spark runs their
    jobs side by side; the training order only ranks ties later.
    """
    train = weighted_training_rows(split.where(F.col("split") == "train")).cache()
    imputer = _fit_imputer(train)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        models = list(pool.map(lambda name: _fit(train, name, imputer), names))
    train.unpersist()
    return dict(zip(names, models, strict=True))


def fit_candidate(split: DataFrame, name: str) -> PipelineModel:
    """Fit one candidate on the training part only."""
    return fit_all(split, [name])[name]


def holdout_scores(model: PipelineModel, split: DataFrame, name: str, order: int) -> DataFrame:
    test = split.where(F.col("split") == "test")
    return score(model, test).select(
        F.lit(name).alias("model_name"),
        F.lit(order).alias("train_order"),
        CUSTOMER_KEY,
        F.col(LABEL).alias("label"),
        F.col("risk_probability").alias("probability"),
    )
