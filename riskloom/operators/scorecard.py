"""An interpretable scorecard: features in bins, each bin worth its weight of evidence.

A bin's weight of evidence is the logarithm of how much more common it is among low-risk than among
high-risk customers. A logistic model on these weights gives every bin its points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scalars import round_half_even
from riskloom.operators import evaluation, training
from riskloom.operators.binning import bin_limits, bin_of, binned, decile_edges
from riskloom.operators.preprocessing import _HasColumns, _learned, _Persist
from riskloom.schema import LABEL, MODEL_FEATURES


class WeightOfEvidenceModel(Model, _HasColumns, _Persist):
    """Replaces each value by its bin's weight of evidence; a bin without fitted rows is no evidence: 0."""

    edges = _learned("edges", "edges of each column's bins", TypeConverters.toListListFloat)
    low = _learned("low", "fitted low-risk rows in each column's bins", TypeConverters.toListListFloat)
    high = _learned("high", "fitted high-risk rows in each column's bins", TypeConverters.toListListFloat)

    def shares(self) -> list[list[tuple[float, float]]]:
        """Per column and bin the smoothed shares of low-risk and high-risk rows."""
        low, high = self.getOrDefault(self.low), self.getOrDefault(self.high)
        return [
            [((a + 0.5) / (sum(lows) or 1), (b + 0.5) / (sum(highs) or 1)) for a, b in zip(lows, highs, strict=True)]
            for lows, highs in zip(low, high, strict=True)
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        filled = zip(self.getOrDefault(self.low), self.getOrDefault(self.high), strict=True)
        weights = [
            [math.log(a / b) if n + m else 0.0 for (a, b), n, m in zip(bins, lows, highs, strict=True)]
            for bins, (lows, highs) in zip(self.shares(), filled, strict=True)
        ]
        columns = zip(self.getInputCols(), self.getOrDefault(self.edges), weights, strict=True)
        return df.withColumns({c: F.get(F.array(*map(F.lit, w)), bin_of(F.col(c), cuts)) for c, cuts, w in columns})

    def evidence(self, df: DataFrame) -> DataFrame:
        """The bins that held fitted rows: feature, bin, lower, upper, low_risk, high_risk, woe, information_value."""
        names = self.getInputCols()
        rows = []
        for name, lows, highs, shares in zip(
            names, self.getOrDefault(self.low), self.getOrDefault(self.high), self.shares(), strict=True
        ):
            held = [(i, int(n), int(m), a, b) for i, (n, m, (a, b)) in enumerate(zip(lows, highs, shares, strict=True)) if n + m]
            value = sum((a - b) * math.log(a / b) for *_, a, b in held)
            rows += [(name, i, n, m, math.log(a / b), value) for i, n, m, a, b in held]
        kinds = "feature string, bin int, low_risk long, high_risk long, woe double, information_value double"
        limits = bin_limits(df.sparkSession, dict(zip(names, self.getOrDefault(self.edges), strict=True)))
        return limits.join(df.sparkSession.createDataFrame(rows, kinds), ["feature", "bin"])


class WeightOfEvidence(Estimator, _HasColumns, _Persist):
    """Learns decile bins and how many low-risk and high-risk rows each one holds."""

    @keyword_only
    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, df: DataFrame) -> WeightOfEvidenceModel:
        columns = self.getInputCols()
        edges = decile_edges(df, columns)
        counts = {c: ([0.0] * (len(cuts) + 2), [0.0] * (len(cuts) + 2)) for c, cuts in edges.items()}
        # At most 22 counts a column.
        for row in binned(df, edges, [LABEL]).groupBy("feature", "bin", LABEL).count().collect():
            counts[row["feature"]][row[LABEL]][row["bin"]] = float(row["count"])
        model = WeightOfEvidenceModel()
        model._set(
            inputCols=columns,
            edges=[edges[c] for c in columns],
            low=[counts[c][0] for c in columns],
            high=[counts[c][1] for c in columns],
        )
        return model


def fit_scorecard(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    """Bins, weights of evidence and the logistic model on them, learnt from labelled rows.

    The model has the penalty and the class weights of the logistic risk model.
    """
    train = training.weighted_training_rows(rows).cache()
    candidate = training.CANDIDATES["LogisticRegression"]
    weight = train.agg(F.sum(candidate.weight)).first()[0] or 1.0
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = Pipeline(stages=[WeightOfEvidence(inputCols=list(features)), assembler, candidate.estimator(weight)]).fit(train)
    train.unpersist()
    return model


def woe_scorecard(split: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """The scorecard of all labelled customers, with the quality that its train part reaches on the test part.

    `split` has the key, the features, the label and `split` (train or test). Returns one row for each feature
    and bin with customers: feature, bin, lower, upper, low_risk, high_risk, woe, information_value, coefficient
    (of the feature in the logistic model) and test_auc (4 places). Customers of both labels are needed.
    """
    scorecard = fit_scorecard(split.drop("split"), features)
    tested = training.score(fit_scorecard(split.where("split = 'train'").drop("split"), features), split.where("split = 'test'"))
    tested = tested.select(F.lit("scorecard").alias("model_name"), F.col(LABEL).alias("label"), F.col("risk_probability").alias("probability"))
    auc = evaluation.roc_auc(tested).select(round_half_even("roc_auc", 4)).first()
    weights = [(f, float(w)) for f, w in zip(features, scorecard.stages[-1].coefficients, strict=True)]
    weights = split.sparkSession.createDataFrame(weights, "feature string, coefficient double")
    evidence = scorecard.stages[0].evidence(split).join(weights, "feature")
    return evidence.withColumn("test_auc", F.lit(auc and auc[0]).cast("double")).orderBy("feature", "bin")
