"""Why the logistic risk model decides as it does: each feature's term in the log-odds of high risk."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import training
from riskloom.schema import MODEL_FEATURES


def decision_reasons(model: PipelineModel, accepted: DataFrame) -> DataFrame:
    """One row for each accepted request and feature, the strongest reason for high risk first.

    `accepted` has request_id, customer_id and the model features. Returns request_id, customer_id, feature,
    value, contribution, reason_rank, baseline and risk_probability. A contribution is the feature's coefficient
    times its value as the model's own preparation scales it; baseline and contributions add up to the log-odds
    of `risk_probability`. A feature that the model doesn't use contributes 0. Each request is taken apart within
    its own row, so nothing is shuffled.
    """
    used = next(s for s in model.stages if isinstance(s, VectorAssembler)).getInputCols()
    logistic = next(s for s in model.stages if isinstance(s, LogisticRegressionModel))
    coefficients = dict(zip(used, map(float, logistic.coefficients), strict=True))
    # The model's preparation replaces the features, so their values travel beside them.
    given = F.struct(*[F.col(f).cast("double").alias(f) for f in MODEL_FEATURES]).alias("given")
    scored = training.score(model, accepted.select("request_id", "customer_id", *MODEL_FEATURES, given))
    terms = [
        F.struct(
            # Sorted by this, the largest contribution comes first; adding 0 makes one zero of both.
            (-(F.col(f) * coefficients[f]) + 0.0 if f in coefficients else F.lit(0.0)).alias("order"),
            F.lit(f).alias("feature"),
            F.col(f"given.{f}").alias("value"),
        )
        for f in MODEL_FEATURES
    ]
    ranked = scored.select("request_id", "customer_id", "risk_probability", F.posexplode(F.sort_array(F.array(*terms))).alias("place", "term"))
    return ranked.select(
        "request_id",
        "customer_id",
        "term.feature",
        "term.value",
        (-F.col("term.order") + 0.0).alias("contribution"),
        (F.col("place") + 1).alias("reason_rank"),
        F.lit(float(logistic.intercept)).alias("baseline"),
        "risk_probability",
    )
