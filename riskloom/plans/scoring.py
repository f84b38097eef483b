"""Validate, score and decide scoring requests, in batch.

The saved model is loaded once, before any request is read; a missing model fails the job.
Accepted records are scored by the whole saved pipeline (imputation, scaling, classifier);
rejected ones go to a quarantine table with their reasons.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import evaluation, training, validation
from riskloom.schema import MODEL_FEATURES

DECISION_COLUMNS = ["request_id", "customer_id", "risk_probability", "is_high_risk", "risk_label", "model_version"]
QUARANTINE_COLUMNS = ["request_id", "received_at", "customer_id", "body", "errors"]


def validated_requests(requests: DataFrame) -> DataFrame:
    """One verdict per distinct request_id (re-delivered copies are identical).

    Records are validated first and de-duplicated after: the de-duplicating aggregate keeps
    later filters (such as "rejected only") from being pushed into the validation itself.
    """
    checked = validation.validate_records(requests, keep=["request_id", "received_at", "customer_id", "body"])
    return checked.dropDuplicates(["request_id"])


def decide(model: PipelineModel, validated: DataFrame) -> DataFrame:
    """Risk decisions of the accepted records: probability (4 places), flag at >= 0.5, label, version."""
    accepted = validated.where(F.col("is_valid")).select("request_id", "customer_id", *MODEL_FEATURES)
    scored = training.score(model, accepted)
    return evaluation.risk_decisions(scored, "risk_probability").select(*DECISION_COLUMNS)


def quarantine(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("is_valid")).select(*QUARANTINE_COLUMNS)


def score_request_batch(model: PipelineModel, requests: DataFrame, decisions_path: str, quarantine_path: str) -> DataFrame:
    """Writes decisions and quarantined rejects (overwriting) and returns the decisions."""
    v = validated_requests(requests).persist()
    quarantine(v).write.mode("overwrite").parquet(quarantine_path)
    decide(model, v).write.mode("overwrite").parquet(decisions_path)
    v.unpersist()
    return requests.sparkSession.read.parquet(decisions_path)
