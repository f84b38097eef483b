"""Jobs compared row by row with their SQL statements, on the small and the odd tables."""

import pytest

from riskloom.plans import catalog
from riskloom.sql_statements import sql_text
from tests.oracle import assert_same

# (job, key columns used to line rows up; None compares the job's own row order)
CASES = [
    ("time_features", ["TransactionId", "BatchId", "CustomerId", "TransactionStartTime", "Amount"]),
    ("parse_timestamps", ["TransactionId", "TransactionStartTime"]),
    ("ingest_transactions", ["TransactionId", "BatchId", "CustomerId", "TransactionStartTime", "Amount"]),
    ("signed_log", ["TransactionId", "BatchId", "CustomerId", "TransactionStartTime", "Amount"]),
    ("select_features", ["CustomerId"]),
    ("class_balance", None),
    ("impute_median", ["CustomerId"]),
    ("standard_scale", ["CustomerId"]),
    ("minmax_scale", ["CustomerId"]),
    ("robust_scale", ["CustomerId"]),
    ("impute_mode", ["TransactionId", "ProductCategory", "PricingStrategy"]),
    ("one_hot", ["TransactionId", "ChannelId_1", "ChannelId_2", "ChannelId_3", "ChannelId_5", "PricingStrategy_0", "PricingStrategy_1", "PricingStrategy_2", "PricingStrategy_4"]),
    ("preprocess", ["TransactionId", "Amount", "Value", "ChannelId_1", "ChannelId_2", "ChannelId_3", "PricingStrategy_0", "PricingStrategy_1", "PricingStrategy_2"]),
    ("stratified_split", ["CustomerId"]),
    ("split_balance", None),
    ("class_weights", None),
    ("binary_metrics", ["model_name"]),
    ("roc_auc", ["model_name"]),
    ("classification_report", ["model_name", "row_name"]),
    ("model_leaderboard", None),
    ("best_model", None),
    ("cutoff_table", ["model_name", "cutoff"]),
    ("calibrate_scores", ["score_id"]),
    ("reconcile_transactions", ["TransactionId", "BatchId", "CustomerId", "TransactionStartTime", "Amount"]),
    ("risk_decisions", ["score_id"]),
    ("rfm_log_scaled", ["CustomerId"]),
    ("cluster_profile", None),
    ("riskiest_cluster", None),
    ("risk_labels", ["CustomerId"]),
    ("validate_feature_table", ["CustomerId"]),
    ("parse_request_records", ["request_id"]),
    ("validate_features", ["request_id"]),
    ("rejection_reasons", None),
    ("score_drift", ["feature", "bin"]),
    ("csv_roundtrip", ["TransactionId", "BatchId", "CustomerId", "TransactionStartTime", "Amount", "Value"]),
]

WRITE_JOBS = ["process_raw_data", "feature_transformer", "customer_features_stream", "customer_features_upsert"]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_small, odd_dir, name, keys):
    for d in (sf_small, odd_dir):
        out = getattr(catalog, name)(spark, d)
        assert_same(out, sql_text(name), d, keys=keys, ordered=keys is None)


@pytest.mark.parametrize("name", ["validate_features", "rejection_reasons", "parse_request_records"])
def test_request_jobs_match_sql_at_larger_scale(spark, sf_mid, name):
    out = getattr(catalog, name)(spark, sf_mid)
    assert_same(out, sql_text(name), sf_mid, keys=["request_id"] if name != "rejection_reasons" else None,
                ordered=name == "rejection_reasons")
