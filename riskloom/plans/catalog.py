"""Runnable jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds one Parquet file per table (`transactions.parquet`, ...). Jobs that write
tables, models or stream checkpoints put them under the session's shared checkpoint folder
(see `riskloom.session.output_path`).
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import parse_time
from riskloom.operators import (
    binning,
    cutoffs,
    evaluation,
    explanations,
    features,
    profiling,
    sampling,
    scorecard,
    segment_count,
    segmentation,
    training,
    validation,
)
from riskloom.operators import preprocessing as pre
from riskloom.operators.training import select_model_columns
from riskloom.plans import jobs, reports, scoring
from riskloom.schema import CLUSTER, CUSTOMER_KEY, LABEL, MODEL_FEATURES
from riskloom.session import checkpoint_root, output_path, path_exists, use_utc
from riskloom.sources import csv_files
from riskloom.sources.tables import read_table, table_path
from riskloom.sources.transactions import load_transactions, read_transactions
from riskloom.streaming import jobs as streams
from riskloom.streaming.feature_store import CustomerFeatureStore


def transactions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_transactions(spark, table_path(data_dir, "transactions"))


def least_engaged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's 22 features and RFM, least engaged (longest since last seen) first."""
    return features.least_engaged_customers(transactions_of(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 behavioural features per customer."""
    return features.customer_features(transactions_of(spark, data_dir))


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer at the default snapshot."""
    return features.rfm(transactions_of(spark, data_dir))


def rfm_at_snapshot(spark: SparkSession, data_dir: str, snapshot_date: str = "2024-05-15") -> DataFrame:
    """Recency, frequency and monetary value per customer at a caller's snapshot date."""
    return features.rfm(transactions_of(spark, data_dir), snapshot=features.snapshot_at(snapshot_date))


# ---------------------------------------------------------------- exploratory profile


def raw_transactions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_transactions(spark, table_path(data_dir, "transactions"))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the transaction table: one row per column with its type and the table's size."""
    return profiling.table_overview(raw_transactions_of(spark, data_dir))


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction columns against the data dictionary."""
    return profiling.column_catalog(raw_transactions_of(spark, data_dir), read_table(spark, data_dir, "column_dictionary"))


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest transaction time and the whole days between."""
    return profiling.time_span(transactions_of(spark, data_dir))


def portfolio_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, transactions, activity per customer, fraud, debits and credits."""
    return profiling.portfolio_facts(transactions_of(spark, data_dir))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of Amount and Value."""
    return profiling.describe(transactions_of(spark, data_dir))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of Amount and Value with sketch quartiles."""
    return profiling.approx_describe(transactions_of(spark, data_dir))


def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness of Amount and Value with a shape label."""
    return profiling.skew_profile(transactions_of(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty-bin histograms of amount, positive amount, its logarithm and value."""
    return profiling.amount_histogram(transactions_of(spark, data_dir))


def customer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin histograms of transactions and spend per customer, with medians."""
    return profiling.customer_histogram(transactions_of(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the four categorical columns."""
    return profiling.value_counts(transactions_of(spark, data_dir))


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of each text column."""
    return profiling.cardinality(raw_transactions_of(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of each text column."""
    return profiling.approx_cardinality(raw_transactions_of(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns."""
    return profiling.correlation_matrix(transactions_of(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric column's correlation with the fraud flag."""
    return profiling.target_correlation(transactions_of(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value count and share per column."""
    return profiling.missing_values(raw_transactions_of(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences and outliers of Amount and Value."""
    return profiling.iqr_outliers(transactions_of(spark, data_dir))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of Amount and Value."""
    return profiling.box_summary(transactions_of(spark, data_dir))


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile's per-customer activity table."""
    return profiling.customer_stats(transactions_of(spark, data_dir))


def fraud_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraudulent against legitimate transactions."""
    return profiling.fraud_comparison(transactions_of(spark, data_dir))


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per product category, riskiest first."""
    return profiling.fraud_rate_by_category(transactions_of(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five transactions by a stable order."""
    return profiling.preview(raw_transactions_of(spark, data_dir))


def approx_customer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch median amount per customer."""
    return profiling.approx_customer_medians(transactions_of(spark, data_dir))


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of Recency, Frequency and Monetary over customers."""
    r = features.rfm(transactions_of(spark, data_dir))
    return profiling.summary_stats(profiling.long_values(r, ["Recency", "Frequency", "Monetary"])).orderBy(
        profiling.column_order(["Recency", "Frequency", "Monetary"])
    )


# ---------------------------------------------------------------- fitted preprocessing


def labelled_customers_of(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "labelled_customers")


def _scaled(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    lc = labelled_customers_of(spark, data_dir)
    model = estimator(inputCols=MODEL_FEATURES).fit(lc)
    return model.transform(lc).select(CUSTOMER_KEY, *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing model features filled with the fitted medians, as doubles."""
    return _scaled(spark, data_dir, pre.MedianImputer)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features centred on the mean and divided by the population deviation."""
    return _scaled(spark, data_dir, pre.StandardScaler)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features rescaled to the fitted range."""
    return _scaled(spark, data_dir, pre.MinMaxScaler)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features centred on the median and divided by the interquartile range."""
    return _scaled(spark, data_dir, pre.RobustScaler)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ProductCategory and PricingStrategy filled with their most frequent values."""
    tx = raw_transactions_of(spark, data_dir).select("TransactionId", "ProductCategory", "PricingStrategy")
    model = pre.ModeImputer(inputCols=["ProductCategory", "PricingStrategy"]).fit(tx)
    return model.transform(tx)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per learned ChannelId and PricingStrategy category."""
    tx = raw_transactions_of(spark, data_dir).select("TransactionId", "ChannelId", "PricingStrategy")
    model = pre.OneHotEncoder(inputCols=["ChannelId", "PricingStrategy"], dropInputs=True).fit(tx)
    return model.transform(tx)


def preprocess(spark: SparkSession, data_dir: str, scaling: str = "standard") -> DataFrame:
    """Imputed and scaled Amount and Value, then imputed one-hot ChannelId and PricingStrategy."""
    tx = transactions_of(spark, data_dir)
    model = pre.fit_preprocessing(tx, ["Amount", "Value"], ["ChannelId", "PricingStrategy"], scaling, passengers=["TransactionId"])
    return model.transform(tx)


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table without its constant columns."""
    tx = raw_transactions_of(spark, data_dir)
    return pre.DropConstantColumns().fit(tx).transform(tx)


def signed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value replaced by their sign-preserving logarithm."""
    return pre.SignedLog(inputCols=["Amount", "Value"]).transform(raw_transactions_of(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its hour, day, month, year, weekday and weekend flag."""
    return features.time_features(raw_transactions_of(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's time text and its parsed UTC instant."""
    tx = raw_transactions_of(spark, data_dir)
    return tx.select("TransactionId", "TransactionStartTime", parse_time("TransactionStartTime").alias("TransactionTime"))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled customers as key, the 25 ordered model features and the label."""
    return select_model_columns(labelled_customers_of(spark, data_dir))


# ---------------------------------------------------------------- labels, splits and weights


def _out(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of one job over one data folder, under the shared checkpoint folder."""
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:10]
    return output_path(spark, job, tag)


def _fresh(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new folder for one run of a streaming job: the run reads its whole input from the
    start. (Restarting a stream means calling the streaming job again with the same folder.)"""
    return posixpath.join(_out(spark, job, data_dir), f"run-{uuid.uuid4().hex[:12]}")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share of each risk label."""
    lc = labelled_customers_of(spark, data_dir).where(F.col(LABEL).isNotNull())
    counts = lc.groupBy(LABEL).agg(F.count(F.lit(1)).alias("customers"))
    total = counts.agg(F.sum("customers")).scalar()
    return counts.select(LABEL, "customers", (F.col("customers") / total).alias("share")).orderBy(LABEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, exact 80/20 split of the labelled customers, stratified by label."""
    lc = labelled_customers_of(spark, data_dir).select(CUSTOMER_KEY, LABEL)
    return sampling.stratified_split(lc, LABEL, CUSTOMER_KEY, 0.2, 42).select(CUSTOMER_KEY, LABEL, "split")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares inside the train and test splits."""
    return sampling.split_balance(stratified_split(spark, data_dir), LABEL)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and boosting class weights of the labelled customers."""
    return training.class_weights(labelled_customers_of(spark, data_dir))


# ---------------------------------------------------------------- evaluation of stored scores


def test_scores_of(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "test_scores")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and class-1 ratios of each model's hold-out scores."""
    return evaluation.binary_metrics(test_scores_of(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each model's hold-out scores."""
    return evaluation.roc_auc(test_scores_of(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support of each model."""
    return evaluation.classification_report(test_scores_of(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate models compared on five hold-out metrics, best AUC first."""
    return evaluation.model_leaderboard(test_scores_of(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning model: highest rounded AUC, first trained on a tie."""
    return evaluation.best_model(test_scores_of(spark, data_dir))


def cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every possible cutoff of each model would approve and refuse."""
    return cutoffs.cutoff_table(test_scores_of(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores turned into the share of high-risk customers they stand for."""
    return cutoffs.calibrate_scores(test_scores_of(spark, data_dir))


def risk_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk decision records of the stored scores."""
    ts = test_scores_of(spark, data_dir)
    out = evaluation.risk_decisions(ts, "probability", F.concat(F.col("model_name"), F.lit("_v1")))
    return out.select("score_id", F.col(CUSTOMER_KEY).alias("customer_id"), "model_name", "risk_probability", "is_high_risk", "risk_label", "model_version")


# ---------------------------------------------------------------- segmentation


def rfm_log_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM with log frequency and monetary value, robust-scaled for clustering."""
    return segmentation.rfm_log_scaled(features.rfm(transactions_of(spark, data_dir)))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means segments of the customers on scaled RFM (best of ten starts)."""
    checkpoint_root(spark)
    r = features.rfm(transactions_of(spark, data_dir)).checkpoint(eager=True)
    return segmentation.rfm_clusters(segmentation.rfm_log_scaled(r)).select(CUSTOMER_KEY, CLUSTER)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored segment: RFM means, log means and size."""
    return segmentation.cluster_profile(labelled_customers_of(spark, data_dir))


def riskiest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least engaged stored segment and its risk score."""
    return segmentation.riskiest_cluster(segmentation.cluster_profile(labelled_customers_of(spark, data_dir)))


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer labelled high-risk when in the riskiest stored segment."""
    lc = labelled_customers_of(spark, data_dir)
    risky = segmentation.riskiest_cluster(segmentation.cluster_profile(lc))
    return segmentation.risk_labels(lc.select(CUSTOMER_KEY, CLUSTER), risky)


def labelled_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments and proxy risk label per customer, from raw transactions."""
    use_utc(spark)
    return jobs.labelled_rfm(spark, table_path(data_dir, "transactions"))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, risk score and riskiest flag of the segments built from raw transactions."""
    use_utc(spark)
    labelled = jobs.labelled_rfm(spark, table_path(data_dir, "transactions"))
    return segmentation.segment_scores(segmentation.cluster_profile(labelled))


# ---------------------------------------------------------------- whole jobs


def segment_count_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well two to six customer segments fit, and what that number does to the high-risk label."""
    checkpoint_root(spark)
    return segment_count.segment_count_study(rfm(spark, data_dir).checkpoint())


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions written as the typed transaction table."""
    use_utc(spark)
    return jobs.ingest_transactions(spark, table_path(data_dir, "transactions"), _out(spark, "typed_transactions", data_dir))


def reconcile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivered transactions reduced to one row each; contradictory ones are set aside."""
    return jobs.reconcile_transactions(raw_transactions_of(spark, data_dir), _out(spark, "reconciled", data_dir))


def process_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions to the written customer feature table."""
    use_utc(spark)
    return jobs.process_raw_data(spark, table_path(data_dir, "transactions"), _out(spark, "customer_features", data_dir))


def feature_transformer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted feature pipeline, saved, reloaded and applied."""
    use_utc(spark)
    return jobs.fit_feature_transformer(spark, table_path(data_dir, "transactions"), _out(spark, "feature_pipeline", data_dir))


def build_final_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions to the written 28-column labelled customer dataset."""
    use_utc(spark)
    return jobs.build_final_dataset(spark, table_path(data_dir, "transactions"), _out(spark, "final_dataset", data_dir))


def train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, compare and keep the best of the three risk models."""
    return jobs.train_and_select(spark, labelled_customers_of(spark, data_dir), _out(spark, "models", data_dir))


def _train(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return jobs.train_one(spark, labelled_customers_of(spark, data_dir), name, _out(spark, "candidates", data_dir))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic-regression risk model and its hold-out metrics."""
    return _train(spark, data_dir, "LogisticRegression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The random-forest risk model and its hold-out metrics."""
    return _train(spark, data_dir, "RandomForest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted-trees risk model and its hold-out metrics."""
    return _train(spark, data_dir, "BoostedTrees")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best model scores every customer identically before and after save and reload."""
    return jobs.model_roundtrip(spark, labelled_customers_of(spark, data_dir), _out(spark, "roundtrip", data_dir))


def saved_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where `train_and_select` keeps the best model for this data folder; trains it when absent."""
    out = _out(spark, "models", data_dir)
    path = posixpath.join(out, "model")
    if not path_exists(spark, path):
        train_and_select(spark, data_dir).collect()
    return path


def revalidate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the saved best model still hold for the customers of the current transactions?"""
    model = jobs.load_model(saved_model_path(spark, data_dir))
    current = jobs.build_final_dataset(
        spark, table_path(data_dir, "transactions"), posixpath.join(_out(spark, "revalidation", data_dir), "dataset")
    )
    return jobs.revalidate_model(model, labelled_customers_of(spark, data_dir), current)


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each risk model is with and without the features that its label was made from."""
    return jobs.leakage_report(spark, labelled_customers_of(spark, data_dir), _out(spark, "leakage", data_dir))


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled customer scored with the saved best model."""
    model = jobs.load_model(saved_model_path(spark, data_dir))
    return jobs.score_batch(model, labelled_customers_of(spark, data_dir))


# ---------------------------------------------------------------- scoring requests


def score_requests_of(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "score_requests")


def parse_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request body as a record: object or not, and its absent, null and unknown fields."""
    return validation.request_records(score_requests_of(spark, data_dir)).dropDuplicates(["request_id"])


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict, reasons and typed features of each distinct scoring request.

    Rejected requests are also written to a quarantine table with their errors."""
    out = _out(spark, "validation", data_dir)
    # Written first, so that the quarantine and the result are read from one validation.
    validated = jobs.write_and_reload(scoring.validated_requests(score_requests_of(spark, data_dir)), posixpath.join(out, "verdicts"))
    scoring.quarantine(validated).write.mode("overwrite").parquet(posixpath.join(out, "quarantine"))
    return validated.drop("received_at", "body")


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring record rules applied to the typed labelled customer table."""
    return validation.validate_feature_table(labelled_customers_of(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests each rule rejects."""
    return validation.rejection_reasons(scoring.validated_requests(score_requests_of(spark, data_dir)))


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score and decide the scoring requests with the saved best model."""
    model = jobs.load_model(saved_model_path(spark, data_dir))
    out = _out(spark, "request_batch", data_dir)
    return scoring.score_request_batch(
        model, score_requests_of(spark, data_dir), posixpath.join(out, "decisions"), posixpath.join(out, "quarantine")
    )


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring requests read as a stream, validated, scored and decided."""
    model = jobs.load_model(saved_model_path(spark, data_dir))
    use_utc(spark)
    root = _fresh(spark, "request_stream", data_dir)
    return streams.score_stream(spark, model, table_path(data_dir, "score_requests"), root)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the accepted scoring requests have moved away from the customers that the models learnt from."""
    trained = labelled_customers_of(spark, data_dir).where(F.col(LABEL).isNotNull())
    requested = scoring.validated_requests(score_requests_of(spark, data_dir)).where("is_valid")
    return binning.distribution_drift(trained, requested, MODEL_FEATURES)


def woe_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature in bins with their weight of evidence, and the logistic model built on them."""
    checkpoint_root(spark)
    return scorecard.woe_scorecard(training.labelled_split(labelled_customers_of(spark, data_dir)).checkpoint())


def decision_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature of an accepted request moves it towards or away from high risk."""
    path = posixpath.join(_out(spark, "candidates", data_dir), "LogisticRegression")
    if not path_exists(spark, path):
        train_logistic(spark, data_dir).collect()
    accepted = scoring.validated_requests(score_requests_of(spark, data_dir)).where("is_valid")
    return explanations.decision_reasons(jobs.load_model(path), accepted)


# ---------------------------------------------------------------- incremental features


def customer_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features kept current while transactions arrive as a stream."""
    use_utc(spark)
    root = _fresh(spark, "feature_stream", data_dir)
    return streams.customer_features_stream(spark, table_path(data_dir, "transactions"), root).table()


def customer_features_upsert(spark: SparkSession, data_dir: str, cutoff: str = "2024-04-15T00:00:00Z") -> DataFrame:
    """Features of transactions before the cutoff, then the rest merged in by customer."""
    tx = transactions_of(spark, data_dir)
    cut = F.to_timestamp(F.lit(cutoff))
    first = tx.where(F.col("TransactionTime") < cut)
    second = tx.where(~(F.col("TransactionTime") < cut) | F.col("TransactionTime").isNull())
    store = CustomerFeatureStore(spark, _fresh(spark, "feature_upsert", data_dir))
    store.apply(first, "first")
    store.apply(second, "second")
    store.apply(second, "second")
    return store.table()


# ---------------------------------------------------------------- files and reports


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions written as a headed CSV folder and read back with the declared schema."""
    tx = raw_transactions_of(spark, data_dir)
    path = _out(spark, "transactions_csv", data_dir)
    csv_files.write_csv(tx, path, compression="gzip")
    return csv_files.read_csv(spark, path)


def retrain_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions exported as CSV, and from that export to trained models and scored customers."""
    out = _out(spark, "retrained", data_dir)
    csv_files.write_csv(raw_transactions_of(spark, data_dir), posixpath.join(out, "export"), compression="gzip")
    return jobs.retrain_from_export(spark, posixpath.join(out, "export"), out)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every section of the exploratory profile, written; returns the list of sections."""
    tx = transactions_of(spark, data_dir)
    raw = raw_transactions_of(spark, data_dir)
    dictionary = read_table(spark, data_dir, "column_dictionary")
    return reports.eda_report(raw, tx, dictionary, _out(spark, "eda_report", data_dir))
