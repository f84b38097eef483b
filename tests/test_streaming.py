import os
import tempfile

from riskloom.operators import features
from riskloom.sources.transactions import load_transactions, read_transactions
from riskloom.streaming import feature_store
from riskloom.streaming import jobs as streams
from riskloom.streaming.feature_store import CustomerFeatureStore
from tests.builders import AGGREGATION_ROWS, typed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _same(got, want):
    """Equal rows; floats within 1e-12 relative, since Spark accumulates the sample
    deviation in row order and a different split of the rows can change its last bit."""
    import pytest

    g, w = _rows(got), _rows(want)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x == (pytest.approx(y, rel=1e-12) if isinstance(y, float) else y), (a, b)


def test_stream_restart_neither_loses_nor_double_counts(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="riskloom-stream-")
    src = os.path.join(root, "in")
    raw = read_transactions(spark, f"{odd_dir}/transactions.parquet")
    raw.repartition(4).write.parquet(src)
    store_root = os.path.join(root, "state")
    # first run stops after one file, the restart reads the rest
    streams.customer_features_stream(spark, src, store_root, max_files_per_trigger=1, trigger={"once": True})
    store = streams.customer_features_stream(spark, src, store_root, max_files_per_trigger=1)
    want = features.customer_features(load_transactions(spark, f"{odd_dir}/transactions.parquet"))
    _same(store.table(), want)


def test_upsert_of_a_second_batch_and_its_replay(spark, odd_dir):
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="riskloom-upsert-")
    tx = load_transactions(spark, f"{odd_dir}/transactions.parquet")
    cut = F.to_timestamp(F.lit("2024-04-15T00:00:00Z"))
    first = tx.where(F.col("TransactionTime") < cut)
    second = tx.where(~(F.col("TransactionTime") < cut) | F.col("TransactionTime").isNull())
    store = CustomerFeatureStore(spark, root, buckets=4)
    store.apply(first, "first")
    _same(store.table(), features.customer_features(first))
    store.apply(second, "second")
    merged = _rows(store.table())
    _same(store.table(), features.customer_features(tx))
    store.apply(second, "second")
    assert _rows(store.table()) == merged


def test_a_stop_at_any_step_of_a_batch_changes_nothing_until_it_is_done_again(spark, odd_dir, monkeypatch):
    import pytest
    from pyspark.sql import functions as F

    from riskloom.streaming import feature_store

    def stop(*_):
        raise InterruptedError

    tx = load_transactions(spark, f"{odd_dir}/transactions.parquet")
    early = F.coalesce(F.col("TransactionTime") < F.to_timestamp(F.lit("2024-04-15T00:00:00Z")), F.lit(False))
    store = CustomerFeatureStore(spark, tempfile.mkdtemp(prefix="riskloom-stop-"), buckets=3)
    store.apply(tx.where(early), "first")
    before = _rows(store.table())
    for place, name in ((feature_store, "customer_features"), (CustomerFeatureStore, "_mark_applied")):
        with monkeypatch.context() as patched:
            patched.setattr(place, name, stop)
            with pytest.raises(InterruptedError):
                store.apply(tx.where(~early), "second")
        assert _rows(store.table()) == before
    store.apply(tx.where(~early), "second")
    _same(store.table(), features.customer_features(tx))


def test_stream_scoring_equals_batch_scoring(spark, odd_dir, sf_small):
    from riskloom.operators import training
    from riskloom.plans.scoring import score_request_batch
    from riskloom.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="riskloom-score-")
    split = training.labelled_split(read_table(spark, sf_small, "labelled_customers"))
    model = training.fit_candidate(split, "RandomForest")
    requests = read_table(spark, odd_dir, "score_requests")
    batch = score_request_batch(model, requests, os.path.join(root, "decisions"), os.path.join(root, "quarantine"))
    src = os.path.join(root, "in")
    requests.repartition(3).write.parquet(src)
    state = os.path.join(root, "stream")
    streams.score_stream(spark, model, src, state, max_files_per_trigger=1, trigger={"once": True})
    stream = streams.score_stream(spark, model, src, state, max_files_per_trigger=1)
    assert _rows(stream.select(*batch.columns)) == _rows(batch)


def test_the_ledger_keeps_only_what_features_derive_from(spark, tmp_path):
    store = CustomerFeatureStore(spark, str(tmp_path), buckets=1, write_splits=1)
    store.apply(typed(spark, AGGREGATION_ROWS), "one")
    kept = set(spark.read.parquet(store.ledger_path).columns)
    assert "BatchId" in kept and not kept & {"AccountId", "SubscriptionId", "TransactionStartTime"}


def test_the_first_batch_is_aggregated_without_a_join(spark, monkeypatch, tmp_path):
    seen = []
    usual = feature_store.customer_features

    def customer_features(rows):
        seen.append("Join" in rows._jdf.queryExecution().optimizedPlan().toString())
        return usual(rows)

    monkeypatch.setattr(feature_store, "customer_features", customer_features)
    store = feature_store.CustomerFeatureStore(spark, str(tmp_path))
    batch = typed(spark, AGGREGATION_ROWS)
    store.apply(batch, "first")
    store.apply(batch, "second")
    assert seen == [False, True]
