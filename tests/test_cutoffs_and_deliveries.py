from riskloom.operators import cutoffs, segment_count
from riskloom.plans import jobs
from tests.builders import transactions


def test_scores_are_pooled_where_risk_falls(spark):
    # Made up: zero of either sign is one score, and one row has no score.
    rows = [(1, "m", 1, -0.0), (2, "m", 0, 0.0), (3, "m", 0, 0.2), (4, "m", 1, 0.9), (5, "m", 0, 0.95), (6, "m", 1, 1.0), (7, "m", 1, None), (8, "n", 0, 0.3)]
    scores = spark.createDataFrame(rows, "score_id long, model_name string, label int, probability double").repartition(5)
    found = {r.score_id: r.calibrated_probability for r in cutoffs.calibrate_scores(scores).collect()}
    assert found == {1: 1 / 3, 2: 1 / 3, 3: 1 / 3, 4: 0.5, 5: 0.5, 6: 1.0, 7: None, 8: 0.0}
    table = {(r.model_name, r.cutoff): r for r in cutoffs.cutoff_table(scores).collect()}
    assert sorted(table) == [("m", 0.0), ("m", 0.2), ("m", 0.5), ("m", 0.9), ("m", 0.95), ("m", 1.0), ("n", 0.3), ("n", 0.5)]
    half = table["m", 0.5]
    assert (half.approved, half.refused, half.approved_high_risk, half.refused_high_risk) == (3, 3, 1, 2)
    assert (half.approval_rate, half.bad_rate, half.separation) == (0.5, 1 / 3, 2 / 3 - 1 / 3)
    assert table["m", 0.0].approved == 0 and table["m", 0.0].bad_rate is None and table["n", 0.5].separation is None


def test_contradictory_deliveries_are_set_aside(spark, tmp_path):
    nan = float("nan")
    # Made up: agreeing copies, a null against a value, a difference in case, and copies without an id.
    rows = [("a", "x", nan), ("a", "x", None), ("b", "x", -0.0), ("b", "x", 0.0), ("c", None, 1.0), ("c", "x", 1.0), ("c", "x", 1.0)]
    rows += [("d", "x", 1.0), ("d", "X", 1.0), (None, "x", 2.0), (None, "x", 2.0), ("e", None, 3.0)]
    given = spark.createDataFrame(rows, "TransactionId string, BatchId string, Amount double").repartition(4)
    kept = jobs.reconcile_transactions(given, str(tmp_path / "one"))
    found = sorted((r.TransactionId or "", r.BatchId or "", r.Amount, r.deliveries) for r in kept.where("Amount is not null").collect())
    assert found == [("", "x", 2.0, 1), ("", "x", 2.0, 1), ("b", "x", 0.0, 2), ("e", "", 3.0, 1)]
    assert kept.where("Amount is null").first()[:] == ("a", "x", None, 2) and kept.count() == 5
    aside = spark.read.parquet(str(tmp_path / "one" / "quarantine"))
    assert sorted(r.TransactionId for r in aside.collect()) == ["c", "c", "c", "d", "d"]
    again = jobs.reconcile_transactions(kept.drop("deliveries"), str(tmp_path / "two"))
    assert again.drop("deliveries").exceptAll(kept.drop("deliveries")).isEmpty() and again.count() == kept.count()


def test_three_clear_segments_fit_best_as_three(spark):
    # Made up: three tight groups of customers, the last one long unseen.
    groups = [(2, 50, 1e6), (40, 8, 1e4), (90, 1, 10.0)]
    rows = [(f"c{g}-{i}", r + i % 3, f + i % 2, m + i) for g, (r, f, m) in enumerate(groups) for i in range(20)]
    rfm = spark.createDataFrame(rows, "CustomerId string, Recency long, Frequency long, Monetary double")
    study = {r.clusters: r for r in segment_count.segment_count_study(rfm, starts=3).collect()}
    assert sorted(study) == [2, 3, 4, 5, 6] and study[3].same_label == 1 and study[3].high_risk == 20
    assert max(study, key=lambda k: study[k].silhouette) == 3 and study[3].silhouette > 0.9
    assert all(study[k].cost >= study[k + 1].cost for k in (2, 3, 4, 5))


def test_only_transactions_in_several_rows_are_compared(spark):
    given = transactions(spark, [dict(TransactionId=t) for t in ("a", "b", "b", None, None)])
    assert [r[0] for r in jobs.repeated_ids(given).collect()] == ["b"]
