import json

from riskloom.operators import validation
from riskloom.plans.scoring import validated_requests

# A complete, valid scoring record, made up for the tests.
VALID = {
    "TotalTransactions": 37, "UniqueBatches": 35, "TotalAmount": 128400.0, "AvgAmount": 3470.25, "StdAmount": 2215.5,
    "MaxAmount": 15200.0, "MinAmount": -900.0, "MedianAmount": 2750.0, "TotalValue": 131250.0, "AvgValue": 3547.5,
    "MaxValue": 15250.0, "UniqueProducts": 6, "UniqueCategories": 4, "UniqueProviders": 3, "UniqueChannels": 1,
    "FraudCount": 1, "PositiveCount": 31, "NegativeCount": 6, "FraudRate": 0.027, "PositiveAmountRatio": 0.8378,
    "TenureDays": 81, "TransactionVelocity": 0.4568, "Recency": 9, "Frequency": 37, "Monetary": 133500.0,
}


def _with(**changes):
    rec = dict(VALID)
    for k, v in changes.items():
        if v is _DROP:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec)


_DROP = object()


def _requests(spark, bodies):
    rows = [(i + 1, None, f"C{i}", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, customer_id string, body string")


def _verdicts(spark, bodies):
    return {r.request_id: r for r in validated_requests(_requests(spark, bodies)).collect()}


def test_valid_record_and_the_four_rejections(spark):
    v = _verdicts(
        spark,
        [_with(), _with(Recency=_DROP), _with(TotalTransactions="not-a-number"), _with(FraudRate=-0.5), _with(FraudRate=1.5)],
    )
    assert v[1].is_valid and v[1].errors == [] and v[1].Recency == VALID["Recency"] and v[1].TotalTransactions == VALID["TotalTransactions"]
    assert v[2].errors == ["Recency"] and v[2].Recency is None and v[2].TotalAmount is None
    assert v[3].errors == ["TotalTransactions"]
    assert v[4].errors == ["FraudRate"]
    assert v[5].errors == ["FraudRate"]


def test_lax_types_defaults_and_bad_bodies(spark):
    v = _verdicts(
        spark,
        [
            _with(Frequency="3.0", Recency="7", UniqueBatches=4.0, FraudCount=True),
            _with(Frequency=3.7),
            _with(Frequency=None),
            _with(StdAmount=_DROP, FraudCount=_DROP, FraudRate=_DROP),
            _with(StdAmount=None),
            _with(extra_key=1, recency=3),
            json.dumps(VALID)[:-10],
            "",
            None,
            "[1, 2]",
            _with(UniqueProducts=0, TenureDays=-3),
        ],
    )
    assert v[1].is_valid and (v[1].Frequency, v[1].Recency, v[1].UniqueBatches, v[1].FraudCount) == (3, 7, 4, 1)
    assert v[2].errors == ["Frequency"]
    assert v[3].errors == ["Frequency"]
    assert v[4].is_valid and (v[4].StdAmount, v[4].FraudCount, v[4].FraudRate) == (0.0, 0, 0.0)
    assert v[5].errors == ["StdAmount"]
    assert v[6].is_valid
    for i in (7, 8, 9, 10):
        assert v[i].errors == ["body"] and not v[i].is_valid
    assert v[11].errors == ["TenureDays", "UniqueProducts"]


def test_record_parts_tell_absent_null_and_extra_apart(spark):
    df = _requests(spark, [_with(Recency=_DROP, Frequency=None, recency=3), "not json"])
    rows = {r.request_id: r for r in validation.request_records(df).collect()}
    assert rows[1].is_object and rows[1].absent == ["Recency"] and rows[1].nulls == ["Frequency"] and rows[1].extra == ["recency"]
    assert not rows[2].is_object and rows[2].absent is None


def test_rejection_reasons_count_each_request_once(spark):
    df = _requests(spark, [_with(Recency=_DROP, FraudRate=2.0), _with(FraudRate=-1.0), "", _with()])
    reasons = {r.reason: r.requests for r in validation.rejection_reasons(validated_requests(df)).collect()}
    assert reasons == {"FraudRate": 2, "Recency": 1, "body": 1}


def test_typed_feature_table_rules(spark):
    from riskloom.schema import MODEL_FEATURES

    good = [VALID[c] for c in MODEL_FEATURES]
    bad = list(good)
    bad[MODEL_FEATURES.index("StdAmount")] = None  # absent optional: fine
    worse = list(good)
    worse[MODEL_FEATURES.index("Monetary")] = None
    worse[MODEL_FEATURES.index("FraudRate")] = 1.5
    schema = "CustomerId string, " + ", ".join(f"{c} double" for c in MODEL_FEATURES)
    df = spark.createDataFrame([("a", *map(float, good)), ("b", *[None if x is None else float(x) for x in bad]),
                                ("c", *[None if x is None else float(x) for x in worse])], schema)
    out = {r.CustomerId: r for r in validation.validate_feature_table(df).collect()}
    assert out["a"].is_valid and out["b"].is_valid
    assert out["c"].errors == ["FraudRate", "Monetary"]


def test_text_behind_the_object_makes_a_body_invalid(spark):
    body = json.dumps(VALID)
    found = _verdicts(spark, [body, body + " trailing", body + "}", body + "," + body, " " + body + "\n"])
    assert [found[i].is_valid for i in range(1, 6)] == [True, False, False, False, True]


def test_whole_numbers_beyond_the_reach_of_doubles_stay_exact(spark):
    found = _verdicts(spark, [_with(Frequency=9007199254740993, Recency="9007199254740993"), _with(Frequency="4.0")])
    assert (found[1].Frequency, found[1].Recency, found[2].Frequency) == (9007199254740993, 9007199254740993, 4)


def test_the_last_value_of_a_repeated_key_counts(spark):
    body = json.dumps(VALID)
    found = _verdicts(spark, [body[:-1] + ', "Recency": 3, "odd": 1, "odd": 2}'])
    assert found[1].is_valid and found[1].Recency == 3
    requests = spark.createDataFrame([(1, body[:-1] + ', "odd": 1, "odd": 2}')], "request_id long, body string")
    record = validation.request_records(requests).first()
    assert record.is_object and record.extra == ["odd"]
