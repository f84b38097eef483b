"""Request validation checked against a plain-Python implementation of the same rules."""

import json
import math
import re

import pytest

from riskloom.operators.validation import BOUNDS, DEFAULTS
from riskloom.plans.scoring import validated_requests
from riskloom.schema import INTEGER_FEATURES, MODEL_FEATURES
from riskloom.sources.tables import read_table

NUMERIC = re.compile(r"^[ \t\n\r\f\v]*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))[ \t\n\r\f\v]*$")


def python_verdict(body):
    """(errors, values) of one request body under the scoring record rules."""
    if body is None or body == "":
        return ["body"], None
    try:
        obj = json.loads(body)
    except ValueError:
        return ["body"], None
    if not isinstance(obj, dict):
        return ["body"], None
    errors, values = [], {}
    for name in MODEL_FEATURES:
        if name not in obj:
            if name in DEFAULTS:
                values[name] = float(DEFAULTS[name])
                continue
            errors.append(name)
            continue
        v = obj[name]
        if isinstance(v, bool):
            x = 1.0 if v else 0.0
        elif isinstance(v, (int, float)):
            x = float(v)
        elif isinstance(v, str) and NUMERIC.match(v):
            x = float(v.strip())
        else:
            errors.append(name)
            continue
        ok = True
        if name in INTEGER_FEATURES and (math.isnan(x) or math.isinf(x) or x != math.floor(x)):
            ok = False
        lo, hi = BOUNDS[name]
        if (lo is not None or hi is not None) and math.isnan(x):
            ok = False
        if lo is not None and not x >= lo:
            ok = False
        if hi is not None and not x <= hi:
            ok = False
        if ok:
            values[name] = x
        else:
            errors.append(name)
    return sorted(errors), values


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_spark_verdicts_equal_python_verdicts(spark, which):
    import os

    from tests.conftest import data_root

    d = os.path.join(data_root(), which)
    requests = read_table(spark, d, "score_requests")
    bodies = {r.request_id: r.body for r in requests.select("request_id", "body").collect()}
    got = {r.request_id: r for r in validated_requests(requests).collect()}
    assert set(got) == set(bodies)
    for rid, body in bodies.items():
        errors, values = python_verdict(body)
        row = got[rid]
        assert row.errors == errors, (rid, body, row.errors, errors)
        assert row.is_valid == (not errors)
        if not errors:
            for name in MODEL_FEATURES:
                want = values[name]
                assert row[name] == pytest.approx(want, rel=1e-12, nan_ok=True), (rid, name)
