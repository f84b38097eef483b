"""Validation of scoring records: presence, type and bounds of the 25 model features.

Requests carry a JSON body. Each body is parsed once into a VARIANT, and every field is
checked with column expressions, so validation is one projection with no Python per row:

- the body must be a JSON object (else the only error is `body`);
- keys match exactly; unknown keys are ignored;
- StdAmount, FraudCount and FraudRate default to 0 when absent; any other absent field, or an
  explicit null, is an error;
- integer fields take JSON numbers or numeric text with no fraction (3, 3.0, "3", "3.0");
  real fields take numbers or numeric text; true/false read as 1/0; other text fails;
- bounds are inclusive; NaN fails a bounded field.

Typed feature tables (nulls already meaning absent) go through the same rules with
`validate_feature_table`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.schema import INTEGER_FEATURES, MODEL_FEATURES

# Inclusive (lower, upper) bounds of each feature; None means unbounded on that side.
BOUNDS: dict[str, tuple[float | None, float | None]] = {
    "TotalTransactions": (0, None),
    "UniqueBatches": (1, None),
    "TotalAmount": (None, None),
    "AvgAmount": (None, None),
    "StdAmount": (0, None),
    "MaxAmount": (None, None),
    "MinAmount": (None, None),
    "MedianAmount": (None, None),
    "TotalValue": (0, None),
    "AvgValue": (0, None),
    "MaxValue": (0, None),
    "UniqueProducts": (1, None),
    "UniqueCategories": (1, None),
    "UniqueProviders": (1, None),
    "UniqueChannels": (1, None),
    "FraudCount": (0, None),
    "PositiveCount": (0, None),
    "NegativeCount": (0, None),
    "FraudRate": (0, 1),
    "PositiveAmountRatio": (0, 1),
    "TenureDays": (0, None),
    "TransactionVelocity": (0, None),
    "Recency": (0, None),
    "Frequency": (1, None),
    "Monetary": (0, None),
}

# Fields that may be left out of a record, and the value they then take.
DEFAULTS = {"StdAmount": 0.0, "FraudCount": 0, "FraudRate": 0.0}

# Numeric text: optional blanks and sign, digits with an optional fraction, optional exponent,
# or the words nan / inf / infinity.
NUMERIC_TEXT = r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def feature_type(name: str) -> str:
    return "bigint" if name in INTEGER_FEATURES else "double"


def _in_bounds(x: Column, name: str) -> Column:
    lo, hi = BOUNDS[name]
    ok = F.lit(True)
    if lo is not None or hi is not None:
        ok = ~F.isnan(x)
    if lo is not None:
        ok = ok & (x >= F.lit(float(lo)))
    if hi is not None:
        ok = ok & (x <= F.lit(float(hi)))
    return ok


def _whole(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))) & (x == F.floor(x))


def _field_value(name: str) -> Column:
    """The field's value as a double, or null when its JSON type or text is not acceptable.

    Reads the per-field columns `_fv_<name>` (the field as VARIANT) and `_k_<name>` (its
    JSON type name) made by `_extract`.
    """
    fv, kind = F.col(f"_fv_{name}"), F.col(f"_k_{name}")
    text = F.try_variant_get(fv, "$", "string")
    value = (
        F.when(kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL"), F.try_variant_get(fv, "$", "double"))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(fv, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when((kind == "STRING") & text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("double"))
    )
    if name in DEFAULTS:
        value = F.when(~F.array_contains(F.col("_keys"), F.lit(name)), F.lit(float(DEFAULTS[name]))).otherwise(value)
    return value


def _whole_value(name: str) -> Column:
    """A whole number read as such, since a double can't hold all of them; null for other notations."""
    fv, kind = F.col(f"_fv_{name}"), F.col(f"_k_{name}")
    text = F.try_variant_get(fv, "$", "string")
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(fv, "$", "bigint")).when(
        (kind == "STRING") & text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("bigint")
    )


def _field_ok(name: str) -> Column:
    value = F.col(f"_val_{name}")
    ok = value.isNotNull()
    if name in INTEGER_FEATURES:
        ok = ok & _whole(value)
    return F.coalesce(ok & _in_bounds(value, name), F.lit(False))


def _errors(flags: list[tuple[str, Column]]) -> Column:
    arr = F.array(*[F.when(~ok, F.lit(name)) for name, ok in sorted(flags)])
    return F.filter(arr, lambda x: x.isNotNull())


def parsed(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds `_obj` (the body as VARIANT) and `_keys` (its top-level keys, null unless an object)."""
    # Of a repeated key the last value counts, as JSON parsers commonly have it.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # As the only element of a list, the body can't carry anything behind its object.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]")))
    alone = F.try_variant_get(F.col("_listed"), "$[1]", "variant").isNull()
    return (
        requests.withColumn("_listed", listed)
        .withColumn("_keys", F.when(F.col("_listed").isNotNull() & alone, F.json_object_keys(F.col(body))))
        .withColumn("_obj", F.when(F.col("_keys").isNotNull(), F.try_variant_get(F.col("_listed"), "$[0]", "variant")))
        .drop("_listed")
    )


def _extract(requests: DataFrame, body: str) -> DataFrame:
    """Parse once, then pull each feature out of the object once. Each step is its own
    projection, and every later step reads the previous step's columns, so no expression
    that parses or walks the body is repeated."""
    p = parsed(requests, body)
    p = p.withColumns({f"_fv_{n}": F.try_variant_get(F.col("_obj"), f"$.{n}", "variant") for n in MODEL_FEATURES})
    return p.withColumns({f"_k_{n}": F.schema_of_variant(F.col(f"_fv_{n}")) for n in MODEL_FEATURES})


def validate_records(requests: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Adds is_valid, errors and the 25 typed feature columns (all null for rejects)."""
    keep = keep if keep is not None else [c for c in requests.columns if c != body]
    x = _extract(requests, body)
    whole = [_whole_value(n).alias(f"_whole_{n}") for n in INTEGER_FEATURES]
    x = x.select(*keep, "_keys", *[_field_value(n).alias(f"_val_{n}") for n in MODEL_FEATURES], *whole)
    errors = F.when(F.col("_keys").isNotNull(), _errors([(n, _field_ok(n)) for n in MODEL_FEATURES])).otherwise(
        F.array(F.lit("body"))
    )
    x = x.select(*keep, *[f"_val_{n}" for n in MODEL_FEATURES], *[f"_whole_{n}" for n in INTEGER_FEATURES], errors.alias("errors"))
    valid = F.size("errors") == 0

    def typed(name: str) -> Column:
        value = F.col(f"_val_{name}").cast(feature_type(name))
        return F.coalesce(f"_whole_{name}", value) if name in INTEGER_FEATURES else value

    return x.select(
        *keep,
        valid.alias("is_valid"),
        "errors",
        *[F.when(valid, typed(n)).alias(n) for n in MODEL_FEATURES],
    )


def request_records(requests: DataFrame, body: str = "body") -> DataFrame:
    """Per request: whether the body is a JSON object and, for objects, the sorted feature
    names absent, the ones present as JSON null, and the keys that are not feature names."""
    keep = [c for c in requests.columns if c != body]
    x = _extract(requests, body)
    keys = F.col("_keys")
    feats = F.array(*[F.lit(n) for n in MODEL_FEATURES])
    nulls = F.filter(
        F.array(*[F.when(F.array_contains(keys, F.lit(n)) & (F.col(f"_k_{n}") == "VOID"), F.lit(n)) for n in sorted(MODEL_FEATURES)]),
        lambda v: v.isNotNull(),
    )
    is_obj = keys.isNotNull()
    return x.select(
        *keep,
        is_obj.alias("is_object"),
        F.when(is_obj, F.array_sort(F.array_except(feats, keys))).alias("absent"),
        F.when(is_obj, nulls).alias("nulls"),
        F.when(is_obj, F.array_sort(F.array_except(keys, feats))).alias("extra"),
    )


def validate_feature_table(df: DataFrame, key: str = "CustomerId") -> DataFrame:
    """The record rules on a typed feature table: null means absent (defaults apply)."""
    flags = []
    for name in MODEL_FEATURES:
        x = F.col(name).cast("double")
        if name in DEFAULTS:
            x = F.coalesce(x, F.lit(float(DEFAULTS[name])))
        ok = x.isNotNull() & _in_bounds(x, name)
        if name in INTEGER_FEATURES:
            ok = ok & _whole(x)
        flags.append((name, F.coalesce(ok, F.lit(False))))
    errors = _errors(flags)
    return df.select(key, (F.size(errors) == 0).alias("is_valid"), errors.alias("errors"))


def rejection_reasons(validated: DataFrame, key: str = "request_id") -> DataFrame:
    """Requests per failing rule (a field name, or body), most frequent first."""
    rows = validated.where(~F.col("is_valid")).select(key, F.explode("errors").alias("reason"))
    out = rows.groupBy("reason").agg(F.count_distinct(key).alias("requests"))
    return out.orderBy(F.col("requests").desc(), F.col("reason").asc())
