"""Hold-out evaluation of scored tables: confusion counts, ratios, exact ROC AUC, model choice.

Input is any table of (model, label, probability) rows, so the same code evaluates freshly
trained models and stored score tables.

The exact AUC is the Mann-Whitney statistic: for every positive, the negatives scored below
it plus half of those tied with it. Scores are pre-aggregated to (model, score) counts, then
split into order-preserving buckets on the logit scale (probabilities crowd near 0 and 1, so
equal-width buckets would leave most scores in one), so that running sums never need one task
per model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scalars import ratio_or_zero, round_half_even

LOGIT_BUCKETS_PER_UNIT = 256
_LOGIT_LIMIT = 40.0


def score_bucket(p: Column) -> Column:
    """Monotone integer bucket of a probability: 1/256-wide steps of its logit, clamped."""
    logit = F.log(p / (F.lit(1.0) - p))
    clamped = F.when(p <= 0, F.lit(-_LOGIT_LIMIT)).when(p >= 1, F.lit(_LOGIT_LIMIT)).otherwise(
        F.least(F.greatest(logit, F.lit(-_LOGIT_LIMIT)), F.lit(_LOGIT_LIMIT))
    )
    return F.floor(clamped * LOGIT_BUCKETS_PER_UNIT).cast("int")


def confusion(df: DataFrame, model: str, label: str = "label", prob: str = "probability") -> DataFrame:
    p = F.col(prob) > F.lit(0.5)
    y = F.col(label) == 1
    return df.groupBy(model).agg(
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"),
        F.count_if(~p & ~y).alias("tn"),
    )


def _ratios(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": precision,
        "recall": recall,
        "f1": ratio_or_zero(2 * precision * recall, precision + recall),
    }


def binary_metrics(df: DataFrame, model: str = "model_name", label: str = "label", prob: str = "probability") -> DataFrame:
    """tp, fp, fn, tn and accuracy, precision, recall, F1 of class 1, ratios to 4 places."""
    c = confusion(df, model, label, prob)
    r = _ratios(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return c.select(model, "tp", "fp", "fn", "tn", *[round_half_even(v, 4).alias(k) for k, v in r.items()])


def roc_auc(df: DataFrame, model: str = "model_name", label: str = "label", prob: str = "probability") -> DataFrame:
    """Exact ROC AUC per model; ties count one half; null when a model has one class only."""
    y = F.col(label) == 1
    scores = df.groupBy(model, prob).agg(F.count_if(y).alias("_pos"), F.count_if(~y).alias("_neg"))
    scores = scores.withColumn("_b", score_bucket(F.col(prob)))
    in_bucket = Window.partitionBy(model, "_b").orderBy(prob)
    scores = scores.withColumn(
        "_neg_below_in_bucket", F.coalesce(F.sum("_neg").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    buckets = scores.groupBy(model, "_b").agg(F.sum("_neg").alias("_bneg"))
    buckets = buckets.withColumn(
        "_neg_before",
        F.coalesce(F.sum("_bneg").over(Window.partitionBy(model).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_bneg")
    wins = scores.join(buckets, [model, "_b"]).select(
        model,
        "_pos",
        "_neg",
        (F.col("_pos") * (F.col("_neg_before") + F.col("_neg_below_in_bucket") + 0.5 * F.col("_neg"))).alias("_wins"),
    )
    out = wins.groupBy(model).agg(F.sum("_wins").alias("_w"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p").cast("double") * F.col("_n")))
    return out.select(model, auc.alias("roc_auc"))


def classification_report(df: DataFrame, model: str = "model_name", label: str = "label", prob: str = "probability") -> DataFrame:
    """Per class precision, recall, F1 and support; accuracy; macro and weighted averages."""
    c = confusion(df, model, label, prob)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    f1_1 = ratio_or_zero(2 * p1 * r1, p1 + r1)
    f1_0 = ratio_or_zero(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = ratio_or_zero(tp + tn, n)

    def w(a, b):
        return ratio_or_zero(a * s0 + b * s1, n)

    def row(name, prec, rec, f1, sup):
        return F.struct(F.lit(name).alias("row_name"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1"), sup.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f1_0, f1_1), n),
    )
    return c.select(model, F.explode(rows).alias("_r")).select(model, "_r.*")


def model_leaderboard(df: DataFrame, model: str = "model_name", order: str = "train_order", label: str = "label", prob: str = "probability") -> DataFrame:
    """One row per model with the four ratios and AUC, each to 4 places, best AUC first."""
    m = binary_metrics(df, model, label, prob)
    a = roc_auc(df, model, label, prob)
    o = df.groupBy(model).agg(F.min(order).alias("_order"))
    out = m.join(a, model).join(o, model).select(
        F.col(model).alias("Model"), "accuracy", "precision", "recall", "f1", round_half_even("roc_auc", 4).alias("roc_auc"), "_order"
    )
    return out.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("_order").asc()).drop("_order")


def best_model(df: DataFrame, model: str = "model_name", order: str = "train_order", label: str = "label", prob: str = "probability") -> DataFrame:
    """The model with the highest rounded AUC; the first trained wins a tie."""
    a = roc_auc(df, model, label, prob)
    o = df.groupBy(model).agg(F.min(order).cast("int").alias("train_order"))
    out = a.join(o, model).select(F.col(model).alias("Model"), "train_order", round_half_even("roc_auc", 4).alias("roc_auc"))
    return out.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("train_order").asc()).limit(1)


def risk_decisions(df: DataFrame, prob: str = "probability", version: Column | str | None = None) -> DataFrame:
    """Decision columns of a scored table: probability to 4 places, flag at >= 0.5 on the
    unrounded value, label text, and the model version."""
    flag = F.col(prob) >= F.lit(0.5)
    cols = {
        "risk_probability": round_half_even(prob, 4),
        "is_high_risk": flag,
        "risk_label": F.when(flag, "HIGH RISK").otherwise("LOW RISK"),
    }
    if version is not None:
        cols["model_version"] = F.lit(version) if isinstance(version, str) else version
    return df.withColumns(cols)
