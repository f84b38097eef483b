"""From scores to decisions: what each cutoff would approve, and scores turned into honest risk estimates.

Scores are first counted per distinct probability. Running totals are then taken inside narrow ranges of
probability and across them, so that no task sorts all scores of a model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.evaluation import score_bucket

BLOCK = "model_name string, low double, high double, risky long, customers long"


def score_counts(scores: DataFrame) -> DataFrame:
    """Customers and high-risk customers per model and distinct probability; rows without score or label are left out."""
    known = scores.where("label is not null and probability is not null and not isnan(probability)")
    # Adding 0.0 turns -0.0 into 0.0.
    return known.groupBy("model_name", (F.col("probability") + 0.0).alias("probability")).agg(
        F.count("*").alias("customers"), F.count_if(F.col("label") == 1).alias("risky")
    )


def cutoff_table(scores: DataFrame, default: float = 0.5) -> DataFrame:
    """For each model and possible cutoff: who is approved (below it), who is refused, and how many are high-risk.

    Cutoffs are a model's distinct probabilities and the default one.
    """
    counts = score_counts(scores)
    none = F.lit(0).cast("long")
    extra = counts.select("model_name").distinct().select(
        "model_name", F.lit(default).alias("probability"), none.alias("customers"), none.alias("risky")
    )
    counts = counts.unionByName(extra).groupBy("model_name", "probability").agg(
        F.sum("customers").alias("customers"), F.sum("risky").alias("risky")
    )
    counts = counts.withColumn("bucket", score_bucket(F.col("probability")))
    lower_buckets = Window.partitionBy("model_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("model_name")
    buckets = counts.groupBy("model_name", "bucket").agg(F.sum("customers").alias("n"), F.sum("risky").alias("r"))
    buckets = buckets.select(
        "model_name",
        "bucket",
        F.coalesce(F.sum("n").over(lower_buckets), none).alias("customers_before"),
        F.coalesce(F.sum("r").over(lower_buckets), none).alias("risky_before"),
        F.sum("n").over(whole).alias("all_customers"),
        F.sum("r").over(whole).alias("all_risky"),
    )
    lower = Window.partitionBy("model_name", "bucket").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumns(
        {"n": F.coalesce(F.sum("customers").over(lower), none), "r": F.coalesce(F.sum("risky").over(lower), none)}
    )
    approved, approved_risky = F.col("customers_before") + F.col("n"), F.col("risky_before") + F.col("r")
    out = placed.join(buckets, ["model_name", "bucket"]).select(
        "model_name",
        F.col("probability").alias("cutoff"),
        approved.alias("approved"),
        (F.col("all_customers") - approved).alias("refused"),
        approved_risky.alias("approved_high_risk"),
        (F.col("all_risky") - approved_risky).alias("refused_high_risk"),
        "all_customers",
        "all_risky",
    )
    refused_others = F.col("refused") - F.col("refused_high_risk")
    return out.withColumns(
        {
            "approval_rate": F.col("approved") / F.col("all_customers"),
            "bad_rate": F.try_divide("approved_high_risk", "approved"),
            "separation": F.try_divide("refused_high_risk", "all_risky")
            - F.try_divide(refused_others, F.col("all_customers") - F.col("all_risky")),
        }
    ).drop("all_customers", "all_risky")


def pool(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Joins neighbouring blocks (model, low, high, risky, customers) until each has a higher share of risky ones.

    Blocks come by model and rising probability. Shares are compared as whole numbers, so ties are exact.
    """
    rising: list[tuple] = []
    for model, low, high, risky, customers in blocks:
        if rising and rising[0][0] != model:
            yield from rising
            rising = []
        while rising and rising[-1][3] * customers >= risky * rising[-1][4]:
            _, low, _, more_risky, more = rising.pop()
            risky, customers = risky + more_risky, customers + more
        rising.append((model, low, high, risky, customers))
    yield from rising


def _pool_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
    columns, part = [name.split()[0] for name in BLOCK.split(", ")], []
    for block in pool(rows):
        part.append(block)
        if len(part) == 10_000:
            yield pd.DataFrame(part, columns=columns)
            part = []
    if part:
        yield pd.DataFrame(part, columns=columns)


def _pool_model(blocks: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(pool(blocks.sort_values("low").itertuples(index=False, name=None)), columns=blocks.columns)


def calibrate_scores(scores: DataFrame) -> DataFrame:
    """Each score with the share of high-risk customers that scores like it stand for (isotonic regression per model).

    Neighbouring scores are pooled inside ranges of equal size first, whatever their distribution. What is left for one
    task per model are blocks of ever higher shares, of which n customers can form about n^(2/3) at most. Rows without
    score or label keep a null estimate.
    """
    counts = score_counts(scores)
    ranges = counts.select("model_name", F.col("probability").alias("low"), F.col("probability").alias("high"), "risky", "customers")
    ranges = ranges.repartitionByRange("model_name", "low").sortWithinPartitions("model_name", "low")
    blocks = ranges.mapInPandas(_pool_partition, BLOCK).groupBy("model_name").applyInPandas(_pool_model, BLOCK)
    # A block starts in the bucket of its lowest score and comes first in every later one that it reaches.
    spans = blocks.select(
        "model_name",
        F.explode(F.sequence(score_bucket(F.col("low")), score_bucket(F.col("high")))).alias("bucket"),
        "low",
        (F.col("risky") / F.col("customers")).alias("estimate"),
    )
    points = counts.select(
        "model_name", score_bucket(F.col("probability")).alias("bucket"), F.col("probability").alias("low"), F.lit(None).cast("double").alias("estimate")
    )
    so_far = Window.partitionBy("model_name", "bucket").orderBy("low", F.col("estimate").isNull())
    filled = spans.withColumn("is_score", F.lit(False)).unionByName(points.withColumn("is_score", F.lit(True)))
    filled = filled.withColumn("calibrated_probability", F.last("estimate", ignorenulls=True).over(so_far)).where("is_score")
    estimates = filled.select("model_name", F.col("low").alias("score"), "calibrated_probability")
    rows = scores.select("score_id", "model_name", "label", "probability").alias("rows")
    same = (F.col("rows.model_name") == estimates["model_name"]) & (F.col("rows.probability") + 0.0 == estimates["score"])
    estimate = F.when(F.col("rows.label").isNotNull(), F.col("calibrated_probability")).alias("calibrated_probability")
    return rows.join(estimates, same, "left").select("rows.*", estimate)
