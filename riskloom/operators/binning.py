"""Bins learnt from one population and applied to others, to compare how their values are distributed.

A column's bins are cut at up to nine of its own values, the deciles, so a bin never parts equal
values. Missing values (null or NaN) have bin 0 to themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.quantiles import ranked_values
from riskloom.functions.scalars import nan_to_null
from riskloom.operators.profiling import long_values

BIN_LIMITS = "feature string, bin int, lower double, upper double"


def decile_edges(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """For each column the distinct values among its deciles, rising.

    The k-th decile is the smallest value that at least k tenths of the values don't exceed. A column
    without any value has no edges. At most nine numbers a column reach the driver.
    """
    ranked = ranked_values(long_values(df, columns), "value", ["column"])
    # The decile is the value at this rank, counted from 0.
    decile = F.expr("exists(sequence(1, 9), k -> (k * _n + 9) div 10 - 1 between _first and _last)")
    found = ranked.where(decile).groupBy("column").agg(F.sort_array(F.collect_set("_v")).alias("edges"))
    edges = {row["column"]: row["edges"] for row in found.collect()}
    return {c: edges.get(c, []) for c in columns}


def bin_of(value: Column, edges: Sequence[float]) -> Column:
    """0 for a missing value, else 1 and one more for every edge that the value exceeds."""
    value = nan_to_null(value.cast("double"))
    above = sum((F.when(value > edge, 1).otherwise(0) for edge in edges), F.lit(1))
    return F.when(value.isNull(), 0).otherwise(above)


def bin_limits(spark: SparkSession, edges: dict[str, list[float]]) -> DataFrame:
    """Every bin with the limits that its values lie above and up to; null where there is none."""
    rows = []
    for feature, cuts in edges.items():
        limits = [None, *cuts, None]
        rows += [(feature, 0, None, None), *((feature, i + 1, limits[i], limits[i + 1]) for i in range(len(cuts) + 1))]
    return spark.createDataFrame(rows, BIN_LIMITS)


def binned(df: DataFrame, edges: dict[str, list[float]], keep: Sequence[str] = ()) -> DataFrame:
    """One row for each row and feature: `keep`, feature and bin."""
    bins = [F.struct(F.lit(f).alias("feature"), bin_of(F.col(f), cuts).alias("bin")) for f, cuts in edges.items()]
    return df.select(*keep, F.inline(F.array(*bins)))


def distribution_drift(trained: DataFrame, requested: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How the values of two populations are spread over the same bins, which the first one sets.

    Returns feature, bin, lower, upper, and for each population the rows in the bin and their share of all
    its rows (0 without rows). `distance` is half the sum of a feature's differences between shares: 0 if both
    populations are spread alike, 1 if they share no bin.
    """
    edges = decile_edges(trained, columns)
    out = bin_limits(trained.sparkSession, edges)
    for name, rows in (("trained", trained), ("requested", requested)):
        counts = binned(rows, edges).groupBy("feature", "bin").agg(F.count("*").alias(f"{name}_count"))
        out = out.join(counts, ["feature", "bin"], "left").fillna(0, [f"{name}_count"])
    # A feature has eleven bins at most.
    of_feature = Window.partitionBy("feature")
    for name in ("trained", "requested"):
        share = F.try_divide(F.col(f"{name}_count").cast("double"), F.sum(f"{name}_count").over(of_feature))
        out = out.withColumn(f"{name}_share", F.coalesce(share, F.lit(0.0)))
    distance = F.sum(F.abs(F.col("trained_share") - F.col("requested_share"))).over(of_feature) / 2
    return out.withColumn("distance", distance).orderBy("feature", "bin")
