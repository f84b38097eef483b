"""Exact and approximate quantiles, per group or over a whole table.

Spark's `percentile`/`median` aggregates are exact, but each group's final merge runs in a
single task, so one customer holding a third of all rows, or a global quantile over a
whole table, lands in one task. `exact_quantiles` avoids that:

1. Rows are pre-aggregated to (group, value, count), with map-side combining.
2. Values are split into order-preserving buckets (a signed log scale, `BUCKETS_PER_E`
   buckets per factor e, however small the values are), so a hot group is spread over many
   (group, bucket) partitions.
3. A running count inside each (group, bucket) and a running sum of the bucket totals per
   group (a few thousand rows at most) give every distinct value its rank range.
4. Only the values holding the two order statistics around position p(n-1) are kept and
   interpolated linearly, which is the definition used by the reports
   (for 1, 2, 3, 10: q25 = 1.75, median = 2.5, q75 = 4.75).

Nothing is collected to the driver, and no task holds more than one bucket of one group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scalars import nan_to_null

BUCKETS_PER_E = 256
_MAX_LOG = 746.0  # Above the logarithm of every double but infinity, and of every one's inverse.


def value_bucket(v: Column) -> Column:
    """Monotone non-decreasing integer bucket of a double."""
    size = F.least(F.ln(F.abs(v)), F.lit(_MAX_LOG)) + F.lit(_MAX_LOG)
    return F.when(v == 0, F.lit(0)).otherwise((F.signum(v) * F.floor(size * F.lit(BUCKETS_PER_E))).cast("int"))


def ranked_values(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Every distinct value with the ranks it holds in its group: `by`, _v, _n (values in the group), _first, _last.

    Ranks start at 0. Null and NaN values are ignored.
    """
    by = list(by)
    v = nan_to_null(F.col(value).cast("double"))
    counted = (
        df.select(*by, v.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*by, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", value_bucket(F.col("_v")))
    )
    # Rank range of each distinct value inside its (group, bucket).
    in_bucket = Window.partitionBy(*by, "_b")
    ranked = counted.withColumn(
        "_end", F.sum("_c").over(in_bucket.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    )
    # Offset of each bucket inside its group: a running sum over at most a few thousand
    # bucket rows per group.
    per_group = Window.partitionBy(*by)
    buckets = (
        ranked.groupBy(*by, "_b")
        .agg(F.max("_end").alias("_bn"))
        .withColumn("_lo", F.sum("_bn").over(per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_n", F.sum("_bn").over(per_group))
        .select(*by, "_b", F.coalesce("_lo", F.lit(0)).alias("_lo"), "_n")
    )
    return ranked.join(buckets, [*by, "_b"]).select(
        *by,
        "_v",
        "_n",
        (F.col("_lo") + F.col("_end") - F.col("_c")).alias("_first"),
        (F.col("_lo") + F.col("_end") - 1).alias("_last"),
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact linearly interpolated quantiles of `value`, one output column per entry of `probs`.

    Null and NaN values are ignored. Groups without a value produce no row, so callers
    left-join the result when every group must appear.
    """
    by, names = list(by), list(probs)
    placed = ranked_values(df, value, by)
    # Keep only the values holding one of the order statistics each quantile needs.
    n1 = F.col("_n") - 1
    bounds = []
    for name in names:
        p = F.lit(float(probs[name]))
        bounds.append((name, F.floor(p * n1), F.ceil(p * n1), p * n1))
    holds = F.lit(False)
    for _, lo_rank, hi_rank, _ in bounds:
        holds = holds | ((F.col("_first") <= lo_rank) & (F.col("_last") >= lo_rank))
        holds = holds | ((F.col("_first") <= hi_rank) & (F.col("_last") >= hi_rank))
    hits = placed.where(holds)
    aggs = []
    for name, lo_rank, hi_rank, pos in bounds:
        v_lo = F.max(F.when((F.col("_first") <= lo_rank) & (F.col("_last") >= lo_rank), F.col("_v")))
        v_hi = F.max(F.when((F.col("_first") <= hi_rank) & (F.col("_last") >= hi_rank), F.col("_v")))
        frac = F.max(pos - lo_rank)
        aggs.append((v_lo + frac * (v_hi - v_lo)).alias(name))
    grouped = hits.groupBy(*by) if by else hits.groupBy()
    return grouped.agg(*aggs)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: each answer is an input value whose rank is
    within n / accuracy of the exact rank. Memory per group is bounded by `accuracy`."""
    by = list(by)
    names = list(probs)
    v = nan_to_null(F.col(value).cast("double"))
    q = F.percentile_approx(v, [float(probs[n]) for n in names], accuracy)
    base = df.groupBy(*by) if by else df.groupBy()
    out = base.agg(q.alias("_qs"))
    return out.select(*by, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
