"""Per-transaction time parts and per-customer behavioural and RFM features.

The rows of an ordinary customer meet in one task: one exchange of narrow rows serves the totals,
the distinct counts and the exact median alike. A customer with more than HOT_CUSTOMER_ROWS rows
would make one large task, so such customers are aggregated apart: Spark combines their rows
map-side and spreads their distinct counts over (customer, value), and their median goes
through `exact_quantiles`, which splits each customer's values into order-preserving buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.quantiles import approx_quantiles, exact_quantiles
from riskloom.functions.scalars import parse_time, safe_ratio, whole_days
from riskloom.schema import CUSTOMER_FEATURE_TYPES, CUSTOMER_FEATURES, CUSTOMER_KEY, TIME_COLUMN

# A customer with more rows is not aggregated in a single task.
HOT_CUSTOMER_ROWS = 100_000
# Rows of ordinary customers that one task aggregates; it sorts them in memory.
ROWS_PER_TASK = 250_000


def _time_of(df: DataFrame) -> Column:
    """The parsed UTC time, reusing `TransactionTime` when the table is already typed."""
    return F.col(TIME_COLUMN) if TIME_COLUMN in df.columns else parse_time("TransactionStartTime")


def time_features(df: DataFrame) -> DataFrame:
    """Adds TransactionHour, TransactionDay, TransactionMonth, TransactionYear,
    TransactionDayOfWeek (Monday 0 .. Sunday 6) and IsWeekend of each row's UTC time.
    A row without a valid time gets null parts and IsWeekend 0."""
    # A column of its own, so that the text is parsed once and not for each part.
    t = F.col("_time")
    dow = F.weekday(t)
    return df.withColumn("_time", _time_of(df)).withColumns(
        {
            "TransactionHour": F.hour(t),
            "TransactionDay": F.dayofmonth(t),
            "TransactionMonth": F.month(t),
            "TransactionYear": F.year(t),
            "TransactionDayOfWeek": dow,
            "IsWeekend": F.coalesce((dow >= 5).cast("int"), F.lit(0)),
        }
    ).drop("_time")


def hot_customers(rows: DataFrame, above: int) -> list[str]:
    """Customers with more than `above` rows: at most one for that many rows of the table."""
    return _hot_and_others(rows, above)[0]


def _hot_and_others(rows: DataFrame, above: int) -> tuple[list[str], int]:
    """The hot customers, and how many rows the others have."""
    sizes = rows.groupBy(CUSTOMER_KEY).agg(F.count(F.lit(1)).alias("rows"))
    hot = F.col("rows") > above
    found = sizes.agg(F.collect_list(F.when(hot, F.col(CUSTOMER_KEY))), F.sum(F.when(~hot, F.col("rows")))).first()
    return found[0], found[1] or 0


def _measures(distinct: Callable[[str], Column]) -> list[Column]:
    """Every measure but the median, with `distinct` to count a column's distinct values."""
    a = F.col("Amount")
    return [
        F.count_if("identified").alias("TotalTransactions"),
        distinct("BatchId").alias("UniqueBatches"),
        F.coalesce(F.sum(a), F.lit(0.0)).alias("TotalAmount"),
        F.avg(a).alias("AvgAmount"),
        F.coalesce(F.stddev_samp(a), F.lit(0.0)).alias("StdAmount"),
        F.max(a).alias("MaxAmount"),
        F.min(a).alias("MinAmount"),
        F.coalesce(F.sum("Value"), F.lit(0)).cast("bigint").alias("TotalValue"),
        F.avg("Value").alias("AvgValue"),
        F.max("Value").cast("bigint").alias("MaxValue"),
        distinct("ProductId").alias("UniqueProducts"),
        distinct("ProductCategory").alias("UniqueCategories"),
        distinct("ProviderId").alias("UniqueProviders"),
        distinct("ChannelId").alias("UniqueChannels"),
        F.coalesce(F.sum("FraudResult"), F.lit(0)).cast("bigint").alias("FraudCount"),
        F.count_if(a > 0).alias("PositiveCount"),
        F.count_if(a < 0).alias("NegativeCount"),
        F.min(TIME_COLUMN).alias("FirstTransaction"),
        F.max(TIME_COLUMN).alias("LastTransaction"),
        F.count(F.lit(1)).alias("Frequency"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("Monetary"),
    ]


def customer_rollup(tx: DataFrame, approximate_median: bool = False, hot_rows: int = HOT_CUSTOMER_ROWS) -> DataFrame:
    """One row per non-null customer holding every measure the features and RFM need.

    `tx` is the typed transaction table (NaN amounts already null).
    """
    rows = tx.where(F.col(CUSTOMER_KEY).isNotNull()).select(
        CUSTOMER_KEY, "BatchId", "ProductId", "ProductCategory", "ProviderId", "ChannelId", "Amount", "Value", "FraudResult",
        F.col("TransactionId").isNotNull().alias("identified"), _time_of(tx).alias(TIME_COLUMN),
    )
    hot, others = _hot_and_others(rows, hot_rows)
    usual = rows.where(~F.col(CUSTOMER_KEY).isin(hot)) if hot else rows
    median = F.percentile_approx("Amount", 0.5, 10_000) if approximate_median else F.median("Amount")
    # More rows make more tasks, not larger ones.
    parts = max(-(-others // ROWS_PER_TASK), tx.sparkSession.sparkContext.defaultParallelism)
    rollup = usual.repartition(parts, CUSTOMER_KEY).groupBy(CUSTOMER_KEY).agg(
        *_measures(lambda c: F.size(F.collect_set(c)).cast("bigint")), median.alias("MedianAmount")
    )
    if not hot:
        return rollup
    spread = rows.where(F.col(CUSTOMER_KEY).isin(hot))
    medians = customer_medians(spread, approximate=approximate_median)
    return rollup.unionByName(spread.groupBy(CUSTOMER_KEY).agg(*_measures(F.count_distinct)).join(medians, CUSTOMER_KEY, "left"))


def customer_medians(tx: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Median Amount per customer: exact (skew-safe, see `exact_quantiles`) or from the sketch."""
    rows = tx.where(F.col(CUSTOMER_KEY).isNotNull())
    if approximate:
        return approx_quantiles(rows, "Amount", {"MedianAmount": 0.5}, by=[CUSTOMER_KEY], accuracy=accuracy)
    return exact_quantiles(rows, "Amount", {"MedianAmount": 0.5}, by=[CUSTOMER_KEY])


def _derived_features(rollup: DataFrame) -> list[Column]:
    tenure = whole_days("FirstTransaction", "LastTransaction")
    derived = {
        "FraudRate": safe_ratio("FraudCount", "TotalTransactions"),
        "PositiveAmountRatio": safe_ratio("PositiveCount", "TotalTransactions"),
        "TenureDays": tenure,
        "TransactionVelocity": F.col("TotalTransactions").cast("double")
        / F.when(tenure == 0, F.lit(1)).otherwise(tenure).cast("double"),
    }
    cols = []
    for name, dtype in CUSTOMER_FEATURE_TYPES:
        expr = derived.get(name, F.col(name))
        cols.append(expr.cast(dtype).alias(name))
    return cols


def customer_features(tx: DataFrame, approximate_median: bool = False) -> DataFrame:
    """The 22 behavioural features of each non-null customer, in model order."""
    rollup = customer_rollup(tx, approximate_median)
    return rollup.select(CUSTOMER_KEY, *_derived_features(rollup))


def _with_snapshot(rollup: DataFrame, snapshot: Column | None, tx: DataFrame | None = None) -> DataFrame:
    """Attach the snapshot instant to every customer row.

    Without a caller snapshot it is the latest time over all rows of `tx` (rows without a
    customer included) plus one day: a global aggregate used as a scalar subquery.
    """
    customers = rollup.where(F.col(CUSTOMER_KEY).isNotNull())
    if snapshot is not None:
        return customers.withColumn("_snapshot", snapshot)
    latest = tx.agg(F.max(_time_of(tx)) + F.expr("INTERVAL 24 HOURS")).scalar()
    return customers.withColumn("_snapshot", latest)


def _rfm_columns() -> list[Column]:
    return [
        whole_days("LastTransaction", "_snapshot").alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        F.col("Monetary").cast("double").alias("Monetary"),
    ]


def snapshot_at(date_text: str) -> Column:
    """A caller's snapshot date, read as midnight UTC."""
    return F.lit(date_text).cast("date").cast("timestamp")


def rfm(tx: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Recency (whole days from the last transaction to the snapshot), Frequency (all rows)
    and Monetary (sum of positive amounts) per customer.

    An explicit snapshot does not remove later transactions, so Recency may be negative.
    """
    t = _time_of(tx)
    a = F.col("Amount")
    rollup = tx.where(F.col(CUSTOMER_KEY).isNotNull()).groupBy(CUSTOMER_KEY).agg(
        F.max(t).alias("LastTransaction"),
        F.count(F.lit(1)).alias("Frequency"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("Monetary"),
    )
    return _with_snapshot(rollup, snapshot, tx).select(CUSTOMER_KEY, *_rfm_columns())


def customer_features_rfm(tx: DataFrame, snapshot: Column | None = None, approximate_median: bool = False) -> DataFrame:
    """The 22 features and Recency, Frequency, Monetary in one aggregate per customer."""
    rollup = _with_snapshot(customer_rollup(tx, approximate_median), snapshot, tx)
    return rollup.select(CUSTOMER_KEY, *_derived_features(rollup), *_rfm_columns())


def least_engaged_customers(tx: DataFrame) -> DataFrame:
    """Every customer's features and RFM, longest since last seen first (ties by key)."""
    out = customer_features_rfm(tx)
    return out.orderBy(F.col("Recency").desc_nulls_last(), F.col(CUSTOMER_KEY).asc())


__all__ = [
    "CUSTOMER_FEATURES",
    "customer_features",
    "customer_features_rfm",
    "customer_rollup",
    "least_engaged_customers",
    "rfm",
    "snapshot_at",
    "time_features",
]
