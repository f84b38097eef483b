"""Exploratory profile of a transaction table, as result tables rather than printouts.

Numeric summaries turn the profiled columns into a long (column, value) form first, so one
aggregate (grouped by column name) covers every column in a single pass over the data.
Exact quartiles use `exact_quantiles`, which never sends a whole column to one task.
Small per-column statistics (one row per profiled column) are broadcast back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.quantiles import approx_quantiles, exact_quantiles
from riskloom.functions.scalars import nan_to_null, round_half_even, safe_ratio, whole_days
from riskloom.operators.features import _time_of
from riskloom.schema import CUSTOMER_KEY

AMOUNT_COLUMNS = ["Amount", "Value"]
NUMERIC_COLUMNS = ["CountryCode", "PricingStrategy", "FraudResult", "Amount", "Value"]
CATEGORICAL_COLUMNS = ["ProductCategory", "ChannelId", "ProviderId", "PricingStrategy"]
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def string_columns(df: DataFrame, exclude: Sequence[str] = ("TransactionStartTime",)) -> list[str]:
    """Text columns of a table, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def long_values(df: DataFrame, columns: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """(column, value) rows for the given numeric columns, NaN read as null, nulls dropped."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
        ).alias("_s")
    ).select(F.col(f"_s.{name}").alias(name), nan_to_null(F.col(f"_s.{value}")).alias(value))
    return stacked.where(F.col(value).isNotNull())


def column_order(columns: Sequence[str], name: str = "column") -> Column:
    return F.array_position(F.array(*[F.lit(c) for c in columns]), F.col(name))


def _schema_rows(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type name, and the table's row and column counts."""
    rows = df.agg(F.count(F.lit(1))).scalar()
    return _schema_rows(df).select("*", rows.alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns"))


def column_catalog(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Columns of the table against the data dictionary: undocumented and retired names show."""
    cols = _schema_rows(df).select("column_name", "data_type", F.lit(True).alias("in_table"))
    docs = dictionary.select("column_name", "definition", F.lit(True).alias("documented"))
    joined = cols.join(docs, "column_name", "full")
    return joined.select(
        "column_name",
        "data_type",
        "definition",
        F.coalesce("in_table", F.lit(False)).alias("in_table"),
        F.coalesce("documented", F.lit(False)).alias("documented"),
    )


def time_span(tx: DataFrame) -> DataFrame:
    """Earliest and latest time, whole days between, and rows with and without a time."""
    t = _time_of(tx)
    agg = tx.agg(
        F.min(t).alias("earliest"),
        F.max(t).alias("latest"),
        F.count(t).alias("rows_with_time"),
        F.count_if(t.isNull()).alias("rows_without_time"),
    )
    return agg.select("earliest", "latest", whole_days("earliest", "latest").alias("span_days"), "rows_with_time", "rows_without_time")


def portfolio_facts(tx: DataFrame) -> DataFrame:
    """Headline counts and shares of the whole table."""
    a = nan_to_null("Amount")
    agg = tx.agg(
        F.count_distinct(CUSTOMER_KEY).alias("customers"),
        F.count_distinct("TransactionId").alias("transactions"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("FraudResult"), F.lit(0)).cast("bigint").alias("fraud_count"),
        F.count("FraudResult").alias("_fraud_known"),
        F.count_if(a > 0).alias("debit_count"),
        F.count_if(a < 0).alias("credit_count"),
    )
    return agg.select(
        "customers",
        "transactions",
        "rows",
        safe_ratio("rows", "customers").alias("rows_per_customer"),
        "fraud_count",
        safe_ratio("fraud_count", "_fraud_known").alias("fraud_share"),
        "debit_count",
        safe_ratio("debit_count", "rows").alias("debit_share"),
        "credit_count",
        safe_ratio("credit_count", "rows").alias("credit_share"),
    )


def summary_stats(long: DataFrame, rounded: bool = True, name: str = "column") -> DataFrame:
    """count, mean, sample std, min, q25, q50, q75, max per column of a long (column, value) table."""
    moments = long.groupBy(name).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", QUARTILES, by=[name])
    out = moments.join(quart, name, "left")
    stats = ["mean", "std", "min", "q25", "q50", "q75", "max"]
    fix = (lambda c: round_half_even(c, 2)) if rounded else (lambda c: F.col(c))
    return out.select(name, "count", *[fix(c).alias(c) for c in stats])


def describe(tx: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column, to 2 places."""
    out = summary_stats(long_values(tx, columns))
    return out.orderBy(column_order(columns))


def approx_describe(tx: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """Like `describe`, but quartiles from the mergeable sketch (rank error at most n / accuracy)."""
    long = long_values(tx, columns)
    exact = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = approx_quantiles(long, "value", QUARTILES, by=["column"], accuracy=accuracy)
    out = exact.join(quart, "column", "left")
    return out.select("column", "count", "mean", "min", "q25", "q50", "q75", "max").orderBy(column_order(columns))


def skew_profile(tx: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Bias-corrected sample skewness with median, mean, deviation and a shape label."""
    long = long_values(tx, columns)
    m = long.groupBy("column").agg(
        F.count("value").alias("n"),
        F.skewness("value").alias("g1"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.stddev_pop("value").alias("_sd"),
    )
    med = exact_quantiles(long, "value", {"median": 0.5}, by=["column"])
    n = F.col("n").cast("double")
    corrected = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    skew = F.when(F.col("n") < 3, F.lit(None).cast("double")).when(F.col("_sd") == 0, F.lit(0.0)).otherwise(corrected)
    out = m.withColumn("skewness", skew).join(med, "column", "left")
    shape = (
        F.when(F.col("skewness") > 1, "right-skewed").when(F.col("skewness") < -1, "left-skewed").otherwise("roughly normal")
    )
    return out.select("column", "skewness", "median", "mean", "std", shape.alias("shape")).orderBy(column_order(columns))


def histogram(long: DataFrame, bins: int, name: str = "series") -> DataFrame:
    """Equal-width bin counts per series of a long (series, value) table.

    Bins span each series' min to max (a constant series spans min - 0.5 to max + 0.5);
    bin i covers [lower, upper) and the last bin also holds the max. Empty bins are kept.
    The per-series range is one row per series, broadcast to the rows.
    """
    rng = long.groupBy(name).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    rng = rng.select(
        name,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    )
    idx = F.floor((F.col("value") - F.col("_lo")) * F.lit(bins) / (F.col("_hi") - F.col("_lo"))) + 1
    # Rounding can put a value on an edge one bin off, so the edges themselves decide.
    edge = lambda i: F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    idx = F.when(F.col("value") < edge(idx - 1), idx - 1).when(F.col("value") >= edge(idx), idx + 1).otherwise(idx)
    binned = (
        long.join(F.broadcast(rng), name)
        .select(name, F.least(F.greatest(idx, F.lit(1)), F.lit(bins)).cast("int").alias("bin"))
        .groupBy(name, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = rng.select(name, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(binned, [name, "bin"], "left").select(
        name,
        "bin",
        edge(F.col("bin") - 1).alias("lower"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(edge(F.col("bin"))).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )
    return out


def amount_histogram(tx: DataFrame, bins: int = 60) -> DataFrame:
    """Histograms of amount, positive amount, log(1 + positive amount) and value."""
    a = nan_to_null("Amount")
    series = F.array(
        F.struct(F.lit("amount").alias("series"), a.alias("value")),
        F.struct(F.lit("positive_amount").alias("series"), F.when(a > 0, a).alias("value")),
        F.struct(F.lit("log_positive_amount").alias("series"), F.when(a > 0, F.log1p(a)).alias("value")),
        F.struct(F.lit("value").alias("series"), F.col("Value").cast("double").alias("value")),
    )
    long = tx.select(F.explode(series).alias("_s")).select("_s.series", "_s.value").where(F.col("value").isNotNull())
    order = ["amount", "positive_amount", "log_positive_amount", "value"]
    return histogram(long, bins).orderBy(column_order(order, "series"), "bin")


def customer_histogram(tx: DataFrame, bins: int = 50) -> DataFrame:
    """Histograms of transactions per customer and total spend per customer, with medians."""
    per_customer = (
        tx.where(F.col(CUSTOMER_KEY).isNotNull())
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.count("TransactionId").cast("double").alias("transaction_count"),
            F.coalesce(F.sum(nan_to_null("Amount")), F.lit(0.0)).alias("total_amount"),
        )
    )
    long = per_customer.select(
        F.explode(
            F.array(
                F.struct(F.lit("transaction_count").alias("series"), F.col("transaction_count").alias("value")),
                F.struct(F.lit("total_amount").alias("series"), F.col("total_amount").alias("value")),
            )
        ).alias("_s")
    ).select("_s.series", "_s.value")
    med = exact_quantiles(long, "value", {"median": 0.5}, by=["series"])
    out = histogram(long, bins).join(F.broadcast(med), "series", "left")
    return out.orderBy(column_order(["transaction_count", "total_amount"], "series"), "bin")


def value_counts(tx: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Rows per distinct non-null value of each categorical column, commonest first."""
    long = tx.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_s")
    ).select("_s.column", "_s.value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(column_order(columns), F.col("count").desc(), F.col("value").asc())


def cardinality(tx: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values of each text column (values compared as stored).

    Each column has an aggregate of its own, so that a task holds values of one column and not rows as wide as all.
    """
    columns = list(columns) if columns is not None else string_columns(tx)
    counts = [tx.agg(F.count_distinct(c).alias("distinct_values")).select(F.lit(c).alias("column"), "distinct_values") for c in columns]
    return reduce(DataFrame.unionByName, counts)


def approx_cardinality(tx: DataFrame, columns: Sequence[str] | None = None, size: int = 16) -> DataFrame:
    """Approximate distinct counts from HyperLogLog sketches of up to 2**size bytes a column.

    Small counts are exact; large ones are off by about 0.4% (one standard deviation at the default size).
    """
    columns = list(columns) if columns is not None else string_columns(tx)
    one = tx.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, size)).alias(c) for c in columns])
    return _one_row_to_long(one, columns, "distinct_values").orderBy(column_order(columns))


def _one_row_to_long(one: DataFrame, columns: Sequence[str], value_name: str) -> DataFrame:
    return one.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias(value_name)) for c in columns])).alias("_s")
    ).select("_s.column", f"_s.{value_name}")


def _pair_stats(tx: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Co-moments of each pair over rows where both are present, and whether either side is
    constant there (min = max), which makes the correlation undefined. One row.

    The pairs are grouped rows of a long table: an aggregate with a column for each measure of each pair is too
    large for the JVM to compile."""
    cols = {c: nan_to_null(F.col(c).cast("double")) for pair in pairs for c in pair}
    values = F.array(*[F.struct(F.lit(i).alias("pair"), cols[a].alias("y"), cols[b].alias("x")) for i, (a, b) in enumerate(pairs)])
    measures = {
        "sxy": F.regr_sxy("y", "x"),
        "sxx": F.regr_sxx("y", "x"),
        "syy": F.regr_syy("y", "x"),
        "const": (F.min("x") == F.max("x")) | (F.min("y") == F.max("y")),
    }
    both = tx.select(F.inline(values)).where("x is not null and y is not null")
    found = both.groupBy("pair").agg(*[m.alias(name) for name, m in measures.items()])
    return found.agg(*[F.max(F.when(F.col("pair") == i, F.col(m))).alias(f"{m}{i}") for i in range(len(pairs)) for m in measures])


def _corr_from(i: int) -> Column:
    r = F.try_divide(F.col(f"sxy{i}"), F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}")))
    return F.when(~F.coalesce(F.col(f"const{i}"), F.lit(True)), round_half_even(r, 2))


def correlation_matrix(tx: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present, 2 places.

    Computed from co-moments (regr_sxy, regr_sxx, regr_syy) in one aggregate; a constant
    column gives null instead of a division error.
    """
    columns = list(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    one = _pair_stats(tx, pairs)
    index = {p: i for i, p in enumerate(pairs)}
    rows = []
    for a in columns:
        for b in columns:
            i = index.get((a, b), index.get((b, a)))
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), _corr_from(i).alias("corr")))
    return one.select(F.explode(F.array(*rows)).alias("_s")).select("_s.col_a", "_s.col_b", "_s.corr")


def target_correlation(tx: DataFrame, target: str = "FraudResult", columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Each numeric column's correlation with the target, strongest first."""
    pairs = [(c, target) for c in columns]
    one = _pair_stats(tx, pairs)
    rows = [F.struct(F.lit(c).alias("column"), _corr_from(i).alias("corr")) for i, c in enumerate(columns)]
    out = one.select(F.explode(F.array(*rows)).alias("_s")).select("_s.column", "_s.corr")
    return out.orderBy(F.col("corr").desc_nulls_last(), F.col("column").asc())


def missing_values(tx: DataFrame) -> DataFrame:
    """Null (and NaN, for floating columns) count and percentage per column, worst first."""
    fields = tx.schema.fields

    def missing(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    one = tx.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(f)).alias(f.name) for f in fields])
    rows = [F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("missing")) for f in fields]
    out = one.select("_rows", F.explode(F.array(*rows)).alias("_s")).select(
        F.col("_s.column").alias("column"),
        F.col("_s.missing").alias("missing"),
        round_half_even(F.lit(100.0) * F.col("_s.missing") / F.col("_rows"), 4).alias("missing_pct"),
    )
    return out.orderBy(F.col("missing_pct").desc(), F.col("column").asc())


def _fences(tx: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    long = long_values(tx, columns)
    q = exact_quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["column"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("lower", F.col("q1") - 1.5 * F.col("iqr")).withColumn("upper", F.col("q3") + 1.5 * F.col("iqr"))
    return long, q


def iqr_outliers(tx: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Interquartile fences and the count and share of values strictly outside them."""
    long, q = _fences(tx, columns)
    v = F.col("value")
    counts = (
        long.join(F.broadcast(q.select("column", "lower", "upper")), "column")
        .groupBy("column")
        .agg(F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("outliers"), F.count(v).alias("_n"))
    )
    out = q.join(counts, "column").select(
        "column", "q1", "q3", "iqr", "lower", "upper", "outliers", safe_ratio("outliers", "_n").alias("share")
    )
    return out.orderBy(column_order(columns))


def box_summary(tx: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Quartiles, median, whiskers (extreme values inside the fences) and outlier count."""
    long, q = _fences(tx, columns)
    v = F.col("value")
    inside_low = v >= F.col("lower")
    inside_high = v <= F.col("upper")
    agg = (
        long.join(F.broadcast(q.select("column", "lower", "upper")), "column")
        .groupBy("column")
        .agg(
            F.min(F.when(inside_low, v)).alias("whisker_low"),
            F.max(F.when(inside_high, v)).alias("whisker_high"),
            F.count_if(~inside_low | ~inside_high).alias("outliers"),
        )
    )
    out = q.join(agg, "column").select("column", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
    return out.orderBy(column_order(columns))


def customer_stats(tx: DataFrame) -> DataFrame:
    """Per customer: count, total and mean spend, first and last time, categories, fraud, tenure."""
    a = nan_to_null("Amount")
    t = _time_of(tx)
    agg = (
        tx.where(F.col(CUSTOMER_KEY).isNotNull())
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.count("TransactionId").alias("TransactionCount"),
            F.coalesce(F.sum(a), F.lit(0.0)).alias("TotalAmount"),
            F.avg(a).alias("AvgAmount"),
            F.min(t).alias("FirstTransaction"),
            F.max(t).alias("LastTransaction"),
            F.count_distinct("ProductCategory").alias("UniqueProducts"),
            F.coalesce(F.sum("FraudResult"), F.lit(0)).cast("bigint").alias("FraudCount"),
        )
    )
    return agg.withColumn("TenureDays", whole_days("FirstTransaction", "LastTransaction"))


def fraud_comparison(tx: DataFrame) -> DataFrame:
    """Mean amount, mean value and transaction count of fraudulent against legitimate rows."""
    label = F.when(F.col("FraudResult") == 0, "Not Fraud").when(F.col("FraudResult") == 1, "Fraud")
    out = (
        tx.where(F.col("FraudResult").isNotNull())
        .groupBy("FraudResult")
        .agg(
            F.avg(nan_to_null("Amount")).alias("AvgAmount"),
            F.avg("Value").alias("AvgValue"),
            F.count("TransactionId").alias("Count"),
        )
    )
    return out.select("FraudResult", label.alias("FraudLabel"), "AvgAmount", "AvgValue", "Count").orderBy("FraudResult")


def fraud_rate_by_category(tx: DataFrame, category: str = "ProductCategory") -> DataFrame:
    """Known fraud flags, frauds and fraud rate per category as stored, riskiest first."""
    out = (
        tx.where(F.col(category).isNotNull())
        .groupBy(category)
        .agg(F.count("FraudResult").alias("Total"), F.coalesce(F.sum("FraudResult"), F.lit(0)).cast("bigint").alias("Fraud"))
    )
    out = out.withColumn("FraudRate", safe_ratio("Fraud", "Total"))
    return out.orderBy(F.col("FraudRate").desc_nulls_last(), F.col(category).asc())


def preview(tx: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows by TransactionId (nulls last), all other columns breaking ties."""
    keys = [F.col("TransactionId").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tx.columns if c != "TransactionId"]
    return tx.orderBy(*keys).limit(n)


def approx_customer_medians(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per customer: exact count of amounts and a sketch median (rank error at most n / accuracy)."""
    a = nan_to_null("Amount")
    return (
        tx.where(F.col(CUSTOMER_KEY).isNotNull() & a.isNotNull())
        .groupBy(CUSTOMER_KEY)
        .agg(F.count(a).alias("amounts"), F.percentile_approx(a, 0.5, accuracy).alias("median_amount"))
    )
