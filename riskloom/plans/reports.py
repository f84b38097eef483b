"""The exploratory report of a transaction table, written section by section."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame

from riskloom.operators import profiling


def eda_report(raw: DataFrame, tx: DataFrame, dictionary: DataFrame, out_dir: str) -> DataFrame:
    """Writes every profile section as Parquet under `out_dir/<section>` (overwriting) and
    returns one row per section with its row count and location.

    The typed table (`tx`: NaN amounts as null, times parsed) is written once first and every
    section reads its own columns from that copy, so the time text is parsed once rather than
    once per section. `raw` is used for its schema and for the verbatim preview.
    """
    spark = raw.sparkSession
    typed_path = posixpath.join(out_dir, "_typed_transactions")
    tx.write.mode("overwrite").parquet(typed_path)
    tx = spark.read.parquet(typed_path)
    sections = {
        "table_overview": profiling.table_overview(raw),
        "column_catalog": profiling.column_catalog(raw, dictionary),
        "time_span": profiling.time_span(tx),
        "portfolio_facts": profiling.portfolio_facts(tx),
        "describe": profiling.describe(tx),
        "skew_profile": profiling.skew_profile(tx),
        "amount_histogram": profiling.amount_histogram(tx),
        "customer_histogram": profiling.customer_histogram(tx),
        "value_counts": profiling.value_counts(tx),
        "cardinality": profiling.cardinality(tx),
        "correlation_matrix": profiling.correlation_matrix(tx),
        "target_correlation": profiling.target_correlation(tx),
        "missing_values": profiling.missing_values(tx.select(*raw.columns)),
        "iqr_outliers": profiling.iqr_outliers(tx),
        "box_summary": profiling.box_summary(tx),
        "customer_stats": profiling.customer_stats(tx),
        "fraud_comparison": profiling.fraud_comparison(tx),
        "fraud_rate_by_category": profiling.fraud_rate_by_category(tx),
        "preview": profiling.preview(raw),
    }
    index = []
    for name, df in sections.items():
        path = posixpath.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "section string, rows bigint, path string")
