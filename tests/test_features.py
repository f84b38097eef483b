from pyspark.sql import functions as F

from riskloom.operators import features
from riskloom.sources.transactions import load_transactions
from riskloom.sql_statements import sql_text
from tests.oracle import assert_same


def _tx(spark, d):
    return load_transactions(spark, f"{d}/transactions.parquet")


def test_customer_features_match_sql(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        out = features.customer_features(_tx(spark, d))
        assert_same(out, sql_text("customer_features"), d, keys=["CustomerId"])


def test_least_engaged_order_and_values(spark, sf_small):
    out = features.least_engaged_customers(_tx(spark, sf_small))
    assert_same(out, sql_text("least_engaged_customers"), sf_small, ordered=True)


def test_the_time_text_is_parsed_once_for_all_parts(spark):
    raw = spark.createDataFrame([("2024-03-05T14:02:11Z",)], "TransactionStartTime string")
    plan = features.time_features(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
