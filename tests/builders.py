"""Small transaction tables built inside the tests."""

from __future__ import annotations

from riskloom.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from riskloom.sources.transactions import typed_transactions

DEFAULTS = {
    "AccountId": "A1",
    "SubscriptionId": "S1",
    "CurrencyCode": "UGX",
    "CountryCode": 256,
    "PricingStrategy": 2,
}


def transactions(spark, rows: list[dict]):
    """Rows given as dicts of the columns that matter; the others get plain defaults or null."""
    full = [tuple(r.get(c, DEFAULTS.get(c)) for c in TRANSACTION_COLUMNS) for r in rows]
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


def typed(spark, rows: list[dict]):
    return typed_transactions(transactions(spark, rows))


# Made up for the tests: one customer with a refund and a confirmed fraud, and one with a single purchase.
AGGREGATION_ROWS = [
    dict(CustomerId="M7", TransactionId="w-31", BatchId="b-10", Amount=2400.0, Value=2450, ProductId="tv-5", ProductCategory="tv",
         ProviderId="north", ChannelId="web", FraudResult=0, TransactionStartTime="2024-04-02T08:15:00Z"),
    dict(CustomerId="M7", TransactionId="w-32", BatchId="b-10", Amount=-600.0, Value=600, ProductId="film-9", ProductCategory="movies",
         ProviderId="north", ChannelId="till", FraudResult=1, TransactionStartTime="2024-04-05T20:45:00Z"),
    dict(CustomerId="M7", TransactionId="w-40", BatchId="b-11", Amount=900.0, Value=900, ProductId="tv-5", ProductCategory="tv",
         ProviderId="south", ChannelId="web", FraudResult=0, TransactionStartTime="2024-04-10T07:00:00Z"),
    dict(CustomerId="K3", TransactionId="w-35", BatchId="b-12", Amount=75.0, Value=80, ProductId="sim-1", ProductCategory="airtime",
         ProviderId="south", ChannelId="phone", FraudResult=0, TransactionStartTime="2024-04-03T12:00:00Z"),
]
