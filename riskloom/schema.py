"""Declared schemas and column orders shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of a raw payment-transaction export, in file order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("TransactionId", T.StringType()),
        T.StructField("BatchId", T.StringType()),
        T.StructField("AccountId", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
        T.StructField("CountryCode", T.IntegerType()),
        T.StructField("ProviderId", T.StringType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Value", T.LongType()),
        T.StructField("TransactionStartTime", T.StringType()),
        T.StructField("PricingStrategy", T.IntegerType()),
        T.StructField("FraudResult", T.IntegerType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Parsed UTC instant added to the typed transaction table.
TIME_COLUMN = "TransactionTime"

# The 22 behavioural features of the customer aggregation, in output order, with their types.
CUSTOMER_FEATURE_TYPES = [
    ("TotalTransactions", "bigint"),
    ("UniqueBatches", "bigint"),
    ("TotalAmount", "double"),
    ("AvgAmount", "double"),
    ("StdAmount", "double"),
    ("MaxAmount", "double"),
    ("MinAmount", "double"),
    ("MedianAmount", "double"),
    ("TotalValue", "bigint"),
    ("AvgValue", "double"),
    ("MaxValue", "bigint"),
    ("UniqueProducts", "bigint"),
    ("UniqueCategories", "bigint"),
    ("UniqueProviders", "bigint"),
    ("UniqueChannels", "bigint"),
    ("FraudCount", "bigint"),
    ("PositiveCount", "bigint"),
    ("NegativeCount", "bigint"),
    ("FraudRate", "double"),
    ("PositiveAmountRatio", "double"),
    ("TenureDays", "bigint"),
    ("TransactionVelocity", "double"),
]
CUSTOMER_FEATURES = [name for name, _ in CUSTOMER_FEATURE_TYPES]

RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]

# The 25 model features in the order every model is trained and scored with.
MODEL_FEATURES = CUSTOMER_FEATURES + RFM_COLUMNS

# Features that are whole numbers in a scoring record (the others are real numbers).
INTEGER_FEATURES = [
    "UniqueBatches",
    "UniqueProducts",
    "UniqueCategories",
    "UniqueProviders",
    "UniqueChannels",
    "FraudCount",
    "PositiveCount",
    "NegativeCount",
    "TenureDays",
    "Recency",
    "Frequency",
]

LABEL = "is_high_risk"
CLUSTER = "Cluster"
# The label derives from the first three; the last one repeats Frequency.
LABEL_SOURCES = ["Recency", "Frequency", "Monetary", "TotalTransactions"]
CUSTOMER_KEY = "CustomerId"

# Column names that the customer aggregation reads; constant-column removal never drops these.
AGGREGATION_INPUTS = [
    "TransactionId",
    "BatchId",
    "CustomerId",
    "ProductId",
    "ProductCategory",
    "ProviderId",
    "ChannelId",
    "Amount",
    "Value",
    "FraudResult",
    "TransactionStartTime",
    TIME_COLUMN,
]
