"""An exactly maintained customer feature table, updated batch by batch.

Medians and distinct counts cannot be updated from running totals, so the store keeps a
ledger of the transactions it has taken in, with the columns that the features derive from, in buckets of
customers. Applying a batch:

1. writes the batch's rows to a new ledger folder of this attempt;
2. computes the features of the batch's customers, from these rows and what applied batches
   hold of the same buckets, and writes them to a new feature folder;
3. adds one row to the table of applied batches, which names the attempt.

Nothing is ever replaced, and only attempts named by that last row are read. A stop at any point
before it therefore leaves the store as it was, and the batch is simply done again; a batch that
is named already is skipped. A customer's features are those of the last batch that had them, so
a batch writes only its own customers.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.features import customer_features
from riskloom.schema import AGGREGATION_INPUTS, CUSTOMER_FEATURES, CUSTOMER_KEY
from riskloom.session import path_exists

APPLIED_SCHEMA = "batch_id string, attempt string, turn long"
# The typed time stands for its text.
LEDGER_COLUMNS = [c for c in AGGREGATION_INPUTS if c != "TransactionStartTime"]
# A batch with more customers has its features picked out after the aggregation, not its rows before.
FEW_CUSTOMERS = 100_000


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class CustomerFeatureStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, write_splits: int = 4):
        self.spark = spark
        # The layout is part of the location: a store with another bucket count is another store.
        layout = posixpath.join(root, f"buckets={buckets}")
        self.ledger_path = posixpath.join(layout, "ledger")
        self.table_path = posixpath.join(layout, "features")
        self.applied_path = posixpath.join(layout, "applied")
        self.buckets = buckets
        self.write_splits = write_splits

    def applied(self) -> DataFrame:
        """The batches taken in: batch_id, the attempt that succeeded, and its turn."""
        if path_exists(self.spark, self.applied_path):
            return self.spark.read.schema(APPLIED_SCHEMA).parquet(self.applied_path)
        return self.spark.createDataFrame([], APPLIED_SCHEMA)

    def _mark_applied(self, batch_id: str, attempt: str, turn: int) -> None:
        row = self.spark.createDataFrame([(batch_id, attempt, turn)], APPLIED_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.applied_path)

    def apply(self, typed_batch: DataFrame, batch_id: str) -> None:
        """Take in one batch of typed transactions under `batch_id` (idempotent per id)."""
        applied = self.applied()
        known, last = applied.agg(F.max(F.col("batch_id") == str(batch_id)), F.max("turn")).first()
        if known:
            return
        # Starts with a letter, so that no reader takes the folder's name for a number.
        attempt = f"a{uuid.uuid4().hex}"
        rows = typed_batch.select(LEDGER_COLUMNS).where(F.col(CUSTOMER_KEY).isNotNull()).withColumn("bucket", bucket_of(CUSTOMER_KEY, self.buckets))
        # Each bucket is written by up to `write_splits` tasks, so a hot customer's bucket is
        # not a single writer and the file count stays near buckets x splits.
        split = F.pmod(F.xxhash64(*[F.col(c) for c in LEDGER_COLUMNS]), F.lit(self.write_splits))
        laid_out = rows.repartition(self.buckets * self.write_splits, "bucket", split)
        laid_out.write.partitionBy("bucket").parquet(posixpath.join(self.ledger_path, f"attempt={attempt}"))

        columns = T.StructType([*rows.schema.fields, T.StructField("attempt", T.StringType())])
        ledger = self.spark.read.schema(columns).parquet(self.ledger_path)
        taken_in = ledger.where(F.col("attempt") == attempt)
        found_path = posixpath.join(self.table_path, f"attempt={attempt}")
        if last is None:
            # Nothing was taken in before, so that the batch holds all rows of its customers.
            customer_features(taken_in.drop("attempt", "bucket")).write.parquet(found_path)
            self._mark_applied(str(batch_id), attempt, 1)
            return
        touched = [r[0] for r in taken_in.select("bucket").distinct().collect()]
        earlier = ledger.where(F.col("bucket").isin(touched)).join(applied, "attempt", "left_semi")
        customers = taken_in.select(CUSTOMER_KEY).distinct().persist()
        few = customers.count() <= FEW_CUSTOMERS
        if few:
            earlier = earlier.join(F.broadcast(customers), CUSTOMER_KEY, "left_semi")
        found = customer_features(taken_in.unionByName(earlier).drop("attempt", "bucket"))
        if not few:
            found = found.join(customers, CUSTOMER_KEY, "left_semi")
        found.write.parquet(found_path)
        customers.unpersist()
        self._mark_applied(str(batch_id), attempt, last + 1)

    def table(self) -> DataFrame:
        """The current feature table: one row per customer taken in so far."""
        if not path_exists(self.spark, self.applied_path):
            raise FileNotFoundError(f"no feature table at {self.table_path}")
        written = self.spark.read.parquet(self.table_path).join(self.applied(), "attempt")
        latest = written.groupBy(CUSTOMER_KEY).agg(F.max_by(F.struct(*CUSTOMER_FEATURES), "turn").alias("latest"))
        return latest.select(CUSTOMER_KEY, "latest.*")
