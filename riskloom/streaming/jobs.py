"""Structured Streaming jobs: customer features kept current, and scoring as requests arrive.

Both read files as an unbounded stream with a declared schema and write through
`foreachBatch` into tables whose updates are idempotent per micro-batch, so Spark's
checkpointed offsets plus a replayed batch give exactly-once results after any stop.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.plans.scoring import QUARANTINE_COLUMNS, decide, validated_requests
from riskloom.schema import TRANSACTION_SCHEMA
from riskloom.session import path_exists
from riskloom.sources.transactions import typed_transactions
from riskloom.streaming.feature_store import CustomerFeatureStore, bucket_of

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def file_stream(spark: SparkSession, schema: T.StructType, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """Parquet files as a stream. `source` is a folder, or one file, which is then read from its
    folder through a file-name filter (the file source watches folders)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = posixpath.split(source.rstrip("/"))
    if name.endswith(".parquet") and "*" not in name:
        fs_path = spark._jvm.org.apache.hadoop.fs.Path(source)
        fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.isFile(fs_path):
            return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(query_writer, trigger: dict):
    q = query_writer.trigger(**trigger).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def customer_features_stream(
    spark: SparkSession, source: str, root: str, buckets: int = 16, max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> CustomerFeatureStore:
    """Stream raw transaction files into the feature store until the available input is read.

    Every row counts as in the batch job, late or repeated; restarting with the same `root`
    resumes from the checkpoint.
    """
    store = CustomerFeatureStore(spark, posixpath.join(root, "store"), buckets)
    stream = typed_transactions(file_stream(spark, TRANSACTION_SCHEMA, source, max_files_per_trigger))

    def apply(batch: DataFrame, epoch: int) -> None:
        store.apply(batch, f"e{epoch:09d}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", posixpath.join(root, "checkpoint"))
    _run(writer, trigger or {"availableNow": True})
    return store


def append_new_keys(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Append rows whose key is not yet stored; replaying the same rows adds nothing.

    Stored keys are read only from the bucket partitions the new rows fall into."""
    rows = df.dropDuplicates([key]).withColumn("bucket", bucket_of(key, buckets)).persist()
    new = rows
    if path_exists(df.sparkSession, path):
        stored = df.sparkSession.read.schema(rows.schema).parquet(path)
        touched = [r[0] for r in rows.select("bucket").distinct().collect()]
        seen = stored.where(F.col("bucket").isin(touched)).select(key, "bucket")
        new = rows.join(seen, [key, "bucket"], "left_anti")
    new.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)
    rows.unpersist()


def score_stream(
    spark: SparkSession, model: PipelineModel, source: str, root: str, buckets: int = 16,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Validate and score request files as they arrive; decisions and quarantined rejects are
    appended to keyed sink tables, so each request is decided exactly once across restarts."""
    decisions = posixpath.join(root, "decisions")
    rejects = posixpath.join(root, "quarantine")
    stream = file_stream(spark, REQUEST_SCHEMA, source, max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        v = validated_requests(batch).persist()
        append_new_keys(v.where(~F.col("is_valid")).select(*QUARANTINE_COLUMNS), rejects, "request_id", buckets)
        append_new_keys(decide(model, v), decisions, "request_id", buckets)
        v.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", posixpath.join(root, "checkpoint"))
    _run(writer, trigger or {"availableNow": True})
    # The declared columns: without an accepted request there is no file to read them from.
    columns = decide(model, validated_requests(spark.createDataFrame([], REQUEST_SCHEMA))).schema
    return spark.read.schema(columns).parquet(decisions)
