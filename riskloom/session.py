"""Session settings that every job relies on, and where jobs keep their outputs."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times are UTC instants; the session zone decides how they print and split into parts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint dir). Only when neither is
    set, as in a local session, a folder under the SQL warehouse is named and registered.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(warehouse, "riskloom-checkpoints")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location for a job's written tables, models and stream checkpoints, under the shared folder."""
    return posixpath.join(checkpoint_root(spark), "outputs", *parts)
