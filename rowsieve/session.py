"""Session settings every job relies on.

Timestamps without a zone are read as UTC and calendar days are UTC days, so
each job pins the session time zone to UTC. Adaptive execution is switched on
so that joins and aggregations are re-planned with runtime sizes, and skewed
join partitions (a reseller customer, a gift-card SKU) are split. Tables are
written with Zstandard, which takes less space than the default.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to ``spark`` and return it."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def store_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    What reads the result several times gets the same rows each time, and joins
    against it can split a skewed key, which Spark does not do right after an
    aggregation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``store_once`` for as long as the block runs; the files are removed after it."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/rowsieve-{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that need to cut lineage or stage files write beneath it. On a cluster
    it must be set by whoever starts the session: a machine-local default would
    not be visible to other executors, so none is guessed. A local-mode session
    runs on one machine, so there a new local folder is made when none is set.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="rowsieve-checkpoints-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return value
