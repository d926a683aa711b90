"""Small helpers for output folders, through Hadoop's FileSystem API so that
they work the same on local disks, HDFS and object stores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by a Spark job is complete once the job committed,
    which is when the committer writes its success marker."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the session's shared checkpoint folder.

    ``spark.checkpoint.dir`` names a folder that every executor can reach; a
    machine-local temporary folder would not survive the loss of a node. If
    it is unset, the SQL warehouse folder is used.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        # The warehouse folder is the other location a cluster shares.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_gazetteer_work"
    return f"{base.rstrip('/')}/gazetteer/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, into a Parquet table of its own in the shared work folder, and
    read it back. The table takes a fraction of the space of a checkpoint."""
    path = shared_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
