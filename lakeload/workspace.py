"""Where jobs keep their durable state: table files, progress logs and checkpoints.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir`` (the
same folder ``DataFrame.checkpoint`` uses), so state survives the loss of any executor and is
visible to every node. Jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when the cluster names none."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder (for example on HDFS or S3)")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def location(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_root(spark), *[p.strip("/") for p in parts]])


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, never-used path under the shared folder, for one run's files."""
    return location(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored copy."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def has_data_files(spark: SparkSession, path: str, format: str = "parquet") -> bool:
    """Whether ``path`` holds readable data files of ``format``.

    Asked through the reader itself: a missing or empty location makes Spark report that the
    path does not exist or that no schema can be inferred.
    """
    try:
        spark.read.format(format).load(path).schema
        return True
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
