"""Where jobs keep what they write: models, prepared tables, stream state.

Everything lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), so every
executor and a restarted driver can read it.  Only a local-mode session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Most rows that ``spread`` puts into one partition by default.
ROWS_PER_PARTITION = 200_000


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions when absent."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="riskweave-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """A folder for one input data folder's derived tables and models."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/riskweave/{tag}"


def run_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new, unique folder for one run of a stream or job."""
    return f"{dataset_root(spark, data_dir)}/runs/{name}-{uuid.uuid4().hex[:10]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write a frame once as Parquet and read it back, cutting its lineage.

    Later reads are stable (the same rows every time, even after executor
    loss) and do not recompute the plan.  An existing ``path`` is an error
    unless ``overwrite`` (jobs pass it only for folders they created).
    """
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame, partitions: int | None = None, rows: int = 0) -> DataFrame:
    """Deal the rows over ``partitions`` partitions.

    The default is the session's ``spark.sql.shuffle.partitions``, or more where
    ``rows``, the number of rows or a bound of it, would then put over
    ``ROWS_PER_PARTITION`` into one.

    Iterative work such as fitting a forest makes many passes over its input
    and samples it by partition, so it needs a number that doesn't depend on
    how the input's files were cut.  It also keeps the rows, a few hundred
    bytes each, and a task reads its partition whole in every pass.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions or max(usual, math.ceil(rows / ROWS_PER_PARTITION)))
