"""Sessions for streams of many small micro-batches."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
BY_FILE_SYSTEM = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def stream_session(spark: SparkSession, checkpoint: str) -> SparkSession:
    """A session with the time zone and shuffle partitions of ``spark`` whose streams commit quickly to a checkpoint on a local disk.

    There, the default way to write checkpoints starts several processes for every
    file, which takes longer than a small micro-batch itself.  Other file systems
    and a manager that was chosen keep theirs.
    """
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    system = spark._jvm.org.apache.hadoop.fs.Path(checkpoint).getFileSystem(spark._jsc.hadoopConfiguration())
    if system.getScheme() == "file" and spark.conf.get(CHECKPOINT_MANAGER, None) is None:
        session.conf.set(CHECKPOINT_MANAGER, BY_FILE_SYSTEM)
    return session
