"""Cutting lineage in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskweave.plans.workspace import shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in ``spark.checkpoint.dir``, which all executors share."""
    shared_root(df.sparkSession)
    return df.checkpoint()
