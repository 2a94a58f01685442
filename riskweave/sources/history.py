"""Loading the labelled transaction history.

The history arrives either as a Parquet table or as a header CSV export
whose first, unnamed column is the export's row number (``_c0``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LABEL_COL, NUMERIC_FEATURES
from .schemas import HISTORY_SCHEMA


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history table (Parquet) with its declared column order."""
    return spark.read.parquet(path).select(*[f.name for f in HISTORY_SCHEMA.fields])


def read_history_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read a header CSV export of the history.

    With ``infer_types`` the column types are inferred from the data, as a
    quick exploratory load does; which columns then count as text (and so
    as categorical features) depends on what inference finds.  Otherwise the
    declared 23-column schema is applied, which needs no extra pass over the
    file and fixes the feature set.
    """
    reader = spark.read.option("header", True).option("multiLine", False).option("escape", '"')
    if infer_types:
        df = reader.option("inferSchema", True).csv(path)
    else:
        df = reader.schema(HISTORY_SCHEMA).option("enforceSchema", False).csv(path)
    if "_c0" not in df.columns and df.columns and df.columns[0] == "":
        df = df.withColumnRenamed("", "_c0")
    return df


def write_history_csv(df: DataFrame, path: str) -> None:
    """Export the history as a header CSV folder (a new path), one file per partition."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def quarantine_reason(label_col: str = LABEL_COL, numerics=NUMERIC_FEATURES):
    """Why a history row cannot be used for training, or null when it can.

    Checks, first failure wins: the label is 0 or 1, then each numeric
    input is present and not NaN.
    """
    reason = F.when(~F.coalesce(F.col(label_col).isin(0, 1), F.lit(False)), F.lit("label_invalid"))
    for c in numerics:
        x = F.col(c)
        reason = reason.when(x.isNull() | F.isnan(x), F.lit(f"{c}_missing"))
    return reason


def tag_history(df: DataFrame) -> DataFrame:
    """Add the quarantine ``reason`` column (null for rows fit for training)."""
    return df.withColumn("reason", quarantine_reason())


def ingest_history(df: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Route history rows into a typed good table and a quarantine table.

    One pass over the input writes ``out_path`` (a new path) partitioned by ``status``:
    good rows, unchanged, under ``status=good`` and bad rows, unchanged plus
    their reason, under ``status=quarantine``.  Returns the (good,
    quarantine) tables as read back from storage.
    """
    status = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    tagged = tag_history(df).withColumn("status", status)
    tagged.write.mode("errorifexists").partitionBy("status").parquet(out_path)
    stored = df.sparkSession.read.parquet(out_path)
    good = stored.where(F.col("status") == "good").drop("status", "reason")
    bad = stored.where(F.col("status") == "quarantine").drop("status")
    return good, bad
