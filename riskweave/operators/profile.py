"""Profiling of the labelled history: counts, class balance and nulls.

Each profile is one aggregate over the table, so Spark computes it in a
single scan with map-side partial aggregation; nothing but the few result
numbers leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LABEL_COL


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, every row counted."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def class_distribution(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Rows per label value, in ascending label order."""
    return df.groupBy(label_col).agg(F.count(F.lit(1)).alias("count")).orderBy(label_col)


def null_counts(df: DataFrame) -> DataFrame:
    """One row with ``<column>`` = number of nulls in that column, for all columns.

    NaN is a value, not a null.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def null_profile(df: DataFrame, keep_zero: bool = False) -> DataFrame:
    """One row per column with its null count (``column_name``, ``null_count``).

    Counts every column in one aggregate, then turns the single wide row
    into long form.  Columns with no nulls are left out unless ``keep_zero``.
    """
    wide = null_counts(df)
    long = wide.unpivot([], df.columns, "column_name", "null_count")
    if not keep_zero:
        long = long.where(F.col("null_count") > 0)
    return long


def label_counts(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """One row: ``legit_count`` (label 0) and ``fraud_count`` (label 1)."""
    y = F.col(label_col)
    return df.agg(F.count_if(y == 0).alias("legit_count"), F.count_if(y == 1).alias("fraud_count"))


def imbalance_ratio(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """One row: label counts and ``ratio`` = legit / fraud (null without fraud rows).

    The ratio is the training weight of a fraud row, which gives both
    classes the same total weight.
    """
    return label_counts(df, label_col).withColumn(
        "ratio", F.try_divide(F.col("legit_count").cast("double"), F.col("fraud_count").cast("double"))
    )


def history_profile(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Rows, rows per label, class-weight ratio and the number of columns with nulls.

    All figures come from one aggregate, i.e. one scan of the table.
    """
    y = F.col(label_col)
    aggs = [
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(y == 0).alias("legit_count"),
        F.count_if(y == 1).alias("fraud_count"),
    ] + [F.max(F.col(c).isNull().cast("int")).alias(f"null__{c}") for c in df.columns]
    one = df.agg(*aggs)
    has_nulls = sum((F.coalesce(F.col(f"null__{c}"), F.lit(0)) for c in df.columns), F.lit(0))
    return one.select(
        "row_count", "legit_count", "fraud_count",
        F.try_divide(F.col("legit_count").cast("double"), F.col("fraud_count").cast("double")).alias("ratio"),
        has_nulls.cast("int").alias("null_columns"),
    )
