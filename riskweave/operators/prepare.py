"""Shaping the history for training: identifiers, features, weights, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import IDENTIFIER_COLUMNS, LABEL_COL, NUMERIC_FEATURES, WEIGHT_COL
from ..functions.split import keyed_side, random_side


def drop_identifiers(df: DataFrame, columns=IDENTIFIER_COLUMNS) -> DataFrame:
    """Drop identifier and personal columns; names that are absent are ignored."""
    return df.drop(*columns)


def select_features(schema: T.StructType, numerics=NUMERIC_FEATURES, label_col: str = LABEL_COL,
                    exclude=()) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature names derived from a schema.

    Numerics are fixed; categoricals are every remaining string column in
    schema order, except the label and names in ``exclude``.
    """
    skip = set(numerics) | {label_col} | set(exclude)
    categorical = [f.name for f in schema.fields
                   if isinstance(f.dataType, T.StringType) and f.name not in skip]
    return list(numerics), categorical


def feature_roles(numerics: list[str], categorical: list[str]) -> list[tuple[str, str, int]]:
    """(feature_name, role, ordinal) rows: numerics first, then categoricals."""
    rows = [(n, "numeric", i) for i, n in enumerate(numerics)]
    rows += [(c, "categorical", len(numerics) + i) for i, c in enumerate(categorical)]
    return rows


def add_class_weights(df: DataFrame, ratio: float, label_col: str = LABEL_COL,
                      weight_col: str = WEIGHT_COL) -> DataFrame:
    """Add the training weight: ``ratio`` for fraud rows, 1.0 for all others."""
    return df.withColumn(weight_col, F.when(F.col(label_col) == 1, F.lit(float(ratio))).otherwise(F.lit(1.0)))


def class_weight_ratio(df: DataFrame, label_col: str = LABEL_COL, missing: float | None = None) -> float:
    """Legit / fraud row count over the whole input.

    Without rows of one class there is no ratio: the result is ``missing``,
    or an error where that isn't given, as training needs both.  A single
    aggregate returns the two counts to the driver.
    """
    y = F.col(label_col)
    row = df.agg(F.count_if(y == 0).alias("legit"), F.count_if(y == 1).alias("fraud")).first()
    if missing is not None and not (row["legit"] and row["fraud"]):
        return missing
    return ratio_from_counts(row["legit"], row["fraud"])


def ratio_from_counts(legit: int, fraud: int) -> float:
    """Legit / fraud; raises when either class is absent."""
    if not fraud or not legit:
        raise ValueError(f"cannot weight classes: {legit} legitimate and {fraud} fraud rows; "
                         "training needs both labels")
    return legit / fraud


def with_keyed_split(df: DataFrame, key: str = "_c0", test_percent: int = 20, salt: str = "split") -> DataFrame:
    """Add ``split`` (train/test), a fixed function of the key alone.

    Repeated rows share their key and so their side, and every run gives
    the same split regardless of partitioning.
    """
    return df.withColumn("split", keyed_side(key, test_percent, salt))


def with_random_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` (train/test) by seeded Bernoulli sampling of rows."""
    return df.withColumn("split", random_side(test_fraction, seed))


def split_counts(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Rows and fraud rows per side of a split."""
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(label_col) == 1).alias("fraud_count"),
    )
