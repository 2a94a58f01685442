"""Feature encoding: vocabularies, one-hot blocks and the assembled vector.

The model pipeline uses Spark ML's own stages (StringIndexer,
OneHotEncoder, VectorAssembler), so vocabularies are learned from the
training rows only and travel with the saved model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def vocabulary(df: DataFrame, columns=CATEGORICAL_FEATURES) -> DataFrame:
    """Label-to-index vocabulary of each categorical column.

    One row per (column_name, label): ``label_count`` rows carry the label,
    ``label_index`` runs from 0 by count descending then label ascending
    (code-point order), and ``vector_width`` is the column's number of labels.
    This is the order StringIndexer uses; null is not a label.

    The columns are stacked into (column_name, label) pairs and counted
    with one partial-aggregated shuffle; only distinct labels reach the
    ranking window, which is partitioned by column.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in columns
    ])).alias("p")).select("p.*").where(F.col("label").isNotNull())
    counts = pairs.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("label_count"))
    by_col = Window.partitionBy("column_name")
    ranked = Window.partitionBy("column_name").orderBy(F.desc("label_count"), F.asc("label"))
    return counts.select(
        "column_name", "label", "label_count",
        (F.row_number().over(ranked) - 1).cast("int").alias("label_index"),
        F.count(F.lit(1)).over(by_col).cast("int").alias("vector_width"),
    )


def feature_stages(categorical=CATEGORICAL_FEATURES, numerics=NUMERIC_FEATURES,
                   features_col: str = "features") -> list:
    """Indexers, encoders and assembler of the model's feature vector.

    Null and unseen categories get the extra index ``n`` (the number of
    labels), which the encoder's dropped last slot turns into an all-zero
    block.  The assembler skips rows with a null or NaN numeric input.
    """
    categorical = list(categorical)
    stages = []
    if categorical:
        # One indexer over all columns learns every vocabulary in a single pass.
        stages.append(StringIndexer(inputCols=categorical, outputCols=[f"{c}_index" for c in categorical],
                                    handleInvalid="keep", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=[f"{c}_index" for c in categorical],
                                    outputCols=[f"{c}_vec" for c in categorical], dropLast=True))
    assembler = VectorAssembler(inputCols=list(numerics) + [f"{c}_vec" for c in categorical],
                                outputCol=features_col, handleInvalid="skip")
    return stages + [assembler]


def feature_pipeline(categorical=CATEGORICAL_FEATURES, numerics=NUMERIC_FEATURES) -> Pipeline:
    """Unfitted pipeline of the feature stages alone."""
    return Pipeline(stages=feature_stages(categorical, numerics))


def encoded_features(fitted_features, df: DataFrame, keep=("_c0",)) -> DataFrame:
    """Dense feature arrays of the rows the assembler keeps.

    ``fitted_features`` is a fitted feature pipeline (or a full model whose
    stages include it).  Output: ``keep`` columns and ``features`` as
    array<double>.  Conversion from ML vectors runs in the JVM.
    """
    out = fitted_features.transform(df)
    return out.select(*keep, vector_to_array("features").alias("features"))


def model_vocabulary(fitted_model) -> list[tuple[str, list[str]]]:
    """(input column, labels) of every column a fitted StringIndexer of a model encodes."""
    from pyspark.ml.feature import StringIndexerModel

    out = []
    for s in fitted_model.stages:
        if isinstance(s, StringIndexerModel):
            if s.isSet("inputCol"):
                out.append((s.getInputCol(), list(s.labels)))
            else:
                out += [(c, list(labels)) for c, labels in zip(s.getInputCols(), s.labelsArray)]
    return out
