"""Small daily summaries of numeric columns, from which quantiles of any period can be told."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import NUMERIC_FEATURES

#: Size of a quantile sketch; ranks are off by less than half a percentage point, however many days are merged.
SKETCH_SIZE = 800
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def daily_summaries(rows: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """One row per ``day`` and feature: values, missing values (null or NaN) and a sketch of bounded size."""
    def summary(name: str):
        value = F.when(~F.isnan(F.col(name).cast("double")), F.col(name).cast("double"))
        return F.struct(F.lit(name).alias("feature_name"), F.count(value).alias("value_count"),
                        (F.count(F.lit(1)) - F.count(value)).alias("missing_count"),
                        F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))

    days = rows.groupBy("day").agg(F.array(*[summary(name) for name in features]).alias("features"))
    return days.select("day", F.inline("features"))


def monthly_spread(summaries: DataFrame) -> DataFrame:
    """Counts and quantiles per calendar month and feature, from the daily summaries alone."""
    filled = F.when(F.col("value_count") > 0, F.col("sketch"))
    months = summaries.groupBy(F.trunc("day", "month").alias("month"), "feature_name").agg(
        F.sum("value_count").alias("value_count"), F.sum("missing_count").alias("missing_count"),
        F.kll_merge_agg_double(filled, SKETCH_SIZE).alias("sketch"))
    quantiles = [F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return months.select("month", "feature_name", "value_count", "missing_count", *quantiles)
