"""How far live events have moved from the history a model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from .evaluate import score_running_totals

#: Share that an empty group counts as, so that its logarithm exists.
LEAST_SHARE = 0.0001


def decile_edges(df: DataFrame, column: str) -> list[float]:
    """The nine smallest values with at least 1, 2, ... 9 tenths of the values at or below them.

    Exact, from running totals over the distinct values; empty without values.
    """
    value = F.col(column).cast("double")
    values = df.where(value.isNotNull() & ~F.isnan(value)).select(value.alias("value"), F.lit(1).alias("one"))
    totals = score_running_totals(values, "value", "one")
    up_to = F.col("P") - F.col("tp") + F.col("pos")
    edges = totals.agg(*[F.min(F.when(10 * up_to >= k * F.col("P"), F.col("s"))) for k in range(1, 10)]).first()
    return [e for e in edges if e is not None]


def feature_groups(df: DataFrame, edges: dict[str, list[float]], categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Rows per feature and group: each text, the number of edges below a number, null for a missing value."""
    def decile(name: str) -> Column:
        x = F.col(name).cast("double")
        below = sum((F.when(x > e, 1).otherwise(0) for e in edges[name]), F.lit(0))
        return F.when(x.isNotNull() & ~F.isnan(x), below.cast("string"))

    groups = {name: decile(name) for name in edges} | {name: F.col(name).cast("string") for name in categorical}
    pairs = F.array(*[F.struct(F.lit(name).alias("feature_name"), group.alias("group")) for name, group in groups.items()])
    return df.select(F.explode(pairs).alias("p")).groupBy("p.feature_name", "p.group").agg(F.count(F.lit(1)).alias("n"))


def drift_report(history: DataFrame, live: DataFrame, numerics=NUMERIC_FEATURES,
                 categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Per feature: share of missing values on both sides and the population stability index."""
    edges = {name: decile_edges(history, name) for name in numerics}
    sides = {"p": history, "q": live}
    counts = [feature_groups(df, edges, categorical).select(
        "feature_name", "group", *[(F.col("n") if side == s else F.lit(0)).alias(s) for s in sides])
        for side, df in sides.items()]
    feature = Window.partitionBy("feature_name")
    shares = counts[0].unionAll(counts[1]).groupBy("feature_name", "group").agg(F.sum("p").alias("p"), F.sum("q").alias("q")).select(
        "feature_name", "group", *[F.coalesce(F.try_divide(F.col(s), F.sum(s).over(feature)), F.lit(0.0)).alias(s) for s in sides])
    p, q = (F.when(F.col(s) == 0, LEAST_SHARE).otherwise(F.col(s)) for s in sides)
    missing = F.col("group").isNull()
    return shares.groupBy("feature_name").agg(
        F.sum(F.when(missing, F.col("p")).otherwise(0.0)).alias("history_missing"),
        F.sum(F.when(missing, F.col("q")).otherwise(0.0)).alias("live_missing"),
        F.sum((q - p) * F.log(q / p)).alias("psi"))
