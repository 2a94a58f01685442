"""Errors of the fraud model by groups of customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import LABEL_COL


def plain(name: str) -> Column:
    """A text in upper case without white space around it; null if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(name, r"^\s+|\s+$", "")), F.lit(""))


def birth_decade(name: str = "dob") -> Column:
    """First year of the decade of a date written ``yyyy-MM-dd`` or ``dd/MM/yyyy``; null if it is neither."""
    iso = F.regexp_replace(name, r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$2-$1")
    date = F.when(F.regexp_like(iso, F.lit(r"^\d{4}-\d{2}-\d{2}$")), F.try_to_date(iso, "yyyy-MM-dd"))
    return (F.floor(F.year(date) / 10) * 10).cast("string")


def error_rates(scored: DataFrame, groups: dict[str, Column]) -> DataFrame:
    """How often good payments are stopped and fraud is missed, for each value of each group column."""
    pairs = F.array(*[F.struct(F.lit(name).alias("group_column"), value.alias("group_value")) for name, value in groups.items()])
    legit, stopped = F.col(LABEL_COL) == 0, F.col("prediction") == 1
    fraud = F.col(LABEL_COL) == 1
    counts = scored.select(LABEL_COL, "prediction", F.inline(pairs)).groupBy("group_column", "group_value").agg(
        F.count_if(legit).alias("legit_count"), F.count_if(fraud).alias("fraud_count"),
        F.count_if(legit & stopped).alias("legit_stopped"), F.count_if(fraud & ~stopped).alias("fraud_missed"))
    return counts.withColumns({"false_alarm_rate": F.try_divide("legit_stopped", "legit_count"),
                               "miss_rate": F.try_divide("fraud_missed", "fraud_count")})
