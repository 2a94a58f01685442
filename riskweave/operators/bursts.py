"""Quick runs of payments on one card."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .behaviour import DAY

#: Longest pause within a burst, in seconds.
PAUSE = 600


def payment_bursts(payments: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per run of two or more payments of a card, each at most ``pause`` seconds after the one before.

    ``payments`` has ``cc_num``, ``event_seconds``, ``merchant`` and ``amt``.
    Windows span one day of a card, and what happened on earlier days comes from
    one row per day, so a busy card is spread over many tasks.
    """
    rows = payments.withColumn("day", F.floor(F.col("event_seconds") / DAY))
    earlier = Window.partitionBy("cc_num").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    today = Window.partitionBy("cc_num", "day").orderBy("event_seconds")

    def joined_to_earlier_days(table: DataFrame, column: str, name: str) -> DataFrame:
        days = table.groupBy("cc_num", "day").agg(F.max(column).alias(name)).withColumn(name, F.max(name).over(earlier))
        return table.join(days, ["cc_num", "day"])

    seconds = joined_to_earlier_days(rows.select("cc_num", "day", "event_seconds").distinct(), "event_seconds", "days_before")
    last = F.coalesce(F.lag("event_seconds").over(today), F.col("days_before"))
    starts = F.when(last.isNull() | (F.col("event_seconds") - last > pause), F.col("event_seconds"))
    seconds = joined_to_earlier_days(seconds.withColumn("starts", starts), "starts", "open_start")
    start = F.coalesce(F.max("starts").over(today.rowsBetween(Window.unboundedPreceding, 0)), F.col("open_start"))
    amount = F.when(~F.isnan("amt"), F.col("amt"))
    return (rows.join(seconds.select("cc_num", "event_seconds", start.alias("start")), ["cc_num", "event_seconds"])
            .groupBy("cc_num", F.timestamp_seconds("start").alias("burst_start"))
            .agg(F.timestamp_seconds(F.max("event_seconds")).alias("burst_end"), F.count(F.lit(1)).alias("payment_count"),
                 F.count_distinct("merchant").alias("merchant_count"), F.sum(amount).alias("total_amount"), F.max(amount).alias("max_amount"))
            .where("payment_count > 1"))
