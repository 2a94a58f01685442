"""Jobs that watch the model at work: inputs, drift, card behaviour, cut-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import LABEL_COL, NUMERIC_FEATURES
from ..functions.eventtime import parse_utc_time
from ..operators import behaviour, drift, evaluate, groups, spread
from ..sources import landed, topic
from ..sources.schemas import EVENT_FIELDS
from . import history as history_jobs
from . import landed as landed_jobs
from . import model as model_jobs
from . import topic as topic_jobs
from .workspace import materialize, run_folder


def card_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the card of each payment did before it."""
    return behaviour.card_behaviour(history_jobs.load(spark, data_dir))


CARD_BEHAVIOUR_SQL = """
WITH h AS (SELECT DISTINCT _c0, is_fraud, cc_num, merchant, unix_time,
                  CASE WHEN NOT isnan(amt) THEN amt END AS amount FROM card_history)
SELECT a._c0, a.is_fraud, a.unix_time - max(b.unix_time) AS past_seconds, count(b._c0) AS past_count,
       avg(b.amount) AS past_avg_amount,
       count(b._c0) FILTER (WHERE b.unix_time >= a.unix_time - 86400) AS day_count,
       coalesce(sum(b.amount) FILTER (WHERE b.unix_time >= a.unix_time - 86400), 0) AS day_amount,
       CASE WHEN a.merchant IS NOT NULL THEN count(*) FILTER (WHERE b.merchant = a.merchant) > 0 END AS merchant_seen
FROM h a LEFT JOIN h b ON b.cc_num = a.cc_num AND b.unix_time < a.unix_time
GROUP BY a._c0, a.is_fraud, a.unix_time, a.merchant
"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of the topic's events against those of the history."""
    events = topic.decode_events(topic_jobs.load_records(spark, data_dir), keep=("value",))
    return drift.drift_report(history_jobs.load(spark, data_dir), events.where(topic.record_class(decoded=True).isNull()))


def daily_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day (UTC) and numeric model inputs of each payment of the history and the topic."""
    def on_day(rows: DataFrame, seconds) -> DataFrame:
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / behaviour.DAY).cast("int"))
        return rows.select(day.alias("day"), *NUMERIC_FEATURES).where("day is not null")

    live = topic_jobs.decoded(spark, data_dir)
    return on_day(history_jobs.load(spark, data_dir), F.col("unix_time")).unionByName(
        on_day(live, F.unix_seconds(parse_utc_time("trans_date_trans_time"))))


def model_input_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the numeric model inputs per month, told from small daily summaries.

    The summaries are written to a folder of their own, so other periods can be
    compared later without reading the payments again.
    """
    summaries = materialize(spread.daily_summaries(daily_inputs(spark, data_dir)), run_folder(spark, data_dir, "daily_inputs"))
    return spread.monthly_spread(summaries)


def error_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good payments stopped and fraud missed on the test side, by gender, state and decade of birth."""
    customers = history_jobs.load(spark, data_dir).select("_c0", "gender", "state", "dob").dropDuplicates(["_c0"])
    scored = model_jobs.batch_score(spark, data_dir).join(customers, "_c0", "left")
    return groups.error_rates(scored, {"gender": groups.plain("gender"), "state": groups.plain("state"), "birth_decade": groups.birth_decade()})


def choose_decision_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cut-off from 0 to 100 would have stopped on the test side, and the best by F1.

    Payments are summed up by the highest cut-off that still stops them; all
    else is running sums over those 102 rows.
    """
    scored = model_jobs.scored_test_rows(spark, data_dir)
    highest = (F.ceil(F.col("probability") * 100) - 1).cast("int")
    fraud, legit = F.col(LABEL_COL) == 1, F.col(LABEL_COL) == 0
    levels = scored.groupBy(highest.alias("cutoff")).agg(
        F.count_if(fraud).alias("fraud"), F.count_if(legit).alias("legit"), F.sum(F.when(fraud, F.col("amt"))).alias("amount"))
    every = spark.range(-1, 101).select(F.col("id").cast("int").alias("cutoff")).join(levels, "cutoff", "left")
    stopped = Window.orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, 0)
    missed = Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)

    def total(name, over, none=0):
        return F.coalesce(F.sum(name).over(over), F.lit(none))

    counts = every.select(
        "cutoff", total("fraud", stopped).alias("tp"), total("legit", stopped).alias("fp"), total("fraud", missed).alias("fn"),
        total("amount", stopped, 0.0).alias("fraud_amount_stopped"), total("amount", missed, 0.0).alias("fraud_amount_missed"))
    rated = counts.where("cutoff >= 0").withColumns(evaluate.fraud_metric_columns())
    best = F.row_number().over(Window.orderBy(F.desc("fraud_f1"), "cutoff")) == 1
    return rated.select("cutoff", F.col("tp").alias("fraud_stopped"), F.col("fp").alias("legit_stopped"), "fraud_amount_stopped",
                        "fraud_amount_missed", "fraud_precision", "fraud_recall", "fraud_f1", best.alias("best"))


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record and landed line: event fields, where and when it arrived, and ``reason`` if it has no use."""
    place = ("source", "arrived_at", "partition", "offset", "file_name", "line_no")
    records = topic.decode_events(topic_jobs.load_records(spark, data_dir), keep=("kafka_timestamp", "partition", "offset", "value"))
    records = records.select(
        *EVENT_FIELDS, F.lit("topic").alias("source"), F.col("kafka_timestamp").alias("arrived_at"), "partition", "offset",
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
        topic.record_class(decoded=True).alias("reason"))
    lines = landed_jobs.load_lines(spark, data_dir).withColumn("text", landed.clean_line("line"))
    lines = lines.select("file_name", "file_mtime", "line_no", "text", topic.decoded_once(F.col("text")).alias("decoded"))
    lines = lines.select("file_name", "file_mtime", "line_no", "text", *topic.event_fields("decoded")).select(
        *EVENT_FIELDS, F.lit("file").alias("source"), F.col("file_mtime").alias("arrived_at"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), "file_name", "line_no",
        landed.line_class("text", topic.all_fields_null()).alias("reason"))
    unnamed = F.when(F.col("trans_num").isNull(), F.coalesce("reason", F.lit("no_trans_num")))
    return records.unionByName(lines).select(*EVENT_FIELDS, *place, unnamed.alias("reason"))


def merge_event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live transaction once, as it first arrived, with its number of copies.

    Writes two tables to a new folder: ``transactions``, which is returned, and
    ``quarantine`` with the source, position and reason of what has no
    transaction number.
    """
    folder = run_folder(spark, data_dir, "merged_events")
    everything = arrivals(spark, data_dir)
    everything.where("reason is not null").select(
        "source", "partition", "offset", "file_name", "line_no", "arrived_at", "reason").write.parquet(f"{folder}/quarantine")
    on_topic_first = F.when(F.col("source") == "topic", 0).otherwise(1)
    order = F.struct("arrived_at", on_topic_first, "partition", "offset", "file_name", "line_no")
    fields = [f for f in EVENT_FIELDS if f != "trans_num"]
    merged = everything.where("reason is null").groupBy("trans_num").agg(
        F.min_by(F.struct(*fields, "arrived_at", "source"), order).alias("first"), F.count(F.lit(1)).alias("copies"))
    merged = merged.select("trans_num", "first.*", "copies").select(*EVENT_FIELDS, "arrived_at", "source", "copies")
    return materialize(merged, f"{folder}/transactions")
