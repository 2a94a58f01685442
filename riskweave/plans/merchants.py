"""Jobs that look for merchants where card numbers may have leaked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import merchants
from . import history as history_jobs
from .workspace import materialize, run_folder


def merchant_shared_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of cards that every two merchants have in common, also where it is none.

    Shows whose customers are at risk when one merchant leaks card numbers.
    """
    sketches = merchants.card_sketches(history_jobs.load(spark, data_dir))
    return merchants.shared_cards(materialize(sketches, run_folder(spark, data_dir, "merchant_sketches")))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants, alone or in pairs, that at least two stolen cards used before their first fraud.

    A high ``lift`` marks places where card numbers may have been stolen.
    """
    uses = merchants.merchants_before_fraud(history_jobs.load(spark, data_dir))
    return merchants.purchase_points(materialize(uses, run_folder(spark, data_dir, "purchase_points")))


COMMON_PURCHASE_POINTS_SQL = """
WITH first_fraud AS (SELECT cc_num, min(unix_time) FILTER (WHERE is_fraud = 1) AS t FROM card_history GROUP BY cc_num),
uses AS (SELECT DISTINCT cc_num, merchant, t IS NOT NULL AS stolen FROM card_history JOIN first_fraud USING (cc_num)
         WHERE merchant IS NOT NULL AND (t IS NULL OR unix_time < t)),
points AS (SELECT merchant AS merchant_a, NULL AS merchant_b, stolen FROM uses
           UNION ALL SELECT a.merchant, b.merchant, a.stolen FROM uses a JOIN uses b ON a.cc_num = b.cc_num AND a.merchant < b.merchant),
counted AS (SELECT merchant_a, merchant_b, count(*) FILTER (WHERE stolen) AS stolen_cards,
                   count(*) FILTER (WHERE NOT stolen) AS clean_cards FROM points GROUP BY ALL)
SELECT merchant_a, merchant_b, stolen_cards, clean_cards,
       (stolen_cards / (SELECT count(t) FROM first_fraud)) / (nullif(clean_cards, 0) / (SELECT count(*) - count(t) FROM first_fraud)) AS lift
FROM counted WHERE stolen_cards >= 2
"""
