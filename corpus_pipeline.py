"""From raw documents to a training mix.

Each stage gets the documents that the one before it kept, works on all of them
and returns the rows that stay.  ``run`` writes every stage's result as Parquet
to the cluster's shared folder before the next one starts, so an executor lost
later costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.decontamination import without_benchmark
from riskweave.llm.language_id import fit_languages, in_known_languages
from riskweave.llm.line_dedup import without_repeated_lines
from riskweave.llm.mixing import mix_sources
from riskweave.llm.near_dedup import without_near_duplicates
from riskweave.llm.queries import MIX_WEIGHTS, mix_levels
from riskweave.plans.workspace import materialize, run_folder, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages learned from the labels."""
    return in_known_languages(docs, fit_languages(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document has, and documents of which nothing is left."""
    return without_repeated_lines(docs).where(F.col("text").rlike(r"\S"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pick documents so that domains, languages and sources get their weights."""
    return mix_sources(docs, mix_levels(docs), MIX_WEIGHTS, share=0.5, epochs=2)


STAGES = [
    ("language id", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    folder = run_folder(spark, sf_dir, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
