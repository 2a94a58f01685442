"""The training-data operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.decontamination import benchmark_matches
from riskweave.llm.embedding_dedup import embedding_groups
from riskweave.llm.language_id import fit_languages, label_languages
from riskweave.llm.language_model import score_texts
from riskweave.llm.line_dedup import without_repeated_lines
from riskweave.llm.mixing import mix_sources
from riskweave.llm.near_dedup import near_duplicates
from riskweave.llm.substring_dedup import repeated_passages
from riskweave.llm.surrogates import replace_personal_data
from riskweave.plans.workspace import table_path

#: For runs over shared test tables; a real corpus needs a secret of its own.
SURROGATE_KEY = b"replace this key in production"

#: The one large crawl gets as much weight as all curated sources together.
CRAWL = "src0"
MIX_WEIGHTS = {("crawl",): 1.0, ("curated",): 1.0}


def fold(column: str, folds: int) -> Column:
    """A number below ``folds`` that depends on an id alone."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of 35 words and more that the corpus repeats."""
    return repeated_passages(documents(spark, data_dir), width=35)


def replace_personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data and secrets."""
    return replace_personal_data(documents(spark, data_dir), SURROGATE_KEY)


def mix_levels(docs: DataFrame) -> dict[str, Column]:
    """The tree that budgets run down: domain, language, source."""
    domain = F.when(docs["source"] == CRAWL, "crawl").otherwise("curated")
    return {"domain": domain, "lang": docs["lang"], "source": docs["source"]}


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mix of half the corpus's size that gives each domain, language and source its weight."""
    docs = documents(spark, data_dir)
    return mix_sources(docs, mix_levels(docs), MIX_WEIGHTS, share=0.5, epochs=2)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return label_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of 13 words from which benchmark items."""
    found = benchmark_matches(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
    items = F.array_join("items", ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), "contaminated", "matches")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it stays for the group."""
    return near_duplicates(documents(spark, data_dir))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document by a model of six sevenths of them."""
    return score_texts(documents(spark, data_dir).select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out")))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that an earlier one has, up to two edits."""
    return without_repeated_lines(documents(spark, data_dir), counts=("n_lines", "n_removed"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that each embedding belongs to, and whether it stays for the group."""
    return embedding_groups(spark.read.parquet(table_path(data_dir, "embeddings")))
