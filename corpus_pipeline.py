"""From raw documents to token ids: language, near duplicates, benchmark leaks, secrets, tokens.

Every stage takes the documents that the one before kept and returns documents with the same columns; the last adds
``token_ids``. Stages are written to the session's shared folder, so a lost executor costs no more than one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgraph.llm import byte_bpe, credentials, decontaminate, language, similar_sets
from recordgraph.session import new_scratch_path
from recordgraph.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those for which no language is more likely than all others together."""
    model = language.fit(docs)
    return language.identify(docs, model).where(F.col("score") >= LEAST_LANGUAGE_SCORE).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and of repeated rows one."""
    groups = similar_sets.similar_documents(docs, shingle_words=5, percent=80)
    first = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, F.expr("doc_id <=> first"), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers, names or units."""
    found = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; the documents stay."""
    clean = credentials.redact(credentials.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids."""
    return byte_bpe.encode(docs)


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", blank_out_secrets),
    ("tokens", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a folder of tables after all stages."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
