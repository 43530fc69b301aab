"""Prepare a text corpus for training: five stages over the documents table.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that the
next one gets as its documents. ``run`` applies them in order and stores what
each returns in the cluster's shared folder, so a lost executor never means
going back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acceltide.llm import queries
from acceltide.llm.columns import without_ids, without_repeated_rows
from acceltide.llm.decontaminate import benchmark_overlap
from acceltide.llm.mixing import repeat_documents
from acceltide.llm.near_duplicates import near_duplicates
from acceltide.llm.toxicity import drop_toxic
from acceltide.session import shared_work_dir


def few_texts_at_once(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of 500 rows. With Spark's 10,000, batches of
    long texts take several hundred MB more of each executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    few_texts_at_once(spark)
    return drop_toxic(docs, queries.toxicity_model(spark, tables_dir, docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word runs,
    and one row of those that repeat its id and text."""
    few_texts_at_once(spark)
    groups = near_duplicates(docs, shingle=5, percent=80)
    return without_repeated_rows(without_ids(docs, groups.where("not kept").select("doc_id")))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    few_texts_at_once(spark)
    found = benchmark_overlap(docs, queries.table(spark, tables_dir, "benchmark"))
    return without_ids(docs, found.select("doc_id"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the target mix of sources asks for."""
    return repeat_documents(docs, queries.mix(spark, tables_dir, docs))


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the corpus, and each document's place in them."""
    few_texts_at_once(spark)
    return queries.write_ids(spark, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_to_targets),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns what the last one stored."""
    docs = queries.table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = shared_work_dir(spark, f"corpus-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
