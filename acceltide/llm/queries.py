"""Corpus jobs over a folder of tables.

Each function takes a SparkSession and the folder with ``documents``,
``labels``, ``benchmark``, ``embeddings`` and ``pages`` as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acceltide.llm.byte_repeats import remove_repeated_bytes
from acceltide.llm.columns import word_count
from acceltide.llm.conversation_repair import repair_conversations
from acceltide.llm.decontaminate import benchmark_overlap
from acceltide.llm.edit_counts import count_after_edits, token_trees
from acceltide.llm.main_text import extract_main_text
from acceltide.llm.mixing import mix_sources
from acceltide.llm.near_duplicates import near_duplicates
from acceltide.llm.neighbours import nearest_vectors
from acceltide.llm.spot_signatures import fingerprint_versions
from acceltide.llm.token_alignment import align_tokenizers
from acceltide.llm.token_files import read_token_files, write_token_files
from acceltide.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from acceltide.llm.word_repeats import remove_repeated_words
from acceltide.session import share_package, shared_work_dir

END_OF_TEXT = 2
# Documents with this remainder of crc32(id) by 5 never serve for training.
HELD_OUT = 0


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == HELD_OUT, F.lit(False))


def write_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents as token files to a new shared folder and return
    what the files hold, one row per document."""
    share_package(spark)
    folder = shared_work_dir(spark, "token-ids")
    return read_token_files(spark, folder, write_token_files(docs, folder, tokenizer_path(), END_OF_TEXT))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, length and checksum of every document in the corpus's id stream."""
    return write_ids(spark, table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain at least half of a benchmark item."""
    return benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> ToxicityModel:
    """A model learned from the labels that are not held out."""
    docs = table(spark, tables_dir, "documents") if docs is None else docs
    labels = table(spark, tables_dir, "labels")
    return learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    docs = table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def quality_weights(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """``docs`` with a ``weight``: documents labelled good are four times as
    likely to be drawn as those labelled bad, unlabelled ones twice."""
    labels = table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("_q"))
    weight = F.when(F.col("_q") == 1, 4.0).when(F.col("_q") == 0, 1.0).otherwise(2.0)
    return docs.join(labels, docs["doc_id"] == labels["_id"], "left").withColumn("weight", weight)


def mix(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """Words to take from each document for the target mix of sources."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(quality_weights(spark, tables_dir, sized), quality=F.col("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mix(spark, tables_dir, table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word runs."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle=3, percent=85, bands=40)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones."""
    return remove_repeated_bytes(table(spark, tables_dir, "documents")).drop("kept")


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of 20 words seen before."""
    return remove_repeated_words(table(spark, tables_dir, "documents")).drop("kept")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def edited_token_counts(spark: SparkSession, docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Token counts of every document before and after its edits."""
    share_package(spark)
    return count_after_edits(token_trees(docs, tokenizer_path()), edits, tokenizer_path())


def version_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike
    they and the ``next`` document are."""
    found = fingerprint_versions(docs, ["edited", "next"])
    return found.drop("next_sha256", "next_fingerprint")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of all ``conversations``, of which ``turns`` are left."""
    return repair_conversations(turns, conversations)


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer's ids align in every document."""
    docs = table(spark, tables_dir, "documents")
    return align_tokenizers(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
