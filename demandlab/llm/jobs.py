"""Jobs over the corpus tables ``documents``, ``labels`` and ``embeddings`` of one data folder.

Each takes ``(spark, data_dir)`` and returns one row per document (or search result) with
hashes in place of texts, so that results are small and can be compared between runs.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.llm.encoding import ByteBPE
from demandlab.llm.lsh_forest import forest_duplicates
from demandlab.llm.mixing import plan_mix
from demandlab.llm.near_duplicates import jaccard_components
from demandlab.llm.neighbours import nearest_neighbours
from demandlab.llm.passages import remove_repeated_passages
from demandlab.llm.pseudonyms import pseudonymize
from demandlab.llm.resampling import resample_documents
from demandlab.llm.sharding import shard_documents
from demandlab.llm.toxicity import score_toxicity
from demandlab.sources.tables import table_path

SHARDS = 40
# Setting that holds the secret key of the pseudonyms.
PSEUDONYM_KEY = "spark.demandlab.pseudonymKey"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key, for pseudonyms that stay equal between runs; if there is none, a new one for this run."""
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes from each document."""
    return plan_mix(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same format."""
    return pseudonymize(read_documents(spark, data_dir), pseudonym_key(spark)).select("doc_id", "n_pseudonyms", "text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 40 shards, and its shard if there were 41."""
    utf8 = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(utf8) + F.lit(16)).cast("long").alias("size"),
        F.crc32(utf8).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return shard_documents(sizes, SHARDS).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand anywhere else."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with hashes of its token ids and of the text decoded from them."""
    bpe = ByteBPE(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = read_documents(spark, data_dir).select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents whose labels are kept from the models."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % F.lit(4) == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    return score_toxicity(read_documents(spark, data_dir), labels).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every 20th embedding."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates that every document belongs to."""
    return jaccard_components(read_documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document towards the ``benchmark`` texts, and the rank of the tenth that is drawn."""
    return resample_documents(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def forest_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, found by an LSH forest, and whether the document is kept."""
    return forest_duplicates(read_documents(spark, data_dir))
