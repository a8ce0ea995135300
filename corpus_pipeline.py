"""Prepare the ``documents`` table for training: filter, deduplicate, pseudonymize, mix and encode.

``STAGES`` lists the steps.  Each takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns it got; the last returns token ids.  ``run`` writes every step's result as
Parquet before the next one reads it, so a lost executor never repeats an earlier step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.llm.columns import with_row_key
from demandlab.llm.encoding import ByteBPE
from demandlab.llm.jobs import held_out, pseudonym_key, read_documents
from demandlab.llm.mixing import mix_documents
from demandlab.llm.near_duplicates import jaccard_components
from demandlab.llm.pseudonyms import pseudonymize
from demandlab.llm.toxicity import score_toxicity
from demandlab.session import materialize
from demandlab.sources.tables import table_path


ROW_KEY = ["_id", "_text_hash"]


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``ROW_KEY`` and each whole row as ``row``, so that no input column can clash with the key."""
    return with_row_key(docs.select("doc_id", "text", F.struct("*").alias("row"))).select(*ROW_KEY, "row")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the folder's ``labels``, does not reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    rejected = score_toxicity(docs, labels).where("predicted = 1").select(*ROW_KEY).distinct()
    return keyed_rows(docs).join(rejected, ROW_KEY, "left_anti").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the least id, or any without id if none has one.

    Documents without words belong to no group and stay.
    """
    rows = materialize(
        jaccard_components(docs).where(F.col("component").isNotNull()).select("component", F.col("doc_id").isNull().alias("no_id"), *ROW_KEY)
    )
    first = rows.groupBy("component").agg(F.min(F.struct("no_id", *ROW_KEY)).alias("first")).select("first._id", "first._text_hash")
    others = rows.select(*ROW_KEY).distinct().join(first, ROW_KEY, "left_anti")
    repeated = materialize(rows.groupBy(*ROW_KEY).count().where("count > 1").join(first, ROW_KEY, "left_semi").select(*ROW_KEY))
    keyed = keyed_rows(docs)
    if repeated.isEmpty():
        return keyed.join(others, ROW_KEY, "left_anti").select("row.*")
    once = keyed.join(repeated, ROW_KEY).groupBy(*ROW_KEY).agg(F.min("row").alias("row")).select("row.*")
    return keyed.join(others.union(repeated), ROW_KEY, "left_anti").select("row.*").union(once)


def pseudonymize_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms of the same format."""
    return pseudonymize(docs, pseudonym_key(spark)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    bpe = ByteBPE(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    text = F.coalesce("text", F.lit(""))
    tokens = docs.select("doc_id", "source", text.alias("text"), bpe.encode(text).alias("ids"))
    intact = bpe.decode(F.col("ids")) == F.col("text").cast("binary")
    return tokens.select("doc_id", "source", F.size("ids").alias("n_tokens"), intact.alias("intact"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", pseudonymize_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
