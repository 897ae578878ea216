"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept. ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import packing, quality_rules, secret_scan, simhash
from sluice.llm.common import staged, table
from sluice.llm.jobs import GOOD_SCORE, quality_model


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model(docs, table(spark, sf_dir, "labels"))
    scored = quality_rules.with_score(docs, model, "__score")
    return scored.where(F.col("__score") >= GOOD_SCORE).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; other documents stay as they are."""
    ratio = secret_scan.likelihood_ratio(secret_scan.labelled_strings(docs))
    clean = secret_scan.redact_documents(docs.withColumn("__before", F.col("text")), ratio)
    changed = F.col("text") != F.col("__before")
    return clean.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(
        docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; the result is the last stage's."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
