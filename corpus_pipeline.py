"""A training corpus from raw documents.

Each stage takes all documents that the one before kept, is written as Parquet
and read again, so a failure costs one stage at most.  Toxic documents go, one
document of each group of near-duplicates stays, secrets are blanked, sources
are mixed to target weights, and the mix is packed into training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fumewatch.llm.mixture_packing import pack_mixture
from fumewatch.llm.near_duplicates import drop_near_duplicates
from fumewatch.llm.queries import tokenizer_definition
from fumewatch.llm.secrets import redact_secrets
from fumewatch.llm.source_mixing import mix_sources
from fumewatch.llm.toxicity import score_toxicity, train_toxicity
from fumewatch.session import checkpoint_dir

TOXIC_SCORE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_SCORE``."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # A column of the documents may be named like one that scoring adds.
    named = docs.select(*(F.col(c).alias(c if c == "text" else f"doc_{c}") for c in docs.columns))
    return score_toxicity(named, model).filter(F.col("toxicity") < TOXIC_SCORE).select(*named.columns).toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, threshold=0.8)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a placeholder."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in the training sequences."""
    return pack_mixture(docs, tokenizer_definition())


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_copies), ("secrets", blank_secrets), ("source mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, with their results in the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
