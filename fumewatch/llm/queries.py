"""The corpus operators applied to stored tables.

Every function takes a session and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fumewatch.llm.ball_tree_search import exact_top_k
from fumewatch.llm.benchmark_overlap import benchmark_overlap
from fumewatch.llm.best_fit_packing import end_of_text_id, pack_best_fit
from fumewatch.llm.kmeans_tree_search import approximate_top_k
from fumewatch.llm.lexical_search import lexical_top_k
from fumewatch.llm.mixture_packing import pack_mixture
from fumewatch.llm.near_duplicates import near_duplicate_classes
from fumewatch.llm.secrets import KNOWN, find_secrets
from fumewatch.llm.source_mixing import sampling_plan
from fumewatch.llm.token_counts import count_tokens
from fumewatch.llm.toxicity import score_toxicity, train_toxicity
from fumewatch.llm.vectors import usable_vectors
from fumewatch.llm.web_archives import read_archives, write_archives
from fumewatch.session import checkpoint_dir


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixture_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 2048 tokens that keep the corpus's mixture of sources."""
    pieces = pack_mixture(_table(spark, folder, "documents"), tokenizer_definition())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_definition(), limit=512)


def best_fit_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids with segment bounds and positions."""
    definition = tokenizer_definition()
    return pack_best_fit(_table(spark, folder, "documents"), definition, end_of_text_id(definition))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives in the checkpoint folder and report the records read back."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(_table(spark, folder, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    digest = F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1))
    payload_bytes = F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes"))
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), payload_bytes.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"), "target_uri"
    )


def mixed_source_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn and half as large again as the corpus, takes of each document."""
    plan = sampling_plan(_table(spark, folder, "documents"), weights=(3, 1, 2), total=1.5, most=2.0)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of all ids is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = train_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_spans")


def exact_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the largest inner product for every fiftieth id, in 1/256 steps."""
    steps = usable_vectors(_table(spark, folder, "embeddings")).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * 256).cast("double")))
    return exact_top_k(steps, steps.filter("vec_id % 50 = 0"), k=5)


def approximate_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 vectors with the largest inner product for every twentieth id."""
    vectors = usable_vectors(_table(spark, folder, "embeddings"), nonzero=True)
    return approximate_top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their spans, and all spans."""
    checkpoint_dir(spark)
    found = find_secrets(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind, _, _ in KNOWN), F.sha2(listed("known"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document: five-word shingles, weighted similarity of 0.8 or more."""
    return near_duplicate_classes(_table(spark, folder, "documents"), threshold=0.8)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by their words."""
    return lexical_top_k(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in ten-word windows of benchmark items, and of which items."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "matches")
