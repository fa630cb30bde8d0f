"""The operators of this package applied to a folder of tables.

Each job takes (spark, folder) and reads whole tables of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm import bit_planes, masked_lm, mixing, near_text, near_vectors, notices, quality, rules, secrets, token_files, tokens
from tablerecon.llm.words import words_of
from tablerecon.scratch import scratch_folder, written
from tablerecon.sources.tables import table_path


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    sized = _read(spark, folder, "documents").select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"))
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a machine fitted to the labelled ones."""
    documents = _read(spark, folder, "documents")
    return quality.score(documents, quality.train(documents, _read(spark, folder, "labels")))


def apply_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of all documents, with the verdicts of both policies."""
    ledger = rules.rule_ledger(_read(spark, folder, "documents"))
    return ledger.withColumns({"base_failed": rules.breaks_policy(1), "kept": ~rules.breaks_policy(1) & ~rules.breaks_policy(2)})


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of all documents, by the ranks in TOKENIZER_DIR."""
    return tokens.encode_texts(_read(spark, folder, "documents"), tokens.rank_file(), keep_ids=False)


def scan_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return notices.find_notices(_read(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in all documents."""
    found = secrets.find_secrets(_read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    spans = F.col("spans")
    strong = F.sha2(secrets.written_spans(spans, secrets.STRONG), 256).alias("base_sha256")
    return found.select("doc_id", *(count(kind) for kind in secrets.STRONG), strong, secrets.written_spans(spans).alias("spans"))


def group_near_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return near_text.near_texts(_read(spark, folder, "documents")).select("doc_id", "group_id", "kept")


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that are nearly the same."""
    return near_vectors.near_vectors(_read(spark, folder, "embeddings"))


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's tokens fit their neighbours, by a model trained on all of them."""
    documents = written(masked_lm.tokenize(_read(spark, folder, "documents")))
    known = masked_lm.count_words(documents)
    return masked_lm.score(documents, known, masked_lm.train(documents, known))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files and read them back by key."""
    documents, path = _read(spark, folder, "documents"), scratch_folder(spark)
    token_files.write_token_files(documents, token_files.tokenizer_file(), path)
    found = token_files.read_token_files(spark, path, documents.select("doc_id"))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding, with exact distances."""
    return bit_planes.cluster(_read(spark, folder, "embeddings"))
