"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables that
``docs`` came from, and works on all that the stage before it kept. All but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm import mixing, near_text, quality, secrets, tokens
from tablerecon.llm.words import words_of
from tablerecon.scratch import discard, written
from tablerecon.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return quality.keep_good(docs, quality.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return near_text.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redact(docs, written(secrets.find_secrets(docs).where(F.size("spans") > 0)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target shares."""
    size = F.size(words_of(docs["text"])).cast("long")
    return mixing.take(docs, mixing.mix(docs.select("doc_id", "source", size.alias("size"))), size)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with checksums of the ids and of the decoded text."""
    return tokens.encode_texts(docs, tokens.rank_file())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written before the next reads it."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES[:-1]:
        before, docs = docs, written(stage(spark, docs, folder))
        discard(before)
    return STAGES[-1][1](spark, docs, folder)
