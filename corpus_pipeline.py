"""A training corpus from raw documents: five stages, each a table on the way to the next.

Each stage takes (spark, docs, root) and returns a DataFrame.  ``run`` writes
every stage's result as Parquet below the shared checkpoint folder and reads it
back as the next one's documents.  All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import bpe, decontaminate, language, pii, simhash
from clickpulse.llm.batches import quoted
from clickpulse.llm.components import stored
from clickpulse.llm.queries import rank_file
from clickpulse.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language; those that are null or without a letter go."""
    return language.keep_identified(docs, language.fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    return simhash.keep_representatives(docs, shingle_words=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that give away no benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with markers in place of personal data, and their new length."""
    redacted = pii.redact_documents(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    tokens = bpe.encode_texts(docs, rank_file(spark), ["doc_id"], decoded=True)
    whole = F.sha2("decoded", 256).alias("decoded_sha256")
    return tokens.select(quoted("doc_id"), "n_tokens", "ids", whole)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of the corpus that the stages leave of ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
