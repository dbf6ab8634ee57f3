"""Jobs that apply one operator to a whole stored table: functions of (spark, root).

``root`` is the folder that holds ``documents.parquet`` and the other tables.
Tokenizer files are looked up in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (
    bpe, chat, clusters, decontaminate, embeddings, language, licenses, manifest, pii, quality, search, simhash, urls,
)
from clickpulse.sources.tables import read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number of a row, from the checksum of its id's text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def rank_file(spark: SparkSession, folder: str | None = None) -> bytes:
    return bpe.read_ranks(spark, f"file://{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors whose cosine is 0.9 or more, as link counts and groups."""
    return embeddings.near_duplicate_vectors(read_table(spark, root, "embeddings"), least_cosine=0.9)


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Conversations with repaired roles, ready for a chat model's training file."""
    return chat.format_conversations(read_table(spark, root, "conversations"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that give away benchmark items: one row for each document and item it covers."""
    found = decontaminate.find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), ["doc_id"]
    )
    return found.select("doc_id", F.inline("items"))


def _of(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _listed(*kinds: str) -> Column:
    return F.array_join(F.transform(_of(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in each document."""
    found = pii.find_personal_data(read_table(spark, root, "documents"), ["doc_id"])
    base = pii.KINDS[:4]
    counts = [F.size(_of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(_listed(*base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed(*pii.KINDS).alias("spans"))


def filtered_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each page's host and path, and what the crawl's URL rules say about it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, root, "pages"), rules)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text decoded from them."""
    tokens = bpe.encode_texts(read_table(spark, root, "documents"), rank_file(spark), ["doc_id"], decoded=True)
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learnt from the reviewed ones outside the held-out fold.

    Reviewed good documents are the trusted positives.  The class prior is the
    share of good ones among the reviewed, which are a fair draw of the corpus.
    """
    docs = read_table(spark, root, "documents")
    reviewed = read_table(spark, root, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "quality").dropna()
    prior = reviewed.agg(F.avg("quality")).first()[0]
    trusted = quality.with_draw(docs).join(reviewed.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    model = quality.fit_quality(trusted, docs, 0.5 if prior is None else prior)
    held_out = (fold("doc_id", 3) == 1).alias("held_out")
    scored = quality.score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learnt from labelled documents outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = language.fit_languages(docs.where(fold("doc_id", 4) != 2))
    found = language.identify_language(docs, model, ["doc_id"])
    held_out = (fold("doc_id", 4) == 2).alias("held_out")
    return found.select("doc_id", held_out, F.col("language").alias("lang_pred"), "score", "spans")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document: how many phrases, where, and the licences they name."""
    found = licenses.scan_licenses(read_table(spark, root, "documents"), ["doc_id"])
    base = F.filter("licenses", lambda x: x["label"].isin(*[t.label for t in licenses.PHRASES]))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{places}.label")), ",")

    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"), F.array_max("base.first_word").alias("last_word"),
        labels("base").alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(F.array_max("licenses.share"), F.lit(0.0)).alias("score"),
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in the corpus manifest, and a drill: documents that lost their line breaks fail the check.

    Half the documents, by the checksum of their ids, are checked as if a copy
    had dropped the line breaks; those that had any must not be verified.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    flat = F.when(fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    now = manifest.row_digest([flat if name == "text" else F.col(name) for name in fields])
    rows = manifest.dataset_manifest(
        read_table(spark, root, "documents"), fields, ["doc_id"], "source", {"doc_id": F.col("doc_id"), "now": now}
    )
    rows = rows.withColumn("folded", manifest.folded_root(F.col("now"), F.col("steps")))
    shown = {"leaf": "leaf", "subroot": "subroot", "root": "root"}
    return rows.select(
        "doc_id", *[manifest.hex_text(F.col(c)).alias(name) for name, c in shown.items()],
        manifest.hex_text(manifest.proof_digest(F.col("steps"))).alias("proof_sha256"),
        manifest.hex_text(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For one vector in a hundred, by id, the ten others with the highest inner product."""
    return search.top_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's cluster and distance, with the cluster's and the whole clustering's inertia."""
    found, centroids = clusters.cluster_vectors(read_table(spark, root, "embeddings"), k=8, size=64, rounds=10)
    # One row for each cluster.
    sums = found.groupBy("cluster").agg(F.sum("distance")).collect()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = spark.createDataFrame(
        [(cluster, inertia, sum(r[1] for r in sums), digests[cluster]) for cluster, inertia in sums],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return found.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
