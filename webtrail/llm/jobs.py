"""Corpus jobs: each takes (spark, data_dir), reads whole tables and returns a DataFrame.

Tables are Parquet: documents (doc_id, text, lang, source, n_chars), labels
(doc_id, quality, toxic) and embeddings (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.llm import bpe, centroids, langid, minhash, mixing, neighbours, pii, quality, rules, toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document: a checksum of its id, so that it never depends on the data around it."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file(folder: str | None = None) -> str:
    """Content of the byte-level vocabulary in a tokenizer folder (default: TOKENIZER_DIR)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and digest of the pattern spans, and all spans as text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find(docs, pii.fit(docs)).select("doc_id", "pii")
    fixed = F.filter("pii", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    kinds = F.transform(fixed, lambda s: s["kind"])
    count = lambda kind: F.size(F.filter(kinds, lambda k: k == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [count(kind) for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances to the corpus's languages and verdict per document."""
    return quality.judge(table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language per document. A quarter of the documents is never learnt from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    rows = langid.training_texts(docs, ~held_out).collect()
    model = langid.train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None
    found = langid.identify(docs.drop("lang"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, with digests of the token ids and of the text decoded from them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, tokenizer_file()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.93 or more."""
    return neighbours.near_vectors(table(spark, data_dir, "embeddings"), 0.93)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity per document. A fifth of the documents is never learnt from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    model = toxicity.fit(docs, table(spark, data_dir, "labels"), ~held_out)
    return toxicity.rate(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in the mix of sources, smoothed towards small sources."""
    return mixing.mix(table(spark, data_dir, "documents").select("doc_id", "source"))


def near_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their word shingles."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), 85)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality per document. A third of the documents is never learnt from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(3) == 1
    model = rules.fit(docs, table(spark, data_dir, "labels"), ~held_out)
    return rules.rate(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of 64 finite components in 8 clusters, in steps of 1/1024."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector")
    )
    found = centroids.cluster(vectors, 64, seed=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
