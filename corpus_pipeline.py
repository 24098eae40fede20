"""Training corpus from raw documents: filter, de-duplicate, mask, mix, tokenize.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.llm import bpe, jobs, minhash, mixing, pii, toxicity
from webtrail.sources.tables import new_table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the toxicity model rejects."""
    model = toxicity.fit(docs, jobs.table(spark, data_dir, "labels"), F.lit(True))
    return toxicity.rate(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id.

    Rows that share an id stay or go together; rows without an id stay.
    """
    copies = minhash.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; `n_chars` follows the new text."""
    masked = pii.masked(pii.find(docs, pii.fit(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order in which training reads them.

    Two columns follow those of the documents: `position` in the mix, and whether the
    mix is still `on_target` there. Columns of these names are replaced.
    """
    return mixing.mix(docs).orderBy("position")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, its place in the mix, and whether the ids decode to its text."""
    placed = docs.select("position", "on_target", "doc_id", "source", "lang", "text")
    tokens = bpe.round_trip(placed, jobs.tokenizer_file(), decoded=None)
    return tokens.drop("text").withColumnRenamed("exact", "round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's table stays in the shared work folder."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_table_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
