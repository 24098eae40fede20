"""The whole training corpus pipeline over made-up documents, odd rows included."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from webtrail.llm import mixing

WORDS = "over the old stone bridge a quiet river runs down to wide and sunny green valley below distant hills".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, position string"


def prose(seed: int, *extra: str) -> str:
    return " ".join(np.random.default_rng(seed).permutation([*WORDS * 2, *extra]))


def test_clean_documents_pass_and_toxic_ones_and_copies_go(spark, tmp_path):
    toxic = {n for n in range(60) if n % 3 == 0}
    texts = {n: prose(n, "blockhead" if n in toxic else "gardener") for n in range(60)}  # a made-up insult
    clean = {n: t for n, t in texts.items() if n not in toxic}
    odd = {100: None, 101: "", 102: texts[1], 103: f"{prose(103)} a@b.example 4111 1111 1111 1111", 104: prose(104) * 300}
    rows = [(n, t, "en", "web" if n % 2 else None, None, "clash") for n, t in (texts | odd).items()]
    rows += [(None, prose(200), None, None, None, None), rows[1]]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(n, int(n in toxic)) for n in texts], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        before, docs = docs, spark.read.parquet(str(tmp_path / name))
        if name == "source_mix":
            # The documents' own column `position` gives way to the place in the mix.
            assert docs.columns == [c for c in before.columns if c != "position"] + ["position", "on_target"]
        elif name != "tokens":
            assert docs.columns == before.columns
        if name == "personal_data":
            masked = docs.where("doc_id = 103").first()
            assert "[EMAIL]" in masked.text and "[CARD]" in masked.text and masked.n_chars == len(masked.text)
    ids = [r.doc_id for r in docs.collect()]
    # Document 1 is stored twice, and 102 is a copy of it.
    assert sorted(i for i in ids if i is not None) == sorted([1, *clean, 100, 101, 103, 104])
    assert ids.count(None) == 1
    assert docs.where(~F.col("round_trip")).count() == 0


def test_tokens_keep_their_place_in_the_mix(spark, tmp_path):
    rows = [(n, prose(n) * (1 + n // 100), "en", "web" if n % 30 else "books", None, None) for n in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    places = {r.doc_id: (r.position, r.on_target) for r in mixing.mix(docs).collect()}
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(str(tmp_path / "mixed")), "").collect()
    assert {r.doc_id: (r.position, r.on_target) for r in tokens} == places
    assert {r.on_target for r in tokens} == {True, False}


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
