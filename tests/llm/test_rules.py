"""Quality rules learned from labelled texts: accuracy on texts held out, compiled rules, odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from webtrail.llm import rules

WORDS = "over the old stone bridge a quiet river runs down to wide and sunny green valley below distant hills".split()
SCHEMA = "doc_id long, text string, score string"


def good(n: int) -> str:
    return " ".join(np.random.default_rng(n).permutation(WORDS * (1 + n % 4))) + "."


def bad(n: int) -> str:
    """Made-up junk: one word over and over, signs after every word, or capitals throughout."""
    return [f"{WORDS[n % 18]} " * (20 + n), good(n).replace(" ", "### "), good(n).upper()][n % 3]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [(n, bad(n) if n % 4 == 0 else good(n), "clash") for n in range(400)]
    docs = spark.createDataFrame(texts, SCHEMA)
    return docs, docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))


def test_held_out_texts_get_their_label(labelled):
    docs, labels = labelled
    held_out = F.col("doc_id") % 5 == 0
    model = rules.fit(docs, labels, ~held_out)
    assert 0 < len(model.rules) < 100
    rows = rules.rate(docs.where(held_out), model).join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_spark_expression_equals_the_rules_in_numpy(labelled):
    docs, labels = labelled
    model = rules.fit(docs, labels, F.lit(True))
    names = [rules.OWN + n for n in rules.STATISTICS]
    rows = rules.statistics(docs).select("doc_id", *names).collect()
    x = np.array([r[1:] for r in rows])
    odds = model.start + sum(r.weight * r.holds(x) for r in model.rules)
    scores = {r.doc_id: r.score for r in rules.rate(docs, model).collect()}
    assert [scores[r.doc_id] for r in rows] == pytest.approx((1 / (1 + np.exp(-odds))).tolist())


def test_statistics_of_odd_texts(spark):
    texts = [None, "", " \n\t ", "Ab  ab\nAb  ab\n\n1!", "x" * 300_000]
    df = spark.createDataFrame([(n, t, None) for n, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r.asDict() for r in rules.statistics(df).collect()}
    value = lambda n, name: rows[n][rules.OWN + name]
    assert all(value(n, "words") == 0 and value(n, "capitals") == 0 for n in range(3))
    assert (value(3, "words"), value(3, "different_words"), value(3, "different_lines")) == (5, 3 / 5, 2 / 3)
    assert (value(3, "capitals"), value(3, "digits"), value(3, "signs")) == pytest.approx((0.2, 0.1, 0.1))
    assert value(4, "word_length") == 300_000


def test_without_both_labels_every_text_scores_alike(labelled):
    docs, labels = labelled
    for some in (labels.limit(0), labels.where("quality = 1")):
        model = rules.fit(docs, some, F.lit(True))
        scores = {r.score for r in rules.rate(docs, model).collect()}
        assert model.rules == [] and len(scores) == 1 and 0 < scores.pop() < 1
    assert rules.rate(docs.limit(0), model).count() == 0
