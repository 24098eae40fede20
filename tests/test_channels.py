"""Channel classification from the rule table: every outcome, NULLs, line breaks, exact matching."""

import pytest

from webtrail.functions.channels import ChannelClause, channel_expression, load_channel_rules
from webtrail.sources.shards import read_channel_rules

# (source, medium, campaign) -> channel, covering every rule of the table.
CASES = [
    (None, None, None, "direct"),
    ("direct", "(none)", None, "direct"),
    ("(direct)", "(none)", None, "(other)"),
    ("google", "cpc", "summer_shop", "shopping_paid"),
    ("google", "cpc", "brand", "search_paid"),
    ("google", "cpm", None, "search_paid"),
    ("fb", "social_paid", None, "social_paid"),
    ("youtube", "paid_video", None, "video_paid"),
    ("adnet", "cpm", None, "display"),
    ("adnet", "ppc", None, "other_paid"),
    ("partner", "shopping", None, "shopping_organic"),
    ("reddit.com", "referral", None, "social_organic"),
    ("fb", "referral", None, "referral"),
    ("clips", "video", None, "video_organic"),
    ("google", "email", None, "search_organic"),
    (None, "organic", None, "search_organic"),
    ("mail.google.com", "referral", None, "email"),
    ("partner", "affiliates", None, "affiliate"),
    ("youtube", "referral", None, "referral"),
    ("radio", "audio", None, "audio"),
    ("crm", "sms", None, "sms"),
    ("app", "web_push", None, "mobile_push"),
    ("app", "notification", None, "mobile_push"),
    ("newsletter", None, None, "(other)"),
    # a value holding a line break fails every test but is_null
    ("google", "cpc\n", None, "search_organic"),
    ("newsletter", "email\n", None, "(other)"),
    # exact matching: no trimming, case-sensitive
    ("google ", "organic", None, "search_organic"),
    ("google ", "referral", None, "referral"),
    ("Google", "CPC", None, "(other)"),
    ("direct", None, None, "direct"),
    (None, "(not set)", None, "direct"),
]


@pytest.fixture(scope="module")
def clauses(spark, small_dir):
    return load_channel_rules(read_channel_rules(spark, small_dir))


def test_every_case(spark, clauses):
    df = spark.createDataFrame(
        [(s, m, c) for s, m, c, _ in CASES], "source string, medium string, campaign string"
    )
    got = df.select(channel_expression(clauses, "source", "medium", "campaign").alias("ch")).collect()
    assert [r.ch for r in got] == [expected for *_, expected in CASES]


def test_rules_after_the_catch_all_change_nothing(spark, clauses):
    extra = clauses + [ChannelClause(99, "never", ())]
    df = spark.createDataFrame(
        [(s, m, c) for s, m, c, _ in CASES], "source string, medium string, campaign string"
    )
    a = df.select(channel_expression(clauses, "source", "medium", "campaign").alias("ch")).collect()
    b = df.select(channel_expression(extra, "source", "medium", "campaign").alias("ch")).collect()
    assert a == b


def test_classification_is_one_expression(spark, clauses):
    df = spark.createDataFrame([("google", "cpc", None)], "source string, medium string, campaign string")
    plan = df.select(channel_expression(clauses, "source", "medium", "campaign"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
