"""Assertions count seeded faults and return the offending rows."""

from webtrail.operators.quality import Assertion, assertion_report, failures, offending_rows


def test_seeded_faults(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3), ("b", 4), (None, 5), ("c", 6), ("c", 7), ("c", 8)],
        "customer_id string, n int",
    )
    checks = [Assertion("t", "customer_id", "not_null"), Assertion("t", "customer_id", "unique"),
              Assertion("t", "n", "unique")]
    report = {(r.column_name, r.test): (r.failures, r.status) for r in assertion_report({"t": df}, checks).collect()}
    assert report == {("customer_id", "not_null"): (2, "fail"), ("customer_id", "unique"): (2, "fail"),
                      ("n", "unique"): (0, "pass")}
    offending = sorted(r.customer_id for r in failures(df, checks[1]).collect())
    assert offending == ["a", "c"]


def test_offending_rows_of_failing_assertions(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "customer_id string")
    checks = [Assertion("t", "customer_id", "not_null"), Assertion("t", "customer_id", "unique")]
    rows = offending_rows({"t": df}, checks)
    assert set(rows) == set(checks)
    assert rows[checks[0]].count() == 1
    assert [r.customer_id for r in rows[checks[1]].collect()] == ["a"]
    clean = spark.createDataFrame([("a",), ("b",)], "customer_id string")
    assert offending_rows({"t": clean}, checks) == {}
