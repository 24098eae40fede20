"""Comparing two tables by key and column."""

from webtrail.operators.parity import compare_tables, parity_report, unequal_rows

SCHEMA = "device string, session string, value double, name string, items array<struct<id: string, n: int>>"
KEYS = ["device", "session"]
ROWS = [  # made-up rows
    ("a", "1", 0.3, "x", [("i", 1), ("j", None)]), ("a", None, None, None, None), (None, None, 1.0, "", []), ("b", "2", 5.0, "y", []),
]


def report(new, old):
    return {r.column_name: tuple(r)[1:] for r in parity_report(compare_tables(new, old, KEYS), ["value", "name", "items"]).collect()}


def test_differences_per_column_and_row(spark):
    new = spark.createDataFrame(ROWS, SCHEMA)
    old = spark.createDataFrame([
        ("a", "1", 0.1 + 0.2, "X", [("j", None), ("i", 1)]), ("a", None, 0.0, None, None), (None, None, 1.00001, None, []), ("c", "2", 5.0, "y", []),
    ], SCHEMA)
    assert report(new, old) == {"value": (3, 2, 1, 1), "name": (3, 2, 1, 1), "items": (3, 1, 1, 1)}
    assert report(old, new) == report(new, old)
    rows = {(r.device, r.session): (r.found, r.differing) for r in unequal_rows(compare_tables(new, old, KEYS)).collect()}
    assert rows == {
        ("a", "1"): ("both", ["name", "items"]), ("a", None): ("both", ["value"]), (None, None): ("both", ["value", "name"]),
        ("b", "2"): ("new", []), ("c", "2"): ("old", []),
    }


def test_a_table_equals_itself_and_misses_an_empty_one(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    assert set(report(table, table.repartition(3)).values()) == {(4, 0, 0, 0)}
    assert set(report(table, table.limit(0)).values()) == {(0, 0, 0, 4)}
