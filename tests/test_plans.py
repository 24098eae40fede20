"""Plan shape: shard filters reach the scan, no Python runs per row, the
session build shuffles the event data once and limits lists before shuffling."""

import pytest

from webtrail.operators.sessions import build_sessions, session_inputs
from webtrail.operators.staging import staged_events
from webtrail.plans import jobs
from webtrail.sources.shards import read_export

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    """The formatted physical plan, as `df.explain("formatted")` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def session_build(spark, small_dir):
    inputs = session_inputs(staged_events(read_export(spark, small_dir), as_of="2024-02-05"))
    return build_sessions(inputs, jobs.rules(spark, small_dir))


def test_shard_window_is_pushed_to_the_scan(session_build):
    text = plan_text(session_build)
    assert "GreaterThanOrEqual(table_suffix,20210101)" in text
    assert "LessThanOrEqual(table_suffix,20240205)" in text


def test_session_build_has_three_exchanges_and_partial_top_k(session_build):
    text = plan_text(session_build)
    tree = text.split("\n\n")[0]  # the operator tree, before the per-node details
    assert tree.count("Exchange (") == 3
    assert tree.count("WindowGroupLimit (") == 2  # before and after the window's shuffle
    for node in PYTHON_NODES:
        assert node not in text


@pytest.mark.parametrize("name", ["channel_touch_events", "session_rollup", "purchase_transactions",
                                  "sessions_crossing_shards", "item_interactions_daily"])
def test_jobs_run_without_python_per_row(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for node in PYTHON_NODES:
        assert node not in text
