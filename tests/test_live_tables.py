"""Live tables that start empty, and streams stopped after every single step."""

import pytest

from events import event, frame
from webtrail.plans import jobs
from webtrail.schemas import CHANNEL_REPORT_COLUMNS, CHANNEL_RULES_SCHEMA, SESSION_COLUMNS
from webtrail.streaming import intraday as live

VISITS = [event("2024-02-05 10:00", "page_view"), event("2024-02-05 10:05", "view_item", items=[("i", "c")])]


@pytest.mark.parametrize("visits", [[], VISITS], ids=["no rows", "no purchase"])
def test_tables_without_anything_to_show_are_empty(spark, tmp_path, visits):
    frame(spark, visits).coalesce(1).write.parquet(str(tmp_path / "ga_events_intraday.parquet"))
    spark.createDataFrame([], CHANNEL_RULES_SCHEMA).write.parquet(str(tmp_path / "channel_rules.parquet"))
    sessions = jobs.stream_session_upsert(spark, str(tmp_path))
    report = jobs.stream_channel_performance_today(spark, str(tmp_path))
    revenue = jobs.stream_hourly_revenue(spark, str(tmp_path))
    assert sessions.columns == SESSION_COLUMNS and dict(sessions.dtypes)["session_date"] == "date"
    assert report.columns == CHANNEL_REPORT_COLUMNS and dict(report.dtypes)["date"] == "date"
    assert (sessions.count(), report.count(), revenue.count()) == ((1, 1, 0) if visits else (0, 0, 0))


def test_a_stop_after_any_step_changes_no_result(spark, tmp_path, monkeypatch):
    source = tmp_path / "source"
    second = [event("2024-02-05 10:30", "purchase", transaction=("t", 3.0)), event("2024-02-05 23:30", "page_view", device="d2")]
    for visits in (VISITS, second):  # one micro-batch each, for the same session
        frame(spark, visits).coalesce(1).write.mode("append").parquet(str(source))

    def tables(name):
        return live.LiveTables(*(str(tmp_path / name / part) for part in ("events", "sessions", "report", "revenue")))

    def run(name):
        stream = live.read_intraday_stream(spark, str(source), max_files_per_trigger=1)
        live.run_to_end(live.run_live_tables(spark, stream, tables(name), [], str(tmp_path / name / "checkpoint")))

    def contents(name):
        kept = tables(name)
        parts = {kept.sessions: SESSION_COLUMNS, kept.channel_report: CHANNEL_REPORT_COLUMNS, kept.hourly_revenue: ["hour", "purchases", "revenue", "buyers"]}
        return [sorted(map(str, spark.read.parquet(path).select(*columns).collect())) for path, columns in parts.items()]

    run("whole")
    steps = ["_replace_partitions_from", "write_text"]
    allowed = passed = 0
    real = {step: getattr(live, step) for step in steps}

    def stopping(step):
        def call(*args):
            nonlocal passed
            real[step](*args)
            passed += 1
            if passed == allowed:
                raise RuntimeError("stopped")
        return call

    for step in steps:
        monkeypatch.setattr(live, step, stopping(step))
    for allowed in range(1, 20):
        passed = 0
        try:
            run("stopped")
        except Exception as error:
            assert "stopped" in str(error)
        else:
            break
    assert allowed > 4 and contents("stopped") == contents("whole")
