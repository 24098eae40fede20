"""Shards whose columns changed over time."""

from events import event, frame
from webtrail.plans import jobs
from webtrail.schemas import EVENT_COLUMNS


def test_columns_and_fields_are_matched_by_name(spark, tmp_path):
    # Made-up rows: the older file lacks columns and a field, the newer one has a column more.
    rows = frame(spark, [event("2024-01-05 12:00", "view_item", country="X", city="Y", items=[("i", "c", 3)], transaction=("t", 1.0))])
    old = rows.drop("ecommerce", "stream_id").selectExpr(
        "* except (items, geo)", "named_struct('city', geo.city, 'country', geo.country) as geo",
        "transform(items, i -> named_struct('item_category', i.item_category, 'item_id', i.item_id)) as items",
    )
    new = rows.selectExpr("true as is_active_user", "*")
    paths = [str(tmp_path / name) for name in ("old", "new")]
    for table, path in zip((old, new), paths):
        table.write.parquet(path)
    for order in (paths, paths[::-1]):
        staged = jobs.staged_events_mixed_layouts(spark, order, "2024-01-06")
        assert staged.columns == [*EVENT_COLUMNS, "fpc_id", "session_id", "traffic_type", "is_active_user"]
        first, second = sorted(staged.collect(), key=lambda r: r.is_active_user is True)
        assert (first.ecommerce, first.stream_id, first.is_active_user) == (None, None, None)
        assert [(r.geo.country, r.geo.city, r.session_id) for r in (first, second)] == [("X", "Y", "d1.1")] * 2
        assert [tuple(r["items"][0]) for r in (first, second)] == [("i", None, "c", None, None), ("i", None, "c", None, 3)]
        assert second.ecommerce.transaction_id == "t"
