"""Builders of made-up export rows for tests (every value here is invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from webtrail.schemas import EVENT_SCHEMA


def micros(text: str) -> int:
    """'2024-03-01 10:00[:ss]' (UTC) as epoch microseconds."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    stamp = dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)
    return int(stamp.timestamp()) * 1_000_000 + stamp.microsecond


def event(
    when: str,
    name: str,
    device: str | None = "d1",
    session: int | None = 1,
    login: str | None = None,
    params: dict | None = None,
    source: tuple | None = None,
    category: str | None = None,
    os: str | None = None,
    browser: str | None = None,
    country: str | None = None,
    city: str | None = None,
    transaction: tuple | None = None,
    items: list | None = None,
    suffix: str | None = None,
    first_touch: str | None = None,
) -> dict:
    ts = micros(when)
    bag = []
    if session is not None:
        bag.append({"key": "ga_session_id", "value": {"string_value": None, "int_value": session, "double_value": None}})
    for key, value in (params or {}).items():
        slot = {"string_value": None, "int_value": None, "double_value": None}
        if isinstance(value, bool) or isinstance(value, str):
            slot["string_value"] = str(value)
        elif isinstance(value, int):
            slot["int_value"] = value
        else:
            slot["double_value"] = value
        bag.append({"key": key, "value": slot})
    day = dt.datetime.fromtimestamp(ts / 1e6 + 3600, dt.timezone.utc).strftime("%Y%m%d")
    return {
        "table_suffix": suffix or day,
        "event_date": day,
        "event_timestamp": ts,
        "event_name": name,
        "event_params": bag,
        "user_id": login,
        "user_pseudo_id": device,
        "user_first_touch_timestamp": micros(first_touch) if first_touch else None,
        "device": {"category": category, "operating_system": os, "web_info": {"browser": browser, "hostname": None}},
        "geo": {"country": country, "city": city},
        "traffic_source": {"source": source[0], "medium": source[1], "name": source[2]} if source else {"source": None, "medium": None, "name": None},
        "stream_id": "s",
        "platform": "WEB",
        "ecommerce": {"transaction_id": transaction[0], "purchase_revenue": transaction[1], "total_item_quantity": None}
        if transaction else None,
        "items": [
            {"item_id": i, "item_name": None, "item_category": c, "price": None, "quantity": q}
            for (i, c, *rest) in (items or [])
            for q in [rest[0] if rest else None]
        ],
    }


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_SCHEMA)
