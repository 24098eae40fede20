"""Declared schemas of the raw export and of the tables the jobs build.

The export is read with a declared schema rather than an inferred one, so a
shard that happens to lack a nested field, or a partition folder whose suffix
looks numeric, still loads with the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAM = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)]
)

DEVICE = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField(
            "web_info",
            T.StructType(
                [
                    T.StructField("browser", T.StringType()),
                    T.StructField("hostname", T.StringType()),
                ]
            ),
        ),
    ]
)

GEO = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("city", T.StringType())]
)

TRAFFIC_SOURCE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

ECOMMERCE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
    ]
)

ITEM = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
    ]
)

# One row per collected event, in export column order.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("table_suffix", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("device", DEVICE),
        T.StructField("geo", GEO),
        T.StructField("traffic_source", TRAFFIC_SOURCE),
        T.StructField("stream_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ecommerce", ECOMMERCE),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

CHANNEL_TEST = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]
)

CHANNEL_RULES_SCHEMA = T.StructType(
    [
        T.StructField("clause_id", T.LongType()),
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("tests", T.ArrayType(CHANNEL_TEST)),
    ]
)

# A list of distinct ids, each with the latest time it was seen, newest first.
ID_LIST = T.ArrayType(
    T.StructType(
        [
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("id", T.StringType()),
        ]
    )
)

# Product interactions of a session; the time stays in raw epoch microseconds.
ITEM_INTERACTIONS = T.ArrayType(
    T.StructType(
        [
            T.StructField("event_timestamp", T.LongType()),
            T.StructField("event_name", T.StringType()),
            T.StructField("item_id", T.StringType()),
            T.StructField("item_category", T.StringType()),
        ]
    )
)

SESSION_KEYS = ["fpc_id", "session_id"]

# Column order of the session fact table (the partition column comes last).
SESSION_COLUMNS = [
    "fpc_id",
    "session_id",
    "customer_id",
    "gclid",
    "transaction_id",
    "session_start_at",
    "session_engaged",
    "session_engagement_time",
    "user_first_touch_at",
    "user_source",
    "user_medium",
    "user_campaign",
    "user_channel_grouping",
    "device",
    "os",
    "browser",
    "country",
    "city",
    "session_source",
    "session_medium",
    "session_campaign",
    "session_channel_grouping",
    "newsletter_subscription",
    "transactions",
    "transaction_value",
    "item_interactions",
    "session_date",
]

CHANNEL_REPORT_KEYS = [
    "date",
    "session_source",
    "session_medium",
    "session_channel_grouping",
]

CHANNEL_REPORT_COLUMNS = CHANNEL_REPORT_KEYS + [
    "users",
    "sessions",
    "sessions_engaged_10s",
    "sessions_engaged_30s",
    "newsletter_subscriptions",
    "transactions",
    "total_transaction_value",
]
