"""Events to sessions.

A session is the group of staged events sharing (`fpc_id`, `session_id`); a
NULL key value forms its own group. The session table is built in one final
aggregation per session:

* scalar measures (start, engagement, maxima of dimensions, first touch,
  conversions) are bounded aggregation buffers, so Spark's partial (map-side)
  aggregation shrinks each session before the shuffle;
* the id lists and the item list are capped at 100 entries. Their rows are
  first de-duplicated per (session, list, id) — which spreads a hot session
  over many tasks — then limited with `row_number() <= 100`, which Spark runs
  as a partial top-k before the shuffle and a final one after it. Only the
  surviving rows join the session aggregation, so no task ever collects an
  unbounded list, even for a kiosk session holding a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtrail.functions.channels import ChannelClause, channel_expression
from webtrail.functions.idlists import non_empty
from webtrail.functions.params import INT_SLOT, STRING_SLOT, param
from webtrail.functions.timeutil import utc_date, utc_timestamp
from webtrail.schemas import SESSION_COLUMNS, SESSION_KEYS

LIST_LIMIT = 100
TOUCH_EVENTS = ("page_view", "user_engagement", "scroll")
ITEM_EVENTS = ("view_item", "add_to_cart")
ID_LISTS = ("customer_id", "gclid", "transaction_id")
ITEM_LIST = "item_interactions"


def session_inputs(staged: DataFrame, *others: str) -> DataFrame:
    """The per-event values the session rollup reads, and `others`, one compact row per staged event.

    Every parameter is looked up once here, so the wide key/value bag is read
    once no matter how many session measures use it.
    """
    name = F.col("event_name")
    touch = name.isin(list(TOUCH_EVENTS))
    item_event = name.isin(list(ITEM_EVENTS))
    first_item = F.get(F.col("items"), 0)
    return staged.select(
        "fpc_id",
        "session_id",
        "event_timestamp",
        "event_name",
        "user_id",
        F.when(name == "page_view", param("gclid", STRING_SLOT)).alias("gclid"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.coalesce(param("session_engaged", STRING_SLOT).try_cast("long"), F.lit(0))
        .cast("long")
        .alias("engaged"),
        F.try_divide(param("engagement_time_msec", INT_SLOT), F.lit(1000))
        .cast("double")
        .alias("engagement_time"),
        F.col("user_first_touch_timestamp").alias("first_touch_micros"),
        F.col("device.category").alias("device"),
        F.lower("device.operating_system").alias("os"),
        F.lower("device.web_info.browser").alias("browser"),
        F.lower("geo.country").alias("country"),
        F.lower("geo.city").alias("city"),
        F.lower("traffic_source.source").alias("user_source"),
        F.lower("traffic_source.medium").alias("user_medium"),
        F.lower("traffic_source.name").alias("user_campaign"),
        touch.alias("is_touch"),
        F.when(touch, param("ignore_referrer", INT_SLOT)).alias("ignore_referrer"),
        F.when(touch, F.lower(param("source", STRING_SLOT))).alias("touch_source"),
        F.when(touch, F.lower(param("medium", STRING_SLOT))).alias("touch_medium"),
        F.when(touch, F.lower(param("campaign", STRING_SLOT))).alias("touch_campaign"),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
        item_event.alias("is_item_event"),
        F.when(item_event, first_item["item_id"]).alias("item_id"),
        F.when(item_event, first_item["item_category"]).alias("item_category"),
        *others,
    )


# --- scalar measures -------------------------------------------------------


def rollup_aggs() -> list[Column]:
    """Start, engagement, first-touch time and dimension maxima (each its own maximum)."""
    return [
        F.min("event_timestamp").alias("_start_micros"),
        F.max("engaged").alias("session_engaged"),
        F.max("engagement_time").alias("session_engagement_time"),
        F.max("first_touch_micros").alias("_first_touch_micros"),
        F.max("device").alias("device"),
        F.max("os").alias("os"),
        F.max("browser").alias("browser"),
        F.max("country").alias("country"),
        F.max("city").alias("city"),
    ]


def rollup_columns() -> list[Column]:
    return [
        utc_timestamp(F.col("_start_micros")).alias("session_start_at"),
        F.coalesce(F.col("session_engaged"), F.lit(0)).cast("long").alias("session_engaged"),
        F.col("session_engagement_time"),
        utc_timestamp(F.col("_first_touch_micros")).alias("user_first_touch_at"),
        "device",
        "os",
        "browser",
        "country",
        "city",
    ]


def user_acquisition_aggs() -> list[Column]:
    return [F.max(c).alias(c) for c in ("user_source", "user_medium", "user_campaign")]


def user_acquisition_columns(clauses: list[ChannelClause]) -> list[Column]:
    return [
        "user_source",
        "user_medium",
        "user_campaign",
        channel_expression(clauses, "user_source", "user_medium", "user_campaign").alias(
            "user_channel_grouping"
        ),
    ]


def first_touch_aggs() -> list[Column]:
    """Earliest eligible touch; ties by (source, medium, campaign) ascending, NULL lowest.

    A touch is eligible when it carries no integer `ignore_referrer` (any int,
    even 0, disqualifies it). The minimum of a struct needs no array.
    """
    eligible = F.col("is_touch") & F.col("ignore_referrer").isNull()
    touch = F.struct(
        F.col("event_timestamp").alias("ts"),
        F.col("touch_source").alias("source"),
        F.col("touch_medium").alias("medium"),
        F.col("touch_campaign").alias("campaign"),
    )
    return [F.min(F.when(eligible, touch)).alias("_first_touch")]


def first_touch_columns(clauses: list[ChannelClause]) -> list[Column]:
    src, med, cmp = (F.col(f"_first_touch.{f}") for f in ("source", "medium", "campaign"))
    return [
        src.alias("session_source"),
        med.alias("session_medium"),
        cmp.alias("session_campaign"),
        channel_expression(clauses, src, med, cmp).alias("session_channel_grouping"),
    ]


def conversion_aggs() -> list[Column]:
    """Sign-up and purchase event counts (repeats count) and revenue from any event."""
    return [
        F.count_if(F.col("event_name") == "newsletter_subscribe").alias("newsletter_subscription"),
        F.count_if(F.col("event_name") == "purchase").alias("transactions"),
        F.sum("revenue").alias("transaction_value"),
    ]


def conversion_columns() -> list[str]:
    return ["newsletter_subscription", "transactions", "transaction_value"]


# --- capped lists ----------------------------------------------------------


def _id_rows(inputs: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """(session, list, id, latest time) for each distinct non-NULL id of each list."""
    sources = {
        "customer_id": F.col("user_id"),
        "gclid": F.col("gclid"),
        "transaction_id": F.col("transaction_id"),
    }
    entries = F.array(
        *[
            F.struct(F.lit(kind).alias("_kind"), sources[kind].alias("_id"))
            for kind in kinds
        ]
    )
    present = F.coalesce(*[sources[kind] for kind in kinds]).isNotNull()
    return (
        inputs.where(present)
        .select(*SESSION_KEYS, "event_timestamp", F.inline(entries))
        .where(F.col("_id").isNotNull())
        .groupBy(*SESSION_KEYS, "_kind", "_id")
        .agg(F.max("event_timestamp").alias("_ts"))
    )


def _item_rows(inputs: DataFrame) -> DataFrame:
    """One entry per product view or cart addition (repeats kept)."""
    return inputs.where(F.col("is_item_event")).select(
        *SESSION_KEYS,
        F.lit(ITEM_LIST).alias("_kind"),
        F.col("event_timestamp").alias("_ts"),
        F.col("event_name").alias("_name"),
        F.col("item_id").alias("_item"),
        F.col("item_category").alias("_cat"),
    )


def _capped_list_rows(inputs: DataFrame, kinds: tuple[str, ...], limit: int) -> DataFrame:
    """Rows of the capped lists: the newest `limit` entries per (session, list)."""
    parts = []
    id_kinds = tuple(k for k in kinds if k in ID_LISTS)
    if id_kinds:
        parts.append(_id_rows(inputs, id_kinds))
    if ITEM_LIST in kinds:
        parts.append(_item_rows(inputs))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return _newest(rows, limit)


def _newest(rows: DataFrame, limit: int) -> DataFrame:
    """The newest `limit` rows per (session, list); ties by the other values, descending."""
    for c in ("_id", "_name", "_item", "_cat"):
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    newest = Window.partitionBy(*SESSION_KEYS, "_kind").orderBy(
        F.col("_ts").desc(),
        F.col("_id").desc(),
        F.col("_name").desc(),
        F.col("_item").desc(),
        F.col("_cat").desc(),
    )
    return (
        rows.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") <= limit)
        .drop("_rank")
    )


def _list_aggs(kinds: tuple[str, ...]) -> list[Column]:
    aggs = []
    for kind in kinds:
        if kind == ITEM_LIST:
            entry = F.struct(
                F.col("_ts").alias("event_timestamp"),
                F.col("_name").alias("event_name"),
                F.col("_item").alias("item_id"),
                F.col("_cat").alias("item_category"),
            )
        else:
            entry = F.struct(utc_timestamp(F.col("_ts")).alias("timestamp"), F.col("_id").alias("id"))
        collected = F.collect_list(F.when(F.col("_kind") == kind, entry))
        aggs.append(non_empty(F.sort_array(collected, asc=False)).alias(kind))
    return aggs


# --- assembling ------------------------------------------------------------


def aggregate_sessions(
    inputs: DataFrame,
    aggs: list[Column],
    lists: tuple[str, ...] = (),
    limit: int = LIST_LIMIT,
) -> DataFrame:
    """One row per session with the given measures and capped lists, in one aggregation."""
    rows = inputs
    if lists:
        rows = inputs.unionByName(_capped_list_rows(inputs, lists, limit), allowMissingColumns=True)
        aggs = aggs + _list_aggs(lists)
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    return rows.groupBy(*SESSION_KEYS).agg(*aggs)


def session_rollup(inputs: DataFrame) -> DataFrame:
    return aggregate_sessions(inputs, rollup_aggs()).select(*SESSION_KEYS, *rollup_columns())


def session_identifier_lists(inputs: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    return aggregate_sessions(inputs, [], ID_LISTS, limit).select(*SESSION_KEYS, *ID_LISTS)


def session_user_acquisition(inputs: DataFrame, clauses: list[ChannelClause]) -> DataFrame:
    return aggregate_sessions(inputs, user_acquisition_aggs()).select(
        *SESSION_KEYS, *user_acquisition_columns(clauses)
    )


def session_first_touch(inputs: DataFrame, clauses: list[ChannelClause]) -> DataFrame:
    return aggregate_sessions(inputs, first_touch_aggs()).select(
        *SESSION_KEYS, *first_touch_columns(clauses)
    )


def session_conversions(inputs: DataFrame) -> DataFrame:
    return aggregate_sessions(inputs, conversion_aggs()).select(*SESSION_KEYS, *conversion_columns())


def session_recent_items(inputs: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    return aggregate_sessions(inputs, [], (ITEM_LIST,), limit).select(*SESSION_KEYS, ITEM_LIST)


# Hidden column of a mergeable session row: time of its first eligible touch.
TOUCH_TIME = "_touch_micros"


def _finalize(sessions: DataFrame, clauses: list[ChannelClause], keep_touch_time: bool) -> DataFrame:
    """Session table columns from the aggregated measures."""
    rollup = dict(zip(
        ["session_start_at", "session_engaged", "session_engagement_time", "user_first_touch_at",
         "device", "os", "browser", "country", "city"],
        rollup_columns(),
    ))
    acquisition = dict(zip(
        ["user_source", "user_medium", "user_campaign", "user_channel_grouping"],
        user_acquisition_columns(clauses),
    ))
    touch = dict(zip(
        ["session_source", "session_medium", "session_campaign", "session_channel_grouping"],
        first_touch_columns(clauses),
    ))
    columns: dict[str, Column | str] = {**rollup, **acquisition, **touch}
    columns["session_date"] = utc_date(F.col("_start_micros")).alias("session_date")
    select = [columns.get(name, name) for name in SESSION_COLUMNS]
    if keep_touch_time:
        select.append(F.col("_first_touch.ts").alias(TOUCH_TIME))
    return sessions.select(*select)


def build_sessions(
    inputs: DataFrame,
    clauses: list[ChannelClause],
    limit: int = LIST_LIMIT,
    keep_touch_time: bool = False,
) -> DataFrame:
    """The session fact table: every measure fused into one aggregation per session.

    With `keep_touch_time` the rows also carry the time of the first touch,
    which makes them mergeable with `merge_sessions`.
    """
    aggs = rollup_aggs() + user_acquisition_aggs() + first_touch_aggs() + conversion_aggs()
    sessions = aggregate_sessions(inputs, aggs, ID_LISTS + (ITEM_LIST,), limit)
    return _finalize(sessions, clauses, keep_touch_time)


def sessions_by_shard(staged: DataFrame, clauses: list[ChannelClause]) -> DataFrame:
    """The part of each session that lies in one shard, with its `table_suffix`; `merge_sessions` joins the parts."""
    inputs = session_inputs(staged, "table_suffix")
    # The shard takes part in the session's key while the sessions are built.
    inputs = inputs.withColumn("session_id", F.struct("session_id", "table_suffix")).drop("table_suffix")
    parts = build_sessions(inputs, clauses, keep_touch_time=True)
    return parts.withColumns({"table_suffix": F.col("session_id.table_suffix"), "session_id": F.col("session_id.session_id")})


def merge_sessions(parts: DataFrame, clauses: list[ChannelClause], limit: int = LIST_LIMIT) -> DataFrame:
    """Merge partial rows of the same sessions (built with `keep_touch_time`) into one row each.

    Every measure is mergeable: minima, maxima and sums combine directly, the
    first touch is the smallest (time, source, medium, campaign), and a
    capped list of the union equals the cap of the two capped lists (an id
    or entry outside either list's newest `limit` cannot be among the
    union's newest `limit`). The result equals building the sessions from
    all their events at once.
    """
    keys = SESSION_KEYS
    id_parts = [
        parts.select(*keys, F.lit(kind).alias("_kind"), F.explode(kind).alias("_e")).select(
            *keys, "_kind", F.col("_e.id").alias("_id"), F.unix_micros("_e.timestamp").alias("_ts")
        )
        for kind in ID_LISTS
    ]
    ids = id_parts[0]
    for part in id_parts[1:]:
        ids = ids.unionByName(part)
    ids = ids.groupBy(*keys, "_kind", "_id").agg(F.max("_ts").alias("_ts"))
    items = parts.select(*keys, F.explode(ITEM_LIST).alias("_e")).select(
        *keys,
        F.lit(ITEM_LIST).alias("_kind"),
        F.col("_e.event_timestamp").alias("_ts"),
        F.col("_e.event_name").alias("_name"),
        F.col("_e.item_id").alias("_item"),
        F.col("_e.item_category").alias("_cat"),
    )
    lists = _newest(ids.unionByName(items, allowMissingColumns=True), limit)
    touch = F.when(
        F.col(TOUCH_TIME).isNotNull(),
        F.struct(
            F.col(TOUCH_TIME).alias("ts"),
            F.col("session_source").alias("source"),
            F.col("session_medium").alias("medium"),
            F.col("session_campaign").alias("campaign"),
        ),
    )
    main = parts.select(
        *keys,
        F.unix_micros("session_start_at").alias("_start_micros"),
        "session_engaged",
        "session_engagement_time",
        F.unix_micros("user_first_touch_at").alias("_first_touch_micros"),
        "device", "os", "browser", "country", "city",
        "user_source", "user_medium", "user_campaign",
        touch.alias("_touch"),
        "newsletter_subscription", "transactions", "transaction_value",
    )
    merged = (
        main.unionByName(lists, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.min("_start_micros").alias("_start_micros"),
            F.max("session_engaged").alias("session_engaged"),
            F.max("session_engagement_time").alias("session_engagement_time"),
            F.max("_first_touch_micros").alias("_first_touch_micros"),
            *[F.max(c).alias(c) for c in ("device", "os", "browser", "country", "city")],
            *user_acquisition_aggs(),
            F.min("_touch").alias("_first_touch"),
            F.sum("newsletter_subscription").cast("long").alias("newsletter_subscription"),
            F.sum("transactions").cast("long").alias("transactions"),
            F.sum("transaction_value").alias("transaction_value"),
            *_list_aggs(ID_LISTS + (ITEM_LIST,)),
        )
    )
    return _finalize(merged, clauses, keep_touch_time=True)


# --- session diagnostics ---------------------------------------------------


def channel_touch_events(staged: DataFrame) -> DataFrame:
    """Every referral touch event, with whether it may attribute its session."""
    touch = staged.where(F.col("event_name").isin(list(TOUCH_EVENTS)))
    ignore = param("ignore_referrer", INT_SLOT)
    return touch.select(
        "fpc_id",
        "session_id",
        "event_timestamp",
        F.lower(param("source", STRING_SLOT)).alias("source"),
        F.lower(param("medium", STRING_SLOT)).alias("medium"),
        F.lower(param("campaign", STRING_SLOT)).alias("campaign"),
        param("entrances", INT_SLOT).alias("entrances"),
        ignore.alias("ignore_referrer"),
        ignore.isNull().alias("eligible"),
    )


def sessions_crossing_shards(staged: DataFrame) -> DataFrame:
    """Sessions whose events lie in more than one export shard."""
    return (
        staged.where(F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(
            utc_date(F.min("event_timestamp")).alias("session_date"),
            F.min("table_suffix").alias("first_shard"),
            F.max("table_suffix").alias("last_shard"),
            F.size(F.collect_set("table_suffix")).cast("long").alias("shards"),
        )
        .where(F.col("shards") > 1)
    )


def capped_sessions(inputs: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Sessions whose id lists or item list exceed the cap, with the uncapped counts.

    Distinct ids are counted by de-duplicating (session, list, id) rows first,
    which spreads a hot session over many tasks, then counting per session.
    """
    ids = _id_rows(inputs, ID_LISTS).select(*SESSION_KEYS, "_kind")
    items = inputs.select(*SESSION_KEYS, F.col("is_item_event").alias("_item"))
    counts = (
        items.unionByName(ids, allowMissingColumns=True)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count_if(F.col("_kind") == "customer_id").alias("login_ids"),
            F.count_if(F.col("_kind") == "gclid").alias("click_ids"),
            F.count_if(F.col("_kind") == "transaction_id").alias("transaction_ids"),
            F.count_if(F.col("_item")).alias("item_events"),
        )
    )
    over = [F.col(c) > limit for c in ("login_ids", "click_ids", "transaction_ids", "item_events")]
    return counts.where(over[0] | over[1] | over[2] | over[3])
