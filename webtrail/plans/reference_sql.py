"""What the jobs return, stated in SQL (DuckDB dialect), for checking them.

The statements run over views named after the export tables (`ga_events`,
`ga_events_intraday`, `channel_rules`) for the run day 2024-02-05, and are an
independent statement of each job's result: the tests run a job and the
matching statement over the same tables and compare the rows. They are plain
SQL with no shortcuts: channel rules are evaluated from the rule table, lists
are built with window ranks, and NULL keys are matched with IS NOT DISTINCT
FROM.
"""

from __future__ import annotations


def _param(key: str, slot: str = "string_value", bag: str = "event_params") -> str:
    """First entry with this key, in the given slot (NULL when absent)."""
    return f"list_filter({bag}, lambda p: p.key = '{key}')[1].value.{slot}"


def _whole_number(text: str) -> str:
    """Integer value of text that is a whole decimal number, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({text}) AS BIGINT) END"
    )


def _micros_date(micros: str) -> str:
    return f"CAST(make_timestamp({micros}) AS DATE)"


RUN_DAY = "DATE '2024-02-05'"

# Staged events: both exports, the reporting window as suffix strings, keys
# added, internal traffic dropped.
STAGED_CTE = f"""
raw AS (
  SELECT * FROM ga_events
  UNION ALL BY NAME
  SELECT * FROM ga_events_intraday
),
staged AS (
  SELECT * FROM (
    SELECT raw.*,
           user_pseudo_id AS fpc_id,
           user_pseudo_id || '.' || CAST({_param('ga_session_id', 'int_value')} AS VARCHAR) AS session_id,
           coalesce({_param('traffic_type')}, 'production') AS traffic_type
    FROM raw
    WHERE table_suffix BETWEEN '20210101' AND '20240205'
  ) s
  WHERE traffic_type NOT IN ('development', 'internal')
)"""


def _channel_labels(name: str, source: str, s: str, m: str, c: str) -> str:
    """CTE `name` (s, m, c, channel) labelling the distinct triples of CTE `source`."""
    value = "CASE t.field WHEN 'source' THEN x.s WHEN 'medium' THEN x.m ELSE x.c END"
    test = f"""(CASE WHEN t.op = 'is_null' THEN ({value}) IS NULL
          ELSE ({value}) IS NOT NULL AND NOT contains({value}, chr(10)) AND (CASE t.op
            WHEN 'equals' THEN list_contains(t."values", {value})
            WHEN 'contains' THEN coalesce(list_bool_or(list_transform(t."values", lambda v: contains({value}, v))), false)
            WHEN 'starts_with' THEN coalesce(list_bool_or(list_transform(t."values", lambda v: starts_with({value}, v))), false)
            WHEN 'ends_with' THEN coalesce(list_bool_or(list_transform(t."values", lambda v: ends_with({value}, v))), false)
          END) END)"""
    return f"""
{name}_triples AS (SELECT DISTINCT {s} AS s, {m} AS m, {c} AS c FROM {source}),
{name}_matches AS (
  SELECT x.s, x.m, x.c, r.rule_no, r.channel
  FROM {name}_triples x, channel_rules r
  WHERE coalesce(list_bool_and(list_transform(r.tests, lambda t: {test})), true)
),
{name} AS (
  SELECT s, m, c, arg_min(channel, rule_no) AS channel FROM {name}_matches GROUP BY s, m, c
)"""


def _same(a: str, b: str, cols: tuple[str, ...]) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in cols)


KEYS = ("fpc_id", "session_id")

# Per-event values the session measures read.
EVENT_VALUES_CTE = f"""
ev AS (
  SELECT fpc_id, session_id, event_timestamp, event_name, user_id, table_suffix,
         CASE WHEN event_name = 'page_view' THEN {_param('gclid')} END AS gclid,
         ecommerce.transaction_id AS transaction_id,
         coalesce({_whole_number(_param('session_engaged'))}, 0) AS engaged,
         {_param('engagement_time_msec', 'int_value')} / 1000 AS engagement_time,
         user_first_touch_timestamp,
         device.category AS device,
         lower(device.operating_system) AS os,
         lower(device.web_info.browser) AS browser,
         lower(geo.country) AS country,
         lower(geo.city) AS city,
         lower(traffic_source.source) AS user_source,
         lower(traffic_source.medium) AS user_medium,
         lower(traffic_source.name) AS user_campaign,
         event_name IN ('page_view', 'user_engagement', 'scroll') AS is_touch,
         {_param('ignore_referrer', 'int_value')} AS ignore_referrer,
         lower({_param('source')}) AS touch_source,
         lower({_param('medium')}) AS touch_medium,
         lower({_param('campaign')}) AS touch_campaign,
         ecommerce.purchase_revenue AS revenue,
         event_name IN ('view_item', 'add_to_cart') AS is_item_event,
         items[1].item_id AS item_id,
         items[1].item_category AS item_category
  FROM staged
)"""

SESSION_ROLLUP_CTE = """
rollup AS (
  SELECT fpc_id, session_id,
         make_timestamp(min(event_timestamp)) AS session_start_at,
         max(engaged) AS session_engaged,
         max(engagement_time) AS session_engagement_time,
         make_timestamp(max(user_first_touch_timestamp)) AS user_first_touch_at,
         max(device) AS device, max(os) AS os, max(browser) AS browser,
         max(country) AS country, max(city) AS city,
         max(user_source) AS user_source, max(user_medium) AS user_medium,
         max(user_campaign) AS user_campaign,
         CAST(count(*) FILTER (WHERE event_name = 'newsletter_subscribe') AS BIGINT) AS newsletter_subscription,
         CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS transactions,
         sum(revenue) AS transaction_value,
         CAST(make_timestamp(min(event_timestamp)) AS DATE) AS session_date
  FROM ev GROUP BY fpc_id, session_id
)"""

FIRST_TOUCH_CTE = f"""
touches AS (
  SELECT fpc_id, session_id, event_timestamp, touch_source, touch_medium, touch_campaign,
         row_number() OVER (PARTITION BY fpc_id, session_id
                            ORDER BY event_timestamp, touch_source NULLS FIRST,
                                     touch_medium NULLS FIRST, touch_campaign NULLS FIRST) AS rn
  FROM ev WHERE is_touch AND ignore_referrer IS NULL
),
first_touch AS (
  SELECT fpc_id, session_id, touch_source AS session_source, touch_medium AS session_medium,
         touch_campaign AS session_campaign
  FROM touches WHERE rn = 1
)"""

ID_LISTS_CTE = """
id_rows AS (
  SELECT fpc_id, session_id, 'customer_id' AS kind, user_id AS id, event_timestamp AS ts FROM ev WHERE user_id IS NOT NULL
  UNION ALL
  SELECT fpc_id, session_id, 'gclid', gclid, event_timestamp FROM ev WHERE gclid IS NOT NULL
  UNION ALL
  SELECT fpc_id, session_id, 'transaction_id', transaction_id, event_timestamp FROM ev WHERE transaction_id IS NOT NULL
),
id_latest AS (
  SELECT fpc_id, session_id, kind, id, max(ts) AS ts FROM id_rows GROUP BY fpc_id, session_id, kind, id
),
id_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fpc_id, session_id, kind ORDER BY ts DESC, id DESC) AS rn
  FROM id_latest
),
id_lists AS (
  SELECT fpc_id, session_id, kind,
         list({'timestamp': make_timestamp(ts), 'id': id} ORDER BY ts DESC, id DESC) AS ids
  FROM id_ranked WHERE rn <= 100 GROUP BY fpc_id, session_id, kind
)"""

ITEMS_CTE = """
item_ranked AS (
  SELECT fpc_id, session_id, event_timestamp, event_name, item_id, item_category,
         row_number() OVER (PARTITION BY fpc_id, session_id
                            ORDER BY event_timestamp DESC, event_name DESC NULLS LAST,
                                     item_id DESC NULLS LAST, item_category DESC NULLS LAST) AS rn
  FROM ev WHERE is_item_event
),
item_lists AS (
  SELECT fpc_id, session_id,
         list({'event_timestamp': event_timestamp, 'event_name': event_name,
               'item_id': item_id, 'item_category': item_category}
              ORDER BY event_timestamp DESC, event_name DESC NULLS LAST,
                       item_id DESC NULLS LAST, item_category DESC NULLS LAST) AS items
  FROM item_ranked WHERE rn <= 100 GROUP BY fpc_id, session_id
)"""

# The session table: one row per (fpc_id, session_id), as the session build writes it.
SESSIONS_SQL_CTES = f"""{STAGED_CTE},{EVENT_VALUES_CTE},{SESSION_ROLLUP_CTE},{FIRST_TOUCH_CTE},{ID_LISTS_CTE},{ITEMS_CTE},
session_touch AS (
  SELECT r.fpc_id, r.session_id, f.session_source, f.session_medium, f.session_campaign
  FROM rollup r LEFT JOIN first_touch f ON {_same('r', 'f', KEYS)}
),
{_channel_labels('user_channels', 'rollup', 'user_source', 'user_medium', 'user_campaign')},
{_channel_labels('touch_channels', 'session_touch', 'session_source', 'session_medium', 'session_campaign')},
sessions AS (
  SELECT r.fpc_id, r.session_id,
         ci.ids AS customer_id, gi.ids AS gclid, ti.ids AS transaction_id,
         r.session_start_at, r.session_engaged, r.session_engagement_time, r.user_first_touch_at,
         r.user_source, r.user_medium, r.user_campaign, uc.channel AS user_channel_grouping,
         r.device, r.os, r.browser, r.country, r.city,
         st.session_source, st.session_medium, st.session_campaign,
         tc.channel AS session_channel_grouping,
         r.newsletter_subscription, r.transactions, r.transaction_value,
         il.items AS item_interactions,
         r.session_date
  FROM rollup r
  LEFT JOIN session_touch st ON {_same('r', 'st', KEYS)}
  LEFT JOIN user_channels uc ON uc.s IS NOT DISTINCT FROM r.user_source
        AND uc.m IS NOT DISTINCT FROM r.user_medium AND uc.c IS NOT DISTINCT FROM r.user_campaign
  LEFT JOIN touch_channels tc ON tc.s IS NOT DISTINCT FROM st.session_source
        AND tc.m IS NOT DISTINCT FROM st.session_medium AND tc.c IS NOT DISTINCT FROM st.session_campaign
  LEFT JOIN id_lists ci ON {_same('r', 'ci', KEYS)} AND ci.kind = 'customer_id'
  LEFT JOIN id_lists gi ON {_same('r', 'gi', KEYS)} AND gi.kind = 'gclid'
  LEFT JOIN id_lists ti ON {_same('r', 'ti', KEYS)} AND ti.kind = 'transaction_id'
  LEFT JOIN item_lists il ON {_same('r', 'il', KEYS)}
)"""

STAGED_EVENTS_SQL = f"WITH {STAGED_CTE}\nSELECT * FROM staged"

EVENT_PARAMS_EXTRACT_SQL = f"""WITH {STAGED_CTE}
SELECT event_timestamp, event_name, fpc_id, session_id,
       {_param('ga_session_id', 'int_value')} AS ga_session_id,
       {_param('engagement_time_msec', 'int_value')} AS engagement_time_msec,
       {_param('entrances', 'int_value')} AS entrances,
       {_param('ignore_referrer', 'int_value')} AS ignore_referrer,
       {_param('gclid')} AS gclid,
       {_param('session_engaged')} AS session_engaged,
       {_param('source')} AS source,
       {_param('medium')} AS medium,
       {_param('campaign')} AS campaign
FROM staged"""

CLASSIFY_CHANNELS_SQL = f"""WITH triples AS (
  SELECT lower(traffic_source.source) AS source, lower(traffic_source.medium) AS medium,
         lower(traffic_source.name) AS campaign
  FROM ga_events
),{_channel_labels('labels', 'triples', 'source', 'medium', 'campaign')}
SELECT s AS source, m AS medium, c AS campaign, channel FROM labels"""

SESSION_ROLLUP_SQL = f"""WITH {STAGED_CTE},{EVENT_VALUES_CTE},{SESSION_ROLLUP_CTE}
SELECT fpc_id, session_id, session_start_at, session_engaged, session_engagement_time,
       user_first_touch_at, device, os, browser, country, city
FROM rollup"""

SESSION_CONVERSIONS_SQL = f"""WITH {STAGED_CTE},{EVENT_VALUES_CTE},{SESSION_ROLLUP_CTE}
SELECT fpc_id, session_id, newsletter_subscription, transactions, transaction_value FROM rollup"""

SESSION_USER_ACQUISITION_SQL = f"""WITH {SESSIONS_SQL_CTES}
SELECT fpc_id, session_id, user_source, user_medium, user_campaign, user_channel_grouping
FROM sessions"""

SESSION_FIRST_TOUCH_SQL = f"""WITH {SESSIONS_SQL_CTES}
SELECT fpc_id, session_id, session_source, session_medium, session_campaign, session_channel_grouping
FROM sessions"""

SESSION_IDENTIFIER_LISTS_SQL = f"""WITH {SESSIONS_SQL_CTES}
SELECT fpc_id, session_id, customer_id, gclid, transaction_id FROM sessions"""

SESSION_RECENT_ITEMS_SQL = f"""WITH {SESSIONS_SQL_CTES}
SELECT fpc_id, session_id, item_interactions FROM sessions"""

SESSIONS_FULL_BUILD_SQL = f"""WITH {SESSIONS_SQL_CTES}
SELECT * FROM sessions"""

CHANNEL_REPORT_CTE = """
report AS (
  SELECT CAST(session_start_at AS DATE) AS date, session_source, session_medium, session_channel_grouping,
         count(DISTINCT fpc_id) AS users,
         count(*) AS sessions,
         count(*) FILTER (WHERE session_engagement_time > 10) AS sessions_engaged_10s,
         count(*) FILTER (WHERE session_engagement_time > 30) AS sessions_engaged_30s,
         CAST(sum(newsletter_subscription) AS BIGINT) AS newsletter_subscriptions,
         CAST(sum(transactions) AS BIGINT) AS transactions,
         sum(transaction_value) AS total_transaction_value
  FROM sessions
  GROUP BY 1, 2, 3, 4
)"""

CHANNEL_PERFORMANCE_FULL_BUILD_SQL = f"""WITH {SESSIONS_SQL_CTES},{CHANNEL_REPORT_CTE}
SELECT * FROM report"""

CHANNELS_BY_SESSIONS_SQL = f"""WITH {SESSIONS_SQL_CTES},{CHANNEL_REPORT_CTE}
SELECT * FROM report
ORDER BY sessions DESC, date NULLS FIRST, session_source NULLS FIRST, session_medium NULLS FIRST,
         session_channel_grouping NULLS FIRST"""

CHANNEL_CONVERSION_RATES_SQL = f"""WITH {SESSIONS_SQL_CTES},{CHANNEL_REPORT_CTE}
SELECT date, session_channel_grouping,
       CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(transactions) AS BIGINT) AS transactions,
       sum(total_transaction_value) AS total_transaction_value,
       sum(transactions) / sum(sessions) AS conversion_rate,
       sum(total_transaction_value) / sum(sessions) AS revenue_per_session
FROM report GROUP BY 1, 2"""

CHANNEL_PERFORMANCE_WEEKLY_SQL = f"""WITH {SESSIONS_SQL_CTES}
SELECT CAST(date_trunc('week', session_date) AS DATE) AS week, session_channel_grouping,
       count(DISTINCT fpc_id) AS users, count(*) AS sessions,
       CAST(sum(transactions) AS BIGINT) AS transactions,
       sum(transaction_value) AS total_transaction_value
FROM sessions GROUP BY 1, 2"""

GEO_PERFORMANCE_DAILY_SQL = f"""WITH {SESSIONS_SQL_CTES}
SELECT session_date AS date, lower(country) AS country, count(*) AS sessions,
       count(DISTINCT fpc_id) AS users, CAST(sum(transactions) AS BIGINT) AS transactions,
       sum(transaction_value) AS total_transaction_value
FROM sessions GROUP BY 1, 2"""

DEVICE_MIX_DAILY_SQL = f"""WITH {SESSIONS_SQL_CTES}
SELECT session_date AS date, device, browser, count(*) AS sessions,
       count(*) FILTER (WHERE session_engaged = 1) AS engaged_sessions,
       CAST(sum(transactions) AS BIGINT) AS transactions
FROM sessions GROUP BY 1, 2, 3"""

SESSION_FUNNEL_DAILY_SQL = f"""WITH {STAGED_CTE},
per_session AS (
  SELECT fpc_id, session_id, CAST(make_timestamp(min(event_timestamp)) AS DATE) AS session_date,
         bool_or(event_name = 'view_item') AS v, bool_or(event_name = 'add_to_cart') AS c,
         bool_or(event_name = 'purchase') AS p
  FROM staged GROUP BY fpc_id, session_id
)
SELECT session_date, count(*) AS sessions,
       count(*) FILTER (WHERE v) AS with_view, count(*) FILTER (WHERE c) AS with_cart,
       count(*) FILTER (WHERE p) AS with_purchase
FROM per_session GROUP BY 1"""

ITEM_INTERACTIONS_DAILY_SQL = f"""WITH {STAGED_CTE},
elems AS (
  SELECT {_micros_date('event_timestamp')} AS date, event_name, session_id, unnest(items) AS item
  FROM staged WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')
)
SELECT date, item.item_id AS item_id,
       count(*) FILTER (WHERE event_name = 'view_item') AS view_item_events,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_cart_events,
       CAST(coalesce(sum(CASE WHEN event_name = 'purchase' THEN coalesce(item.quantity, 0) END), 0) AS BIGINT)
         AS purchased_quantity,
       count(DISTINCT session_id) AS sessions
FROM elems GROUP BY 1, 2"""

LANDING_PAGE_PERFORMANCE_SQL = f"""WITH {STAGED_CTE},
per_session AS (
  SELECT fpc_id, session_id,
         CAST(make_timestamp(min(event_timestamp)) AS DATE) AS date,
         arg_min(regexp_split_to_array({_param('page_location')}, '[?#]')[1],
                 (event_timestamp, regexp_split_to_array({_param('page_location')}, '[?#]')[1]))
           FILTER (WHERE event_name = 'page_view') AS landing_page,
         max(coalesce({_whole_number(_param('session_engaged'))}, 0)) AS engaged,
         count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
         sum(ecommerce.purchase_revenue) AS revenue
  FROM staged GROUP BY fpc_id, session_id
)
SELECT date, landing_page, count(*) AS sessions,
       count(*) FILTER (WHERE engaged = 1) AS engaged_sessions,
       CAST(sum(purchases) AS BIGINT) AS transactions,
       sum(revenue) AS total_transaction_value
FROM per_session GROUP BY 1, 2"""

PURCHASE_TRANSACTIONS_SQL = f"""WITH {STAGED_CTE}
SELECT ecommerce.transaction_id AS transaction_id,
       make_timestamp(min(event_timestamp)) AS purchased_at,
       count(*) AS purchase_events,
       max(ecommerce.purchase_revenue) AS revenue,
       count(DISTINCT session_id) AS sessions
FROM staged
WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
GROUP BY 1"""

CHANNEL_TOUCH_EVENTS_SQL = f"""WITH {STAGED_CTE}
SELECT fpc_id, session_id, event_timestamp,
       lower({_param('source')}) AS source, lower({_param('medium')}) AS medium,
       lower({_param('campaign')}) AS campaign,
       {_param('entrances', 'int_value')} AS entrances,
       {_param('ignore_referrer', 'int_value')} AS ignore_referrer,
       {_param('ignore_referrer', 'int_value')} IS NULL AS eligible
FROM staged WHERE event_name IN ('page_view', 'user_engagement', 'scroll')"""

SESSIONS_CROSSING_SHARDS_SQL = f"""WITH {STAGED_CTE}
SELECT fpc_id, session_id, CAST(make_timestamp(min(event_timestamp)) AS DATE) AS session_date,
       min(table_suffix) AS first_shard, max(table_suffix) AS last_shard,
       count(DISTINCT table_suffix) AS shards
FROM staged WHERE session_id IS NOT NULL
GROUP BY fpc_id, session_id
HAVING count(DISTINCT table_suffix) > 1"""

CAPPED_SESSIONS_SQL = f"""WITH {STAGED_CTE},{EVENT_VALUES_CTE},
counts AS (
  SELECT fpc_id, session_id,
         count(DISTINCT user_id) AS login_ids,
         count(DISTINCT gclid) AS click_ids,
         count(DISTINCT transaction_id) AS transaction_ids,
         count(*) FILTER (WHERE is_item_event) AS item_events
  FROM ev GROUP BY fpc_id, session_id
)
SELECT * FROM counts
WHERE login_ids > 100 OR click_ids > 100 OR transaction_ids > 100 OR item_events > 100"""

QUARANTINE_UNKEYED_EVENTS_SQL = f"""WITH {STAGED_CTE}
SELECT table_suffix, event_timestamp, event_name, user_pseudo_id, user_id,
       CASE WHEN user_pseudo_id IS NULL THEN 'no_device' ELSE 'no_session_id' END AS reason
FROM staged WHERE session_id IS NULL"""

DEVICE_LOGIN_HISTORY_SQL = f"""WITH {STAGED_CTE},
latest AS (
  SELECT fpc_id, user_id, max(event_timestamp) AS ts FROM staged
  WHERE fpc_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fpc_id ORDER BY ts DESC, user_id DESC) AS rn FROM latest
)
SELECT fpc_id,
       list({{'timestamp': make_timestamp(ts), 'id': user_id}} ORDER BY ts DESC, user_id DESC)
         FILTER (WHERE rn <= 100) AS logins,
       count(*) AS distinct_logins
FROM ranked GROUP BY fpc_id"""

SHARD_PROFILE_SQL = """WITH raw AS (
  SELECT * FROM ga_events UNION ALL BY NAME SELECT * FROM ga_events_intraday
)
SELECT table_suffix, count(*) AS rows, count(DISTINCT user_pseudo_id) AS devices,
       count(user_id) AS logged_in_rows,
       make_timestamp(min(event_timestamp)) AS first_event_at,
       make_timestamp(max(event_timestamp)) AS last_event_at
FROM raw GROUP BY table_suffix"""

SHARD_ANOMALIES_SQL = f"""WITH raw AS (
  SELECT * FROM ga_events UNION ALL BY NAME SELECT * FROM ga_events_intraday
),
tagged AS (
  SELECT raw.*,
         date_diff('day', CAST(make_timestamp(event_timestamp + 3600000000) AS DATE),
                   TRY_STRPTIME(right(table_suffix, 8), '%Y%m%d')::DATE) AS days_late
  FROM raw
),
per_shard AS (
  SELECT table_suffix, count(*) AS rows,
         count(*) FILTER (WHERE days_late > 0) AS late_rows,
         coalesce(max(days_late) FILTER (WHERE days_late > 0), 0) AS max_days_late,
         count(*) FILTER (WHERE user_pseudo_id IS NULL) AS no_device_rows,
         count(*) FILTER (WHERE {_param('ga_session_id', 'int_value')} IS NULL) AS no_session_id_rows
  FROM tagged GROUP BY table_suffix
),
distinct_rows AS (
  SELECT table_suffix, count(*) AS n FROM (SELECT DISTINCT * FROM raw) d GROUP BY table_suffix
)
SELECT p.table_suffix, p.rows, p.late_rows, CAST(p.max_days_late AS BIGINT) AS max_days_late,
       p.rows - d.n AS repeated_rows, p.no_device_rows, p.no_session_id_rows
FROM per_shard p JOIN distinct_rows d USING (table_suffix)"""

INTERNAL_TRAFFIC_REPORT_SQL = f"""SELECT table_suffix,
       coalesce({_param('traffic_type')}, 'production') AS traffic_type,
       count(*) AS rows,
       coalesce({_param('traffic_type')}, 'production') IN ('development', 'internal') AS excluded
FROM ga_events GROUP BY 1, 2"""

_ALL_BUT_SUFFIX = (
    "event_date, event_timestamp, event_name, event_params, user_id, user_pseudo_id, "
    "user_first_touch_timestamp, device, geo, traffic_source, stream_id, platform, ecommerce, items"
)

INTRADAY_DAILY_RECONCILIATION_SQL = f"""WITH i AS (
  SELECT {_ALL_BUT_SUFFIX}, count(*) AS n FROM ga_events_intraday
  WHERE table_suffix = 'intraday_20240204' GROUP BY ALL
),
d AS (
  SELECT {_ALL_BUT_SUFFIX}, count(*) AS n FROM ga_events WHERE table_suffix = '20240204' GROUP BY ALL
),
m AS (
  SELECT least(i.n, d.n) AS n FROM i JOIN d ON
    {' AND '.join(f'i.{c} IS NOT DISTINCT FROM d.{c}' for c in _ALL_BUT_SUFFIX.split(', '))}
)
SELECT (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM i) AS intraday_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM d) AS daily_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM m) AS matched_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM i) - (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM m)
         AS only_intraday,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM d) - (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM m)
         AS only_daily"""

# Identity graph and stitched sessions, from the session table.
IDENTITY_CTES = f"""
known AS (
  SELECT customer_id[1].id AS customer, * EXCLUDE (customer_id) FROM sessions
  WHERE customer_id[1].id IS NOT NULL
),
identity_rows AS (
  SELECT customer, 'fpc_id' AS kind, fpc_id AS id, session_start_at AS ts FROM known
  UNION ALL
  SELECT customer, 'gclid', e.id, e.timestamp FROM (SELECT customer, unnest(gclid) AS e FROM known)
  UNION ALL
  SELECT customer, 'transaction_id', e.id, e.timestamp FROM (SELECT customer, unnest(transaction_id) AS e FROM known)
),
identity_latest AS (
  SELECT customer, kind, id, max(ts) AS ts FROM identity_rows GROUP BY customer, kind, id
),
identity_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer, kind ORDER BY ts DESC, id DESC NULLS LAST) AS rn
  FROM identity_latest
),
identity_lists AS (
  SELECT customer, kind,
         list({{'timestamp': ts, 'id': id}} ORDER BY ts DESC, id DESC NULLS LAST) AS ids
  FROM identity_ranked WHERE rn <= 100 GROUP BY customer, kind
),
identity AS (
  SELECT k.customer AS customer_id, k.last_session_at, f.ids AS fpc_id, g.ids AS gclid, t.ids AS transaction_id
  FROM (SELECT customer, max(session_start_at) AS last_session_at FROM known GROUP BY customer) k
  LEFT JOIN identity_lists f ON f.customer = k.customer AND f.kind = 'fpc_id'
  LEFT JOIN identity_lists g ON g.customer = k.customer AND g.kind = 'gclid'
  LEFT JOIN identity_lists t ON t.customer = k.customer AND t.kind = 'transaction_id'
),
edges AS (
  SELECT customer_id, e.id AS fpc_id, e.timestamp AS last_seen_at
  FROM (SELECT customer_id, unnest(fpc_id) AS e FROM identity)
),
owners AS (
  SELECT fpc_id, count(*) AS customers,
         arg_max(customer_id, (last_seen_at, customer_id)) AS owner_customer_id
  FROM edges WHERE fpc_id IS NOT NULL GROUP BY fpc_id HAVING count(*) <= 3
),
stitched AS (
  SELECT o.owner_customer_id AS customer_id, s.* EXCLUDE (customer_id)
  FROM sessions s JOIN owners o ON o.fpc_id = s.fpc_id
)"""

CUSTOMER_IDENTITY_SNAPSHOT_SQL = f"""WITH {SESSIONS_SQL_CTES},{IDENTITY_CTES}
SELECT * FROM identity"""

IDENTITY_EDGES_SQL = f"""WITH {SESSIONS_SQL_CTES},{IDENTITY_CTES}
SELECT * FROM edges"""

DEVICE_OWNER_SQL = f"""WITH {SESSIONS_SQL_CTES},{IDENTITY_CTES}
SELECT * FROM owners"""

STITCHED_SESSIONS_SQL = f"""WITH {SESSIONS_SQL_CTES},{IDENTITY_CTES}
SELECT * FROM stitched"""

CROSS_DEVICE_CUSTOMERS_SQL = f"""WITH {SESSIONS_SQL_CTES},{IDENTITY_CTES},
known_edges AS (SELECT * FROM edges WHERE fpc_id IS NOT NULL),
device_customers AS (SELECT fpc_id, count(*) AS n FROM known_edges GROUP BY fpc_id)
SELECT e.customer_id, count(*) AS devices, count(*) FILTER (WHERE d.n > 1) AS shared_devices
FROM known_edges e JOIN device_customers d USING (fpc_id)
GROUP BY e.customer_id HAVING count(*) >= 2"""

CUSTOMER_LOOKUP_BY_DEVICE_SQL = f"""WITH {SESSIONS_SQL_CTES},{IDENTITY_CTES},
device_ids AS (
  SELECT e.id AS id, count(*) AS customers FROM (SELECT customer_id, unnest(fpc_id) AS e FROM identity)
  WHERE e.id IS NOT NULL GROUP BY 1
),
click_ids AS (
  SELECT e.id AS id, arg_max(customer_id, (e.timestamp, customer_id)) AS customer_id, count(*) AS customers
  FROM (SELECT customer_id, unnest(gclid) AS e FROM identity) WHERE e.id IS NOT NULL GROUP BY 1
)
SELECT 'device' AS id_kind, d.id, o.owner_customer_id AS customer_id, d.customers
FROM device_ids d LEFT JOIN owners o ON o.fpc_id = d.id
UNION ALL
SELECT 'gclid', id, customer_id, customers FROM click_ids"""

AD_CLICK_CONVERSIONS_SQL = f"""WITH {SESSIONS_SQL_CTES},{IDENTITY_CTES},
clicks AS (SELECT customer_id, e.id AS gclid, e.timestamp AS click_at
           FROM (SELECT customer_id, unnest(gclid) AS e FROM identity)),
orders AS (SELECT customer_id, e.id AS transaction_id, e.timestamp AS transaction_at
           FROM (SELECT customer_id, unnest(transaction_id) AS e FROM identity))
SELECT c.customer_id, c.gclid, o.transaction_id, c.click_at, o.transaction_at,
       date_diff('microsecond', c.click_at, o.transaction_at) / 3600000000 AS hours_between
FROM clicks c JOIN orders o ON o.customer_id = c.customer_id AND o.transaction_at >= c.click_at"""

CUSTOMER_AGGREGATES_CTE = f"""
mode_device AS (
  SELECT customer_id, device AS v FROM (
    SELECT customer_id, device, row_number() OVER (PARTITION BY customer_id
           ORDER BY count(*) DESC, device ASC NULLS FIRST) AS rn
    FROM stitched GROUP BY customer_id, device) WHERE rn = 1
),
mode_os AS (
  SELECT customer_id, os AS v FROM (
    SELECT customer_id, os, row_number() OVER (PARTITION BY customer_id
           ORDER BY count(*) DESC, os ASC NULLS FIRST) AS rn
    FROM stitched GROUP BY customer_id, os) WHERE rn = 1
),
mode_browser AS (
  SELECT customer_id, browser AS v FROM (
    SELECT customer_id, browser, row_number() OVER (PARTITION BY customer_id
           ORDER BY count(*) DESC, browser ASC NULLS FIRST) AS rn
    FROM stitched GROUP BY customer_id, browser) WHERE rn = 1
),
customer_aggs AS (
  SELECT customer_id,
         CAST(min(user_first_touch_at) AS TIMESTAMP) AS user_first_touch_at,
         CAST(min(session_start_at) AS TIMESTAMP) AS first_session_at,
         CAST(max(session_start_at) AS TIMESTAMP) AS last_session_at,
         CAST(max(session_start_at) FILTER (WHERE transactions > 0) AS TIMESTAMP) AS last_transaction_at,
         count(session_id) AS sessions,
         count(*) FILTER (WHERE date_diff('day', session_date, {RUN_DAY}) BETWEEN 0 AND 7) AS sessions_1d_7d,
         count(*) FILTER (WHERE date_diff('day', session_date, {RUN_DAY}) BETWEEN 8 AND 30) AS sessions_7d_30d,
         count(*) FILTER (WHERE date_diff('day', session_date, {RUN_DAY}) BETWEEN 31 AND 90) AS sessions_30d_90d,
         count(*) FILTER (WHERE session_engaged = 1) AS sessions_engaged,
         sum(session_engagement_time) / nullif(count(*) FILTER (WHERE session_engaged = 1), 0)
           AS engagement_time_avg,
         max(newsletter_subscription) AS newsletter_subscription,
         max(session_start_at) FILTER (WHERE newsletter_subscription = 1) AS newsletter_subscription_at,
         CAST(sum(transactions) AS BIGINT) AS total_transactions,
         coalesce(sum(transaction_value), 0.0) AS total_transaction_value,
         count(DISTINCT device) AS devices,
         count(DISTINCT session_channel_grouping) AS channels,
         CAST(date_diff('day', max(session_date), {RUN_DAY}) AS BIGINT) AS days_since_last_session,
         CAST(date_diff('day', max(session_date) FILTER (WHERE transactions > 0), {RUN_DAY}) AS BIGINT)
           AS days_since_last_transaction,
         arg_min(device, (session_start_at, device)) FILTER (WHERE device IS NOT NULL) AS device_first,
         arg_max(device, (session_start_at, device)) FILTER (WHERE device IS NOT NULL) AS device_last,
         arg_max(os, (session_start_at, os)) FILTER (WHERE os IS NOT NULL) AS os_last,
         arg_max(browser, (session_start_at, browser)) FILTER (WHERE browser IS NOT NULL) AS browser_last,
         arg_min(session_channel_grouping, (session_start_at, session_channel_grouping))
           FILTER (WHERE session_channel_grouping IS NOT NULL) AS channel_grouping_first,
         arg_max(session_channel_grouping, (session_start_at, session_channel_grouping))
           FILTER (WHERE session_channel_grouping IS NOT NULL) AS channel_grouping_last,
         max(user_source) AS user_source, max(user_medium) AS user_medium,
         max(user_campaign) AS user_campaign, max(user_channel_grouping) AS user_channel_grouping
  FROM stitched GROUP BY customer_id
),
history_sessions AS (
  SELECT customer_id, session_id, item_interactions,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY session_start_at DESC, session_id DESC NULLS LAST) AS rn
  FROM stitched WHERE item_interactions IS NOT NULL
),
history AS (
  SELECT customer_id, session_id, e.event_timestamp, e.event_name, e.item_id, e.item_category
  FROM (SELECT customer_id, session_id, unnest(item_interactions) AS e FROM history_sessions WHERE rn <= 200)
),
views AS (SELECT * FROM history WHERE event_name = 'view_item'),
by_item AS (
  SELECT customer_id, item_id, max(event_timestamp) AS last_ts, count(*) AS n FROM views GROUP BY 1, 2
),
by_category AS (SELECT customer_id, item_category, count(*) AS n FROM views GROUP BY 1, 2),
last_viewed AS (
  SELECT customer_id, string_agg(item_id, '|' ORDER BY rn) AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_ts DESC, item_id DESC NULLS LAST) AS rn
    FROM by_item) WHERE rn <= 5 GROUP BY customer_id
),
most_viewed AS (
  SELECT customer_id, string_agg(item_id, '|' ORDER BY rn) AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, item_id ASC NULLS FIRST) AS rn
    FROM by_item) WHERE rn <= 5 GROUP BY customer_id
),
most_categories AS (
  SELECT customer_id, string_agg(item_category, '|' ORDER BY rn) AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, item_category ASC NULLS FIRST) AS rn
    FROM by_category) WHERE rn <= 5 GROUP BY customer_id
),
rankings AS (
  SELECT a.customer_id, coalesce(l.v, '') AS last_viewed_items, coalesce(m.v, '') AS most_viewed_items,
         coalesce(c.v, '') AS most_viewed_categories
  FROM (SELECT DISTINCT customer_id FROM stitched) a
  LEFT JOIN last_viewed l USING (customer_id)
  LEFT JOIN most_viewed m USING (customer_id)
  LEFT JOIN most_categories c USING (customer_id)
),
profile AS (
  SELECT a.customer_id, a.user_first_touch_at, a.first_session_at, a.last_session_at, a.last_transaction_at,
         a.sessions, a.sessions_1d_7d, a.sessions_7d_30d, a.sessions_30d_90d,
         a.sessions_engaged, a.engagement_time_avg,
         a.newsletter_subscription, a.newsletter_subscription_at, a.total_transactions, a.total_transaction_value,
         a.devices, a.channels, a.days_since_last_session, a.days_since_last_transaction,
         a.device_first, a.device_last, md.v AS device_most_freq, a.os_last, mo.v AS os_most_freq,
         a.browser_last, mb.v AS browser_most_freq,
         a.user_source, a.user_medium, a.user_campaign, a.user_channel_grouping,
         a.channel_grouping_first, a.channel_grouping_last,
         r.last_viewed_items, r.most_viewed_items, r.most_viewed_categories
  FROM customer_aggs a
  JOIN mode_device md USING (customer_id)
  JOIN mode_os mo USING (customer_id)
  JOIN mode_browser mb USING (customer_id)
  JOIN rankings r USING (customer_id)
)"""

_CUSTOMER_SQL_HEAD = f"WITH {SESSIONS_SQL_CTES},{IDENTITY_CTES},{CUSTOMER_AGGREGATES_CTE}\n"

CUSTOMER_PROFILE_SNAPSHOT_SQL = _CUSTOMER_SQL_HEAD + "SELECT * FROM profile"

CUSTOMER_MILESTONES_SQL = _CUSTOMER_SQL_HEAD + (
    "SELECT customer_id, user_first_touch_at, first_session_at, last_session_at, last_transaction_at FROM profile"
)
CUSTOMER_ACTIVITY_BUCKETS_SQL = _CUSTOMER_SQL_HEAD + (
    "SELECT customer_id, sessions, sessions_1d_7d, sessions_7d_30d, sessions_30d_90d FROM profile"
)
CUSTOMER_ENGAGEMENT_SQL = _CUSTOMER_SQL_HEAD + (
    "SELECT customer_id, sessions_engaged, engagement_time_avg FROM profile"
)
CUSTOMER_NEWSLETTER_VALUE_SQL = _CUSTOMER_SQL_HEAD + (
    "SELECT customer_id, newsletter_subscription, newsletter_subscription_at, total_transactions, "
    "total_transaction_value FROM profile"
)
CUSTOMER_DIVERSITY_RECENCY_SQL = _CUSTOMER_SQL_HEAD + (
    "SELECT customer_id, devices, channels, days_since_last_session, days_since_last_transaction FROM profile"
)
CUSTOMER_FIRST_LAST_SQL = _CUSTOMER_SQL_HEAD + (
    "SELECT customer_id, device_first, device_last, os_last, browser_last, channel_grouping_first, "
    "channel_grouping_last FROM profile"
)
CUSTOMER_MODES_SQL = _CUSTOMER_SQL_HEAD + (
    "SELECT customer_id, device_most_freq, os_most_freq, browser_most_freq FROM profile"
)
CUSTOMER_ACQUISITION_SQL = _CUSTOMER_SQL_HEAD + (
    "SELECT customer_id, user_source, user_medium, user_campaign, user_channel_grouping FROM profile"
)
CUSTOMER_ITEM_HISTORY_SQL = _CUSTOMER_SQL_HEAD + "SELECT * FROM history"
CUSTOMER_ITEM_RANKINGS_SQL = _CUSTOMER_SQL_HEAD + "SELECT * FROM rankings"

CUSTOMER_CHANNEL_PATHS_SQL = f"""WITH {SESSIONS_SQL_CTES},{IDENTITY_CTES}
SELECT customer_id, count(*) AS sessions,
       string_agg(session_channel_grouping, ' > '
                  ORDER BY session_start_at, session_id ASC NULLS FIRST) AS channel_path
FROM stitched GROUP BY customer_id"""

CUSTOMER_VALUE_BY_ACQUISITION_CHANNEL_SQL = _CUSTOMER_SQL_HEAD + """SELECT user_channel_grouping,
       count(*) AS customers, count(*) FILTER (WHERE total_transactions > 0) AS buyers,
       sum(total_transaction_value) AS revenue,
       sum(total_transaction_value) / count(*) AS revenue_per_customer
FROM profile GROUP BY user_channel_grouping"""

CUSTOMER_COHORTS_SQL = _CUSTOMER_SQL_HEAD + """SELECT CAST(date_trunc('week', CAST(first_session_at AS DATE)) AS DATE)
         AS cohort_week,
       count(*) AS customers, count(*) FILTER (WHERE total_transactions > 0) AS buyers,
       sum(total_transaction_value) AS revenue, count(*) FILTER (WHERE sessions_1d_7d > 0) AS active_last_7d
FROM profile GROUP BY 1"""

ABANDONED_CARTS_SQL = f"""WITH {SESSIONS_SQL_CTES},{IDENTITY_CTES},
owned AS (
  SELECT o.owner_customer_id AS customer_id, e.event_name, e.event_timestamp, e.items
  FROM staged e JOIN owners o ON o.fpc_id = e.fpc_id
),
added AS (
  SELECT customer_id, event_timestamp, unnest(items).item_id AS item_id FROM owned WHERE event_name = 'add_to_cart'
)
SELECT customer_id, item_id, make_timestamp(max(event_timestamp)) AS last_added_at, count(*) AS additions
FROM added a
WHERE item_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM owned p WHERE p.event_name = 'purchase' AND p.customer_id = a.customer_id
    AND p.event_timestamp >= a.event_timestamp)
GROUP BY customer_id, item_id"""

PRODUCTS_VIEWED_TOGETHER_SQL = f"""WITH {STAGED_CTE},
viewed AS (
  SELECT DISTINCT session_id, item_id FROM (
    SELECT session_id, unnest(items).item_id AS item_id FROM staged
    WHERE event_name = 'view_item' AND session_id IS NOT NULL)
  WHERE item_id IS NOT NULL
),
totals AS (SELECT item_id, count(*) AS n FROM viewed GROUP BY item_id)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS sessions_both,
       any_value(ta.n) AS sessions_a, any_value(tb.n) AS sessions_b,
       count(*) * (SELECT count(DISTINCT session_id) FROM viewed)::DOUBLE / (any_value(ta.n) * any_value(tb.n)) AS lift
FROM viewed a JOIN viewed b ON a.session_id = b.session_id AND a.item_id < b.item_id
JOIN totals ta ON ta.item_id = a.item_id JOIN totals tb ON tb.item_id = b.item_id
GROUP BY a.item_id, b.item_id"""

DATA_QUALITY_TESTS_SQL = _CUSTOMER_SQL_HEAD + """,
report_rows AS (SELECT CAST(session_start_at AS DATE) AS date FROM sessions),
checks AS (
  SELECT 'customer_profile_snapshot' AS table_name, 'customer_id' AS column_name, 'not_null' AS test,
         count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM profile
  UNION ALL
  SELECT 'customer_profile_snapshot', 'customer_id', 'unique',
         (SELECT count(*) FROM (SELECT customer_id FROM profile WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'customer_identity_snapshot', 'customer_id', 'not_null',
         count(*) FILTER (WHERE customer_id IS NULL) FROM identity
  UNION ALL
  SELECT 'customer_identity_snapshot', 'customer_id', 'unique',
         (SELECT count(*) FROM (SELECT customer_id FROM identity WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'sessions_full_build', 'fpc_id', 'not_null', count(*) FILTER (WHERE fpc_id IS NULL) FROM sessions
  UNION ALL
  SELECT 'sessions_full_build', 'session_id', 'not_null', count(*) FILTER (WHERE session_id IS NULL) FROM sessions
  UNION ALL
  SELECT 'sessions_full_build', 'session_id', 'unique',
         (SELECT count(*) FROM (SELECT session_id FROM sessions WHERE session_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'channel_performance_full_build', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL)
  FROM report_rows
)
SELECT table_name, column_name, test, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks"""

UNUSUAL_CHANNEL_DAYS_SQL = f"""WITH {SESSIONS_SQL_CTES},
daily AS (
  SELECT session_channel_grouping AS channel, CAST(session_start_at AS DATE) AS date, count(*) AS sessions
  FROM sessions GROUP BY 1, 2
),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM daily),
inside AS (SELECT daily.* FROM daily, span WHERE date > lo AND date < hi),
days AS (
  SELECT c.channel, d.date, coalesce(i.sessions, 0) AS sessions
  FROM (SELECT DISTINCT channel FROM inside) c
  CROSS JOIN (SELECT CAST(unnest(range(lo + INTERVAL 1 DAY, CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM span) d
  LEFT JOIN inside i ON i.channel IS NOT DISTINCT FROM c.channel AND i.date = d.date
),
expecting AS (
  SELECT *, (SELECT median(o.sessions) FROM days o WHERE o.channel IS NOT DISTINCT FROM days.channel
             AND o.date <> days.date AND dayofweek(o.date) = dayofweek(days.date)) AS expected
  FROM days
),
spreads AS (
  SELECT channel, greatest(1.4826 * median(abs(sessions - expected)), 1) AS spread FROM expecting GROUP BY channel
)
SELECT e.channel AS session_channel_grouping, date, sessions, expected, (sessions - expected) / spread AS score,
       coalesce(abs((sessions - expected) / spread) > 3, false) AS unusual
FROM expecting e JOIN spreads s ON s.channel IS NOT DISTINCT FROM e.channel"""

WEEKLY_RETENTION_SQL = f"""WITH {SESSIONS_SQL_CTES},
weeks AS (
  SELECT fpc_id, session_id, session_start_at, user_channel_grouping,
         CAST(date_trunc('week', CAST(session_start_at AS DATE)) AS DATE) AS week
  FROM sessions WHERE fpc_id IS NOT NULL
),
cohorts AS (
  SELECT fpc_id, week AS cohort_week, user_channel_grouping AS channel FROM weeks
  QUALIFY row_number() OVER (PARTITION BY fpc_id ORDER BY session_start_at, session_id NULLS FIRST) = 1
),
sizes AS (SELECT cohort_week, channel, count(*) AS devices FROM cohorts GROUP BY 1, 2),
active AS (
  SELECT cohort_week, channel, date_diff('day', cohort_week, week) // 7 AS weeks_since, count(DISTINCT fpc_id) AS active
  FROM cohorts JOIN weeks USING (fpc_id) GROUP BY 1, 2, 3
),
grid AS (
  SELECT *, unnest(range(date_diff('day', cohort_week, (SELECT max(week) FROM weeks)) // 7 + 1)) AS weeks_since FROM sizes
)
SELECT g.cohort_week, g.channel, g.weeks_since, devices, coalesce(active, 0) AS active,
       coalesce(active, 0) / devices AS retention
FROM grid g LEFT JOIN active a
  ON a.cohort_week = g.cohort_week AND a.channel IS NOT DISTINCT FROM g.channel AND a.weeks_since = g.weeks_since"""

RESTORE_SESSION_IDS_SQL = f"""WITH {STAGED_CTE},
events AS (
  SELECT fpc_id, event_timestamp AS ts, event_name, session_id,
         event_timestamp - lag(event_timestamp) OVER (PARTITION BY fpc_id ORDER BY event_timestamp) AS pause
  FROM staged WHERE fpc_id IS NOT NULL
),
visits AS (
  SELECT *, sum(CASE WHEN pause > 1800000000 THEN 1 ELSE 0 END) OVER (PARTITION BY fpc_id ORDER BY ts) AS visit FROM events
),
known AS (SELECT fpc_id, visit, ts, min(session_id) AS session_id FROM visits WHERE session_id IS NOT NULL GROUP BY 1, 2, 3),
begun AS (SELECT fpc_id, visit, min(ts) AS began FROM visits GROUP BY 1, 2),
placed AS (
  SELECT v.fpc_id, v.ts, v.event_name, began,
         (SELECT max_by(k.session_id, k.ts) FROM known k WHERE k.fpc_id = v.fpc_id AND k.visit = v.visit AND k.ts <= v.ts) AS earlier,
         (SELECT min_by(k.session_id, k.ts) FROM known k WHERE k.fpc_id = v.fpc_id AND k.visit = v.visit AND k.ts > v.ts) AS later
  FROM visits v JOIN begun USING (fpc_id, visit) WHERE v.session_id IS NULL
)
SELECT fpc_id, ts AS event_timestamp, event_name,
       coalesce(earlier, later, fpc_id || '.' || CAST(began // 1000000 AS VARCHAR)) AS session_id,
       CASE WHEN earlier IS NOT NULL THEN 'earlier' WHEN later IS NOT NULL THEN 'later' ELSE 'new' END AS origin
FROM placed"""

# Every statement, keyed by the job it states the result of.
REFERENCE_SQL: dict[str, str] = {
    name[: -len("_SQL")].lower(): value
    for name, value in sorted(globals().items())
    if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_")
}
