"""DuckDB SQL equivalents of the queries in :mod:`shoptrail.plans.raw_log`."""

from shoptrail.plans.common_sql import (
    COUNT_USER_PRODUCTS,
    ROUTE_WITHOUT_CART_FLAGS,
    LOG_EVENTS,
    INTERACTIONS,
    format_path_sql,
    paths_sql,
)

_COUNTED_EVENTS = f"""{INTERACTIONS},
counted AS (
    SELECT seq, user_id, kind, string_agg(product_id, ',' ORDER BY slot) AS product_ids,
        count(*) AS product_count
    FROM touches GROUP BY ALL)"""


def _quote_sql(value: str) -> str:
    return f"""CASE WHEN {value} IS NULL THEN 'None'
        WHEN contains({value}, '''') THEN '"' || {value} || '"' ELSE '''' || {value} || '''' END"""


PRODUCT_PATH_FREQUENCY = f"""WITH {LOG_EVENTS}, {paths_sql()}
SELECT {format_path_sql()} AS path, count(*) AS frequency,
    'ProductSeqFrequency(List(' || {format_path_sql(separator=", ")} || '),' || count(*) || ')' AS record
FROM paths GROUP BY route"""

USER_PRODUCT_COUNTS = f"""WITH {LOG_EVENTS}, {INTERACTIONS}
SELECT *, printf(
    'UserProductCount(%s,%s,ImpressionCount: %d ProductViewCount: %d ATCCount: %d '
    || 'ProductOrderCount: %d)',
    user_id, product_id, impression_count, view_count, cart_count, order_count) AS record
FROM ({COUNT_USER_PRODUCTS})"""

VIEW_LED_PATH_REPORT = f"""WITH {LOG_EVENTS}, {paths_sql(keep="true")},
arrivals AS (SELECT anonymous_id AS visitor, min(seq) AS arrival FROM ordered GROUP BY ALL),
seen AS (
    SELECT route, row_number() OVER (ORDER BY arrival, started_at, path_id) AS turn
    FROM paths JOIN arrivals ON anonymous_id IS NOT DISTINCT FROM visitor WHERE views > 0),
firsts AS (
    SELECT arg_min(route, turn) AS shown, min(turn) AS turn, count(*) AS frequency
    FROM seen GROUP BY {ROUTE_WITHOUT_CART_FLAGS})
SELECT row_number() OVER (ORDER BY turn) AS position,
    array_to_string(list_transform(shown, lambda step:
        '[' || {_quote_sql("step.id")} || ', ' || {_quote_sql("step.type")}
        || CASE WHEN step.cart THEN ', ''in cart'']' ELSE ']' END), ' -> ')
    || ' : ' || frequency AS line,
    frequency
FROM firsts"""

RUN_LOG_JOBS = f"""
SELECT 'product_path_frequency' AS job, count(*) AS result_rows,
    coalesce(sum(frequency), 0)::BIGINT AS total
FROM ({PRODUCT_PATH_FREQUENCY})
UNION ALL
SELECT 'user_product_counts', count(*),
    coalesce(sum(impression_count + view_count + cart_count + order_count), 0)::BIGINT
FROM ({USER_PRODUCT_COUNTS})
UNION ALL
SELECT 'view_led_path_report', count(*), coalesce(sum(frequency), 0)::BIGINT
FROM ({VIEW_LED_PATH_REPORT})"""

INGEST_EVENT_LOG = f"""WITH {LOG_EVENTS}, {_COUNTED_EVENTS}
SELECT line_id, anonymous_id, events.user_id, received_at, received_at::DATE AS event_day,
    events.kind, product_id, product_type, section,
    coalesce(counted.product_ids, '') AS product_ids, coalesce(product_count, 0) AS product_count
FROM events LEFT JOIN counted USING (seq)"""

VALIDATE_EVENT_LOG = f"""WITH {LOG_EVENTS},
typed AS (
    SELECT *, coalesce(json_type(doc, '$.properties.product_id'), 'NULL') AS id_type
    FROM decoded WHERE replace(line, ' ', '') <> ''),
diagnosed AS (
    SELECT line_id, file_name, line, CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN (doc ->> '$.receivedAt') IS NULL THEN 'missing_time'
        WHEN received_at IS NULL THEN 'bad_time'
        WHEN (doc ->> '$.anonymousId') IS NULL THEN 'missing_visitor'
        WHEN kind IN ('view', 'cart', 'order') AND id_type = 'ARRAY' THEN 'wrong_shape'
        WHEN kind = 'impression' AND id_type NOT IN ('ARRAY', 'NULL') THEN 'wrong_shape'
        WHEN kind IN ('view', 'cart')
            AND (id_type = 'NULL' OR (doc ->> '$.properties.product_type') IS NULL)
        THEN 'missing_product' END AS fault
    FROM typed)
SELECT line_id, file_name, fault,
    fault IN ('not_object', 'missing_time', 'bad_time') AS quarantined, line
FROM diagnosed WHERE fault IS NOT NULL"""

LOG_SCHEMA_PROFILE = f"""WITH {LOG_EVENTS},
named AS (
    SELECT file_name, doc, CASE WHEN json_type(doc, '$.event') = 'VARCHAR' THEN event END AS event
    FROM events),
fields AS (
    SELECT file_name, event, member.key AS field, member.type
    FROM named, json_each(doc) AS member
    UNION ALL
    SELECT file_name, event, 'properties.' || member.key, member.type
    FROM named, json_each(doc, '$.properties') AS member
    WHERE json_type(doc, '$.properties') = 'OBJECT')
SELECT event, field,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS line_count, min(file_name) AS first_file, max(file_name) AS last_file
FROM fields GROUP BY ALL"""

VISITOR_EVENTS = f"""WITH {LOG_EVENTS}
SELECT seq, anonymous_id, received_at, kind, product_id, product_type, section
FROM events WHERE section IS NOT NULL AND received_at IS NOT NULL"""

USER_EVENTS = f"""WITH {LOG_EVENTS}, {_COUNTED_EVENTS}
SELECT seq, user_id, kind, product_ids FROM counted WHERE user_id IS NOT NULL"""

VISITOR_EVENT_GROUPS = f"""WITH {LOG_EVENTS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY anonymous_id ORDER BY received_at, seq) AS place
    FROM events WHERE received_at IS NOT NULL)
SELECT anonymous_id, (place + 999) // 1000 AS page, count(*) AS event_count,
    string_agg(concat_ws(':', kind, product_id), ' ' ORDER BY place) AS events
FROM numbered GROUP BY ALL"""

USER_EVENT_GROUPS = f"""WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS place FROM ({USER_EVENTS}))
SELECT user_id, (place + 999) // 1000 AS page, count(*) AS event_count,
    string_agg(kind || ':' || product_ids, ' ' ORDER BY place) AS events
FROM numbered GROUP BY ALL"""

PATH_STEPS = f"""WITH {LOG_EVENTS}, {paths_sql()},
segments AS (
    SELECT seq, count(*) FILTER (kind <> 'view') OVER (
        PARTITION BY anonymous_id ORDER BY received_at, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS segment
    FROM ordered)
SELECT seq, anonymous_id, segment, depth,
    {format_path_sql("[{'id': product_id, 'type': product_type, 'cart': kind = 'cart'}]")} AS step
FROM steps JOIN segments USING (seq)"""

VIEW_LED_PATH_FREQUENCY = f"""WITH {LOG_EVENTS}, {paths_sql(keep="true")}
SELECT {format_path_sql()} AS path, count(*) AS frequency FROM paths WHERE views > 0 GROUP BY route"""

USER_PRODUCT_REPORT = f"SELECT record AS line FROM ({USER_PRODUCT_COUNTS})"

SEARCH_TERM_PATHS = f"""WITH {LOG_EVENTS}, {paths_sql(keep="true")},
searches AS (
    SELECT seq AS search, CASE WHEN json_type(doc, '$.properties.query') <> 'ARRAY'
        THEN doc ->> '$.properties.query' END AS term
    FROM ordered WHERE event = 'search_submitted'),
latest AS (
    SELECT seq AS path_id, last_value(CASE event WHEN 'search_submitted' THEN seq END IGNORE NULLS)
        OVER (PARTITION BY anonymous_id ORDER BY received_at, seq) AS search
    FROM ordered)
SELECT term, count(DISTINCT search) AS searches, count(path_id) AS paths,
    count(*) FILTER (carted) AS cart_adds, count(DISTINCT search) FILTER (carted) AS carted_searches
FROM searches LEFT JOIN (SELECT * FROM paths JOIN latest USING (path_id)) USING (search)
GROUP BY term"""
