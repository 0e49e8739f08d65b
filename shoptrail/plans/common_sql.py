"""Common table expressions and SQL fragments shared by the DuckDB reference queries.

All timestamps are naive UTC, so no query depends on the session time zone.
"""

KIND = """CASE event
    WHEN 'plp_scrolled' THEN 'impression' WHEN 'product_viewed' THEN 'view'
    WHEN 'product_added_to_cart' THEN 'cart' WHEN 'product_ordered' THEN 'order'
    ELSE 'other' END"""

COUNTERS = """
    count(*) FILTER (kind = 'impression') AS impression_count,
    count(*) FILTER (kind = 'view') AS view_count,
    count(*) FILTER (kind = 'cart') AS cart_count,
    count(*) FILTER (kind = 'order') AS order_count"""

COUNT_VISITORS = "count(DISTINCT [anonymous_id])"
HALF_HOUR = "INTERVAL 30 MINUTES"


def feed_events_sql(table: str = "shop_events") -> str:
    """Build the ``events`` CTE, which flattens a typed event feed."""
    return f"""events AS (
    SELECT * EXCLUDE (properties, received_at), properties.*,
        make_timestamp(epoch_us(received_at)) AS received_at, {KIND} AS kind
    FROM {table})"""


def _scalar_field_sql(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') <> 'ARRAY' THEN doc ->> '$.{path}' END"
    )


FEED_EVENTS = feed_events_sql()

DELIVERED_EVENTS = f"""latest_versions AS (
    SELECT * FROM (SELECT * FROM shop_events UNION ALL BY NAME SELECT * FROM shop_event_batches)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_day DESC NULLS LAST) = 1),
{feed_events_sql("latest_versions")}"""

LOG_EVENTS = rf"""documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*[{{]') THEN line END AS doc
    FROM event_lines),
decoded AS (
    SELECT *, line_id AS seq,
        {_scalar_field_sql("anonymousId")} AS anonymous_id,
        {_scalar_field_sql("userId")} AS user_id,
        CASE WHEN regexp_full_match(
            doc ->> '$.receivedAt', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{1,6}}(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(doc ->> '$.receivedAt' AS TIMESTAMPTZ)))
        END AS received_at,
        {_scalar_field_sql("event")} AS event,
        {_scalar_field_sql("properties.product_id")} AS product_id,
        CASE WHEN json_type(doc, '$.properties.product_id') = 'ARRAY'
        THEN doc ->> '$.properties.product_id[*]' END AS product_ids,
        {_scalar_field_sql("properties.product_type")} AS product_type,
        {_scalar_field_sql("properties.section")} AS section,
        {KIND} AS kind
    FROM documents),
events AS (SELECT * FROM decoded WHERE doc IS NOT NULL)"""

INTERACTIONS = """touches AS (
    SELECT * FROM (
        SELECT * REPLACE (unnest(product_ids) AS product_id),
            generate_subscripts(product_ids, 1) AS slot
        FROM events WHERE kind = 'impression')
    WHERE product_id IS NOT NULL
    UNION ALL
    SELECT *, 1 FROM events WHERE kind IN ('view', 'cart', 'order') AND product_id <> '')"""

USER_RESOLVED_EVENTS = """owned AS (
    SELECT *, coalesce(nullif(user_id, ''), CASE WHEN anonymous_id <> '' THEN coalesce(
        last_value(nullif(user_id, '') IGNORE NULLS)
            OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        first_value(nullif(user_id, '') IGNORE NULLS)
            OVER (timeline ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END) AS owner
    FROM events WHERE received_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY anonymous_id ORDER BY received_at, seq)
    UNION ALL
    SELECT *, nullif(user_id, '') FROM events WHERE received_at IS NULL)"""


def paths_sql(
    source: str = "events",
    keep: str = "section IS NOT NULL",
    key: str = "anonymous_id",
    pause: str = "NULL::INTERVAL",
) -> str:
    """Build the CTEs ``steps`` (views and cart adds with ``path_id``, ``depth``) and ``paths``."""
    return f"""ordered AS (
    SELECT *,
        lag(kind) OVER timeline IS DISTINCT FROM 'view'
            OR coalesce(received_at >= lag(received_at) OVER timeline + {pause}, false) AS opens,
        lead({{'event': event, 'received_at': received_at}}) OVER timeline AS next_row
    FROM {source} WHERE received_at IS NOT NULL AND {keep}
    WINDOW timeline AS (PARTITION BY {key} ORDER BY received_at, seq)),
grouped AS (
    SELECT *, last_value(CASE WHEN opens THEN seq END IGNORE NULLS)
        OVER (PARTITION BY {key} ORDER BY received_at, seq) AS path_id
    FROM ordered WHERE kind IN ('view', 'cart')),
steps AS (
    SELECT *, row_number() OVER path AS depth, nullif(product_id, '') AS product,
        lead(kind) OVER path AS next_kind, lead(nullif(product_id, '')) OVER path AS next_product,
        lead(product_type) OVER path AS next_type, lead(section) OVER path AS next_section
    FROM grouped WINDOW path AS (PARTITION BY path_id ORDER BY received_at, seq)),
paths AS (
    SELECT path_id, any_value(anonymous_id) AS anonymous_id,
        list({{'id': product_id, 'type': product_type, 'cart': kind = 'cart'}} ORDER BY depth)
            AS route,
        min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS size,
        count(*) FILTER (kind = 'view') AS views, bool_or(kind = 'cart') AS carted,
        max(product) FILTER (kind = 'cart') AS cart_product,
        first(section ORDER BY depth) AS entry_section,
        last(next_row ORDER BY depth) AS row_after
    FROM steps GROUP BY path_id)"""


FEED_PATHS = f"{FEED_EVENTS},\n{paths_sql()}"


def format_path_sql(steps_expr: str = "route", separator: str = " -> ") -> str:
    """Build a SQL expression that formats a list of steps as a string."""
    return f"""array_to_string(list_transform({steps_expr}, lambda step:
        '[' || coalesce(step.id, 'None') || ', ' || coalesce(step.type, 'None')
        || CASE WHEN step.cart THEN ', Cart]' ELSE ']' END), '{separator}')"""


ROUTE_WITHOUT_CART_FLAGS = "list_transform(route, lambda step: {'id': step.id, 'type': step.type, 'cart': false})"

COUNT_PATHS = f"SELECT {format_path_sql()} AS path, count(*) AS frequency FROM paths GROUP BY route"

COUNT_USER_PRODUCTS = f"""SELECT user_id, product_id, {COUNTERS}
FROM touches WHERE user_id IS NOT NULL GROUP BY user_id, product_id"""
