"""Expected final results of :mod:`shoptrail.plans.streams`, as DuckDB SQL batch queries."""

from shoptrail.plans.common_sql import (
    COUNT_USER_PRODUCTS,
    COUNTERS,
    FEED_EVENTS,
    HALF_HOUR,
    LOG_EVENTS,
    INTERACTIONS,
    format_path_sql,
    paths_sql,
)
from shoptrail.plans.paths_sql import PATH_FREQUENCY
from shoptrail.plans.timelines_sql import DEDUPLICATED_EVENTS, VISITOR_SESSIONS

_MAX_EVENT_TIME = "(SELECT max(received_at) FROM events)"

STREAM_INGEST_LOG = f"""WITH {LOG_EVENTS}
SELECT file_name,
    CASE WHEN replace(line, ' ', '') = '' THEN 'blank' WHEN doc IS NULL THEN 'rejected'
        ELSE kind END AS kind,
    count(*) AS line_count, count(received_at) AS timed, max(received_at) AS latest
FROM decoded GROUP BY ALL"""

STREAM_USER_PRODUCT_COUNTS = f"WITH {LOG_EVENTS}, {INTERACTIONS} {COUNT_USER_PRODUCTS}"

STREAM_PATH_FREQUENCY = PATH_FREQUENCY

STREAM_FINISHED_PATHS = f"""WITH {FEED_EVENTS}, {paths_sql(pause=HALF_HOUR)},
judged AS (
    SELECT path_id AS first_seq, anonymous_id, ended_at,
        CASE WHEN carted THEN 'cart'
            WHEN row_after.received_at < ended_at + {HALF_HOUR} THEN 'event'
            WHEN {_MAX_EVENT_TIME} >= ended_at + {HALF_HOUR} THEN 'timeout' END AS ending,
        {format_path_sql()} AS path
    FROM paths)
SELECT * FROM judged WHERE ending IS NOT NULL"""

STREAM_SECTION_WINDOWS = f"""WITH {FEED_EVENTS}, {INTERACTIONS}
SELECT time_bucket(INTERVAL 15 MINUTES, received_at) - to_minutes(back) AS window_start, section,
    {COUNTERS}
FROM touches, (VALUES (0), (15), (30), (45)) AS shifts(back)
WHERE received_at IS NOT NULL GROUP BY ALL"""

STREAM_TRENDING_PRODUCTS = f"""WITH {FEED_EVENTS},
hourly AS (
    SELECT date_trunc('hour', received_at) AS hour_start, product_id, count(*) AS views
    FROM events WHERE kind = 'view' AND product_id <> '' AND received_at IS NOT NULL GROUP BY ALL)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, product_id) AS rank,
    product_id, views,
    (sum(views) OVER (PARTITION BY product_id ORDER BY hour_start
        RANGE INTERVAL 24 HOURS PRECEDING) - views)::BIGINT AS earlier_views
FROM hourly QUALIFY rank <= 10"""

STREAM_VISITOR_SESSIONS = f"""
SELECT anonymous_id, started_at, ended_at, events, views, carts, orders FROM ({VISITOR_SESSIONS})"""

STREAM_DROP_RESENT_EVENTS = f"""WITH {FEED_EVENTS}, {DEDUPLICATED_EVENTS}
SELECT seq, anonymous_id, user_id, received_at, event, product_id, product_type, section
FROM first_copies"""

STREAM_CART_OUTCOMES = f"""WITH {FEED_EVENTS},
matched AS (
    SELECT *, (
        SELECT min(bought.received_at) FROM events AS bought
        WHERE bought.kind = 'order' AND bought.user_id = cart.user_id
            AND bought.product_id = cart.product_id
            AND bought.received_at BETWEEN cart.received_at AND cart.received_at + INTERVAL 1 DAY
        ) AS ordered_at
    FROM events AS cart
    WHERE kind = 'cart' AND user_id <> '' AND product_id <> '' AND received_at IS NOT NULL)
SELECT seq, user_id, product_id,
    CASE WHEN ordered_at IS NOT NULL THEN 'ordered'
        WHEN {_MAX_EVENT_TIME} > received_at + INTERVAL 1 DAY THEN 'abandoned' ELSE 'pending' END AS status,
    ordered_at
FROM matched"""

STREAM_RECENTLY_VIEWED = f"""WITH {FEED_EVENTS},
last_views AS (
    SELECT * FROM events
    WHERE kind = 'view' AND anonymous_id <> '' AND product_id <> '' AND received_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY anonymous_id, product_id ORDER BY received_at DESC, seq DESC) = 1)
SELECT anonymous_id,
    row_number() OVER (PARTITION BY anonymous_id ORDER BY received_at DESC, seq DESC) AS rank,
    product_id, received_at AS viewed_at
FROM last_views QUALIFY rank <= 10"""
