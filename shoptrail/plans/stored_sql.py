"""Expected table contents for :mod:`shoptrail.plans.stored`, fully recomputed in DuckDB SQL."""

from shoptrail.plans.common_sql import (
    COUNT_PATHS,
    COUNT_USER_PRODUCTS,
    DELIVERED_EVENTS,
    FEED_PATHS,
    USER_RESOLVED_EVENTS,
    INTERACTIONS,
    feed_events_sql,
    format_path_sql,
    paths_sql,
)

EVENT_TABLE_UPSERT = f"""WITH {DELIVERED_EVENTS}
SELECT seq, batch_day, received_at::DATE AS event_day, anonymous_id, user_id, received_at, event,
    product_id, product_type, section, len(product_ids) AS listed
FROM events"""

USER_PRODUCT_COUNTS_MERGE = (
    f"WITH {DELIVERED_EVENTS}, {INTERACTIONS} {COUNT_USER_PRODUCTS}"
)

PATH_FREQUENCY_REFRESH = f"WITH {DELIVERED_EVENTS}, {paths_sql()} {COUNT_PATHS}"

PATH_FREQUENCY_EXCLUSIONS = f"""WITH {DELIVERED_EVENTS},
robots AS (
    SELECT anonymous_id FROM visitor_labels WHERE is_robot IS NOT NULL
    GROUP BY anonymous_id HAVING last(is_robot ORDER BY label_id)),
people AS (SELECT * FROM events ANTI JOIN robots USING (anonymous_id)),
{paths_sql("people")} {COUNT_PATHS}"""

_UNION_TOTALS = f"""
UNION ALL BY NAME SELECT 'counters' AS store, * FROM ({COUNT_USER_PRODUCTS})
UNION ALL BY NAME SELECT 'paths' AS store, * FROM ({COUNT_PATHS})"""

ERASE_USERS = f"""WITH remaining AS (
    WITH {DELIVERED_EVENTS}, {USER_RESOLVED_EVENTS}
    SELECT * FROM owned ANTI JOIN erasure_requests ON owner = erasure_requests.user_id),
events AS (SELECT * FROM remaining), {INTERACTIONS}, {paths_sql()}
SELECT 'events' AS store, seq, user_id, product_id FROM events {_UNION_TOTALS}"""

_IS_EXPIRED = (
    "coalesce(epoch_us(received_at) < epoch_us(TIMESTAMP '2025-03-24'), false)"
)

EXPIRE_OLD_EVENTS = f"""WITH accepted AS (
    SELECT * FROM shop_event_batches
    WHERE NOT {_IS_EXPIRED} AND seq NOT IN (SELECT seq FROM shop_events WHERE {_IS_EXPIRED})),
latest_versions AS (
    SELECT * FROM (SELECT * FROM shop_events UNION ALL BY NAME SELECT * FROM accepted)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch_day DESC NULLS LAST) = 1),
{feed_events_sql("latest_versions")}, {INTERACTIONS}, {paths_sql()}
SELECT 'events' AS store, seq, user_id, product_id FROM events WHERE NOT {_IS_EXPIRED} {_UNION_TOTALS}"""

DAILY_PATH_BACKFILL = f"""WITH {FEED_PATHS}
SELECT started_at::DATE AS path_day, {format_path_sql()} AS path, count(*) AS frequency
FROM paths GROUP BY path_day, route"""
