"""The queries of :mod:`shoptrail.plans.timelines` in DuckDB SQL."""

from shoptrail.plans.common_sql import FEED_EVENTS, HALF_HOUR

DEDUPLICATED_EVENTS = """first_copies AS (
    SELECT *, count(*) OVER alike AS copies FROM events
    WINDOW alike AS (
        PARTITION BY anonymous_id, user_id, received_at, event, product_id, product_ids,
            product_type, section, CASE WHEN received_at IS NULL THEN seq END)
    QUALIFY seq = min(seq) OVER alike)"""

VISITOR_TIMELINES = f"""WITH {FEED_EVENTS}
SELECT seq, anonymous_id, row_number() OVER timeline AS position,
    CASE WHEN kind IN ('view', 'cart') THEN kind ELSE 'other' END AS kind,
    count(*) FILTER (kind <> 'view') OVER timeline - (kind <> 'view')::BIGINT AS segment,
    epoch_us(received_at) - lag(epoch_us(received_at)) OVER timeline AS gap_micros
FROM events WHERE received_at IS NOT NULL
WINDOW timeline AS (PARTITION BY anonymous_id ORDER BY received_at, seq)"""

VISITOR_SESSIONS = f"""WITH {FEED_EVENTS},
paused AS (
    SELECT *, coalesce(received_at >= {HALF_HOUR} + lag(received_at) OVER (
        PARTITION BY anonymous_id ORDER BY received_at, seq), true) AS opens
    FROM events WHERE received_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY anonymous_id ORDER BY received_at, seq) AS session_no
    FROM paused)
SELECT anonymous_id, session_no, min(received_at) AS started_at, max(received_at) AS ended_at,
    count(*) AS events, count(*) FILTER (kind = 'view') AS views,
    count(*) FILTER (kind = 'cart') AS carts, count(*) FILTER (kind = 'order') AS orders,
    count(DISTINCT product_id) FILTER (kind = 'view' AND product_id <> '') AS products_viewed,
    first(section ORDER BY received_at, seq) FILTER (section IS NOT NULL) AS entry_section,
    last(user_id ORDER BY received_at, seq) FILTER (user_id <> '') AS user_id
FROM numbered GROUP BY anonymous_id, session_no"""

DROP_RESENT_EVENTS = f"""WITH {FEED_EVENTS}, {DEDUPLICATED_EVENTS}
SELECT seq, anonymous_id, received_at, event, product_id, copies FROM first_copies"""

ARRIVAL_LATENESS = f"""WITH {FEED_EVENTS},
compared AS (
    SELECT received_at,
        epoch_us(max(received_at) OVER (ORDER BY seq)) - epoch_us(received_at) AS lateness,
        max(received_at) OVER (PARTITION BY anonymous_id ORDER BY seq) > received_at AS behind
    FROM events WHERE received_at IS NOT NULL)
SELECT received_at::DATE AS event_day, count(*) AS events,
    count(*) FILTER (lateness > 60e6) AS over_minute,
    count(*) FILTER (lateness > 3600e6) AS over_hour,
    count(*) FILTER (lateness > 86400e6) AS over_day,
    max(lateness) AS max_late_micros, count(*) FILTER (behind) AS behind_visitor
FROM compared GROUP BY ALL"""

TRAFFIC_ANOMALIES = f"""WITH {FEED_EVENTS},
timed AS (
    SELECT kind, date_trunc('hour', received_at) AS hour_start, seq
    FROM events WHERE received_at IS NOT NULL),
calendar AS (
    SELECT * FROM (SELECT DISTINCT kind FROM timed), (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
            AS hour_start
        FROM timed)),
compared AS (
    SELECT hour_start, kind, count(seq) AS events,
        median(count(seq)) OVER (PARTITION BY kind, hour(hour_start)) AS usual
    FROM calendar LEFT JOIN timed USING (hour_start, kind) GROUP BY hour_start, kind)
SELECT *, (compared.events - usual) / greatest(1, sqrt(usual),
    1.4826 * median(abs(compared.events - usual)) OVER (PARTITION BY kind, hour(hour_start)))
    AS score
FROM compared QUALIFY abs(score) >= 4"""

CATALOG_TYPE_MISMATCHES = f"""WITH {FEED_EVENTS},
compared AS (
    SELECT product_id, received_at, product_type AS logged_type, (
        SELECT revised.product_type FROM product_revisions AS revised
        WHERE revised.product_id = events.product_id AND revised.product_type IS NOT NULL
            AND epoch_us(valid_from) <= epoch_us(received_at)
        ORDER BY valid_from DESC, revision_id DESC LIMIT 1) AS catalog_type
    FROM events WHERE kind IN ('view', 'cart') AND product_id <> '')
SELECT logged_type, catalog_type, count(*) AS events, count(DISTINCT product_id) AS products,
    max(received_at) AS last_seen
FROM compared WHERE catalog_type IS NOT NULL AND logged_type IS DISTINCT FROM catalog_type
GROUP BY ALL"""
