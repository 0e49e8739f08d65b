"""DuckDB reference SQL for the queries in :mod:`shoptrail.plans.engagement`."""

from shoptrail.plans.common_sql import (
    COUNT_USER_PRODUCTS,
    COUNTERS,
    FEED_EVENTS,
    USER_RESOLVED_EVENTS,
    INTERACTIONS,
)

_FEED_INTERACTIONS = f"{FEED_EVENTS}, {INTERACTIONS}"


def _funnel_stage_sql(stage: str, kind: str, previous_stage: str) -> str:
    return f"""{stage} AS (
    SELECT user_id, product_id, min(turns.turn) AS turn
    FROM turns JOIN {previous_stage} USING (user_id, product_id)
    WHERE kind = '{kind}' AND turns.turn > {previous_stage}.turn GROUP BY ALL)"""


PRODUCT_TOUCHES = f"""WITH {_FEED_INTERACTIONS}
SELECT seq, slot, user_id, received_at, product_id, kind FROM touches WHERE user_id IS NOT NULL"""

PRODUCT_FUNNEL = f"""WITH {_FEED_INTERACTIONS}
SELECT product_id, {COUNTERS},
    count(DISTINCT user_id) FILTER (kind = 'view') AS viewers,
    count(DISTINCT user_id) FILTER (kind = 'order') AS buyers,
    view_count / nullif(impression_count, 0) AS view_rate,
    cart_count / nullif(view_count, 0) AS cart_rate,
    order_count / nullif(cart_count, 0) AS order_rate
FROM touches WHERE user_id IS NOT NULL GROUP BY product_id"""

SEQUENTIAL_FUNNEL = f"""WITH {_FEED_INTERACTIONS},
turns AS (
    SELECT *, dense_rank() OVER (ORDER BY received_at, seq) AS turn
    FROM touches WHERE user_id <> '' AND received_at IS NOT NULL),
impressions AS (
    SELECT user_id, product_id, min(turn) AS turn
    FROM turns WHERE kind = 'impression' GROUP BY ALL),
{_funnel_stage_sql("views", "view", "impressions")},
{_funnel_stage_sql("carts", "cart", "views")},
{_funnel_stage_sql("purchases", "order", "carts")}
SELECT product_id, count(*) AS shown, count(views.turn) AS viewed, count(carts.turn) AS carted,
    count(purchases.turn) AS ordered
FROM impressions LEFT JOIN views USING (user_id, product_id)
    LEFT JOIN carts USING (user_id, product_id) LEFT JOIN purchases USING (user_id, product_id)
GROUP BY product_id"""

ENGAGEMENT_CUBE = f"""WITH {_FEED_INTERACTIONS}
SELECT grouping(event_day, product_type, section)::INTEGER AS rolled_up,
    event_day, product_type, section, {COUNTERS}, count(DISTINCT user_id) AS users
FROM (SELECT *, received_at::DATE AS event_day FROM touches)
GROUP BY CUBE (event_day, product_type, section) HAVING count(*) > 0"""

USER_ENGAGEMENT_PROFILE = f"""WITH {_FEED_INTERACTIONS},
favourites AS (
    SELECT user_id, product_type AS favourite_type FROM touches
    WHERE kind = 'view' AND product_type <> '' GROUP BY user_id, product_type
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_type) = 1)
SELECT user_id, {COUNTERS}, count(DISTINCT product_id) AS products,
    count(DISTINCT received_at::DATE) AS active_days, max(received_at) AS last_seen, favourite_type
FROM touches LEFT JOIN favourites USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL"""

USER_TOP_PRODUCTS = f"""WITH {_FEED_INTERACTIONS}
SELECT user_id,
    row_number() OVER (PARTITION BY user_id
        ORDER BY cart_count DESC, view_count DESC, impression_count DESC, product_id) AS rank,
    product_id, impression_count, view_count, cart_count
FROM ({COUNT_USER_PRODUCTS})
WHERE user_id <> '' AND order_count = 0 AND view_count + cart_count > 0 QUALIFY rank <= 5"""

STITCHED_USER_PRODUCT_COUNTS = f"""WITH {_FEED_INTERACTIONS}, {USER_RESOLVED_EVENTS}
SELECT owner AS user_id, product_id, {COUNTERS},
    count(*) FILTER (coalesce(touches.user_id, '') = '') AS recovered
FROM touches JOIN (SELECT seq, owner FROM owned) USING (seq)
WHERE owner IS NOT NULL GROUP BY owner, product_id"""

ABANDONED_CARTS = f"""WITH {FEED_EVENTS},
followed AS (
    SELECT *, count(*) FILTER (kind = 'order') OVER later AS later_orders,
        count(*) FILTER (kind = 'view') OVER later AS later_views,
        bool_or(kind = 'order') OVER (PARTITION BY user_id, product_id) AS ordered_before
    FROM events WHERE user_id <> '' AND product_id <> '' AND received_at IS NOT NULL
    WINDOW later AS (PARTITION BY user_id, product_id ORDER BY received_at DESC, seq DESC))
SELECT user_id, product_id, count(*) AS open_adds, min(received_at) AS first_added_at,
    max(received_at) AS last_added_at, min(later_views) AS views_since, ordered_before
FROM followed WHERE kind = 'cart' AND later_orders = 0 GROUP BY ALL"""

WEEKLY_USER_RETENTION = f"""WITH {FEED_EVENTS},
weeks AS (
    SELECT user_id, kind, date_trunc('week', received_at)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM events WHERE user_id <> '' AND received_at IS NOT NULL),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS members FROM weeks GROUP BY ALL)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (kind = 'order') AS buyers, active_users / members AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, members"""

CATALOG_COVERAGE = f"""WITH {_FEED_INTERACTIONS},
listings AS (
    SELECT product_id, product_type, revision_id FROM product_revisions
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY valid_from DESC NULLS LAST, revision_id DESC) = 1),
touched AS (SELECT product_id, {COUNTERS} FROM touches GROUP BY product_id)
SELECT revision_id IS NOT NULL AS listed, product_type, count(*) AS products,
    count(*) FILTER (impression_count > 0) AS shown, count(*) FILTER (view_count > 0) AS viewed,
    count(*) FILTER (cart_count > 0) AS carted, count(*) FILTER (order_count > 0) AS ordered,
    count(*) FILTER (view_count IS NULL) AS untouched
FROM listings FULL JOIN touched USING (product_id) GROUP BY ALL"""
