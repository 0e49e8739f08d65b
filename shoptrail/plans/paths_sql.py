"""DuckDB SQL equivalents of the queries in :mod:`shoptrail.plans.paths`."""

from shoptrail.plans.common_sql import (
    COUNT_PATHS,
    FEED_EVENTS,
    FEED_PATHS,
    ROUTE_WITHOUT_CART_FLAGS,
    HALF_HOUR,
    USER_RESOLVED_EVENTS,
    COUNT_VISITORS,
    format_path_sql,
    paths_sql,
)

PATH_FREQUENCY = f"WITH {FEED_PATHS} {COUNT_PATHS}"

PATH_REPORT_LINES = f"SELECT path || ' : ' || frequency AS line FROM ({PATH_FREQUENCY})"

VISITOR_PATHS = f"""WITH {FEED_PATHS}
SELECT path_id AS first_seq, anonymous_id,
    row_number() OVER (PARTITION BY anonymous_id ORDER BY started_at, path_id) AS path_no,
    started_at, ended_at, len(route) AS step_count, carted, {format_path_sql()} AS path
FROM paths"""

RECO_SECTION_PATH_FREQUENCY = f"""WITH {FEED_EVENTS}, {paths_sql(keep="section = 'UserRecoPDP'")}
{COUNT_PATHS}"""

TIMEOUT_PATH_FREQUENCY = (
    f"WITH {FEED_EVENTS}, {paths_sql(pause=HALF_HOUR)} {COUNT_PATHS}"
)

TYPE_PATH_FREQUENCY = f"""WITH {FEED_PATHS},
reduced AS (
    SELECT count(*) FILTER (kind = 'view') AS views,
        list({{'type': product_type, 'cart': kind = 'cart'}} ORDER BY depth) FILTER (
            next_kind IS DISTINCT FROM 'view' OR next_type IS DISTINCT FROM product_type) AS route
    FROM steps GROUP BY path_id)
SELECT array_to_string(list_transform(route, lambda step: '[' || coalesce(step.type, 'None')
        || CASE WHEN step.cart THEN ', Cart]' ELSE ']' END), ' -> ') AS path,
    count(*) AS frequency, sum(views)::BIGINT AS views
FROM reduced GROUP BY route"""

PATH_FREQUENCY_WITHOUT_ROBOTS = f"""WITH {FEED_EVENTS},
robots AS (
    SELECT anonymous_id FROM events WHERE anonymous_id <> '' AND received_at IS NOT NULL
    GROUP BY anonymous_id, date_trunc('minute', received_at) HAVING count(*) >= 30),
people AS (SELECT * FROM events ANTI JOIN robots USING (anonymous_id)),
{paths_sql("people")}
{COUNT_PATHS}"""

CROSS_DEVICE_PATH_FREQUENCY = f"""WITH {FEED_EVENTS}, {USER_RESOLVED_EVENTS},
{paths_sql("owned", key="coalesce('user ' || owner, 'visitor ' || anonymous_id)")}
{COUNT_PATHS}"""

CATALOG_TYPED_PATH_FREQUENCY = f"""WITH {FEED_EVENTS},
retyped AS (
    SELECT events.* REPLACE (coalesce(revision.product_type, events.product_type) AS product_type)
    FROM events LEFT JOIN product_revisions AS revision
        ON revision.product_id = events.product_id AND revision.product_type IS NOT NULL
        AND epoch_us(valid_from) <= epoch_us(received_at)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY valid_from DESC, revision_id DESC) = 1),
{paths_sql("retyped")}
{COUNT_PATHS}"""

VIEW_LED_PATH_CONVERSION = f"""WITH {FEED_EVENTS}, {paths_sql(keep="true")},
led AS (SELECT route[1:views] AS route, carted, cart_product FROM paths WHERE views > 0)
SELECT {format_path_sql()} AS views, count(*) AS frequency, count(*) FILTER (carted) AS carted,
    count(*) FILTER (len(list_filter(route, lambda step: step.id = cart_product)) > 0)
        AS carted_viewed
FROM led GROUP BY route"""

PATH_RULE_COMPARISON = f"""WITH {FEED_EVENTS},
both_rules AS (
    (WITH {paths_sql()} SELECT {ROUTE_WITHOUT_CART_FLAGS} AS route, 'section' AS rule FROM paths)
    UNION ALL
    (WITH {paths_sql(keep="true")} SELECT {ROUTE_WITHOUT_CART_FLAGS}, 'view' FROM paths WHERE views > 0))
SELECT {format_path_sql()} AS path, count(*) FILTER (rule = 'section') AS section_frequency,
    count(*) FILTER (rule = 'view') AS view_led_frequency
FROM both_rules GROUP BY route HAVING section_frequency <> view_led_frequency"""

TOP_PATHS_BY_VISITORS = f"""WITH {FEED_PATHS},
counted AS (
    SELECT {format_path_sql()} AS path, {COUNT_VISITORS} AS visitors, count(*) AS frequency
    FROM paths WHERE len(route) > 1 GROUP BY route)
SELECT row_number() OVER (ORDER BY visitors DESC, frequency DESC, path) AS rank, *
FROM counted QUALIFY rank <= 100"""

TOP_CART_PATHS_PER_PRODUCT = f"""WITH {FEED_PATHS},
counted AS (
    SELECT cart_product AS product_id, {format_path_sql()} AS path, count(*) AS frequency
    FROM paths WHERE views > 0 AND cart_product IS NOT NULL GROUP BY cart_product, route)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY frequency DESC, path) AS rank,
    path, frequency, frequency / sum(frequency) OVER (PARTITION BY product_id) AS share
FROM counted QUALIFY rank <= 3"""

WEEKLY_RISING_PATHS = f"""WITH {FEED_PATHS},
weekly AS (
    SELECT date_trunc('week', started_at)::DATE AS week_start, route, count(*) AS frequency
    FROM paths GROUP BY ALL),
compared AS (
    SELECT later.week_start, {format_path_sql("later.route")} AS path, later.frequency,
        coalesce(earlier.frequency, 0) AS previous
    FROM weekly AS later LEFT JOIN weekly AS earlier
        ON earlier.route IS NOT DISTINCT FROM later.route
        AND earlier.week_start = later.week_start - 7)
SELECT week_start,
    row_number() OVER (
        PARTITION BY week_start ORDER BY frequency - previous DESC, frequency DESC, path) AS rank,
    path, frequency, previous
FROM compared WHERE frequency > previous AND week_start > (SELECT min(week_start) FROM weekly)
QUALIFY rank <= 20"""
