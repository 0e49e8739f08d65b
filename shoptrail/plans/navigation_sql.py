"""DuckDB SQL equivalents of the queries in :mod:`shoptrail.plans.navigation`."""

from shoptrail.plans.common_sql import (
    FEED_EVENTS,
    FEED_PATHS,
    HALF_HOUR,
    INTERACTIONS,
    COUNT_VISITORS,
)

PRODUCT_TRANSITIONS = f"""WITH {FEED_PATHS}
SELECT product AS from_product, next_product AS to_product, next_kind = 'cart' AS to_cart,
    count(*) AS transitions, {COUNT_VISITORS} AS visitors,
    count(*) / sum(count(*)) OVER (PARTITION BY product) AS probability
FROM steps WHERE product IS NOT NULL AND next_product IS NOT NULL
GROUP BY product, next_product, next_kind"""

FREQUENT_SUBPATHS = f"""WITH {FEED_PATHS},
onward AS (
    SELECT path_id, list(product) OVER (
        PARTITION BY path_id ORDER BY depth ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS products
    FROM steps),
matches AS (
    SELECT path_id, products[1:size] AS products FROM onward, (VALUES (2), (3), (4)) AS sizes(size)
    WHERE list_count(products[1:size]) = size)
SELECT products[1] AS product_1, products[2] AS product_2, products[3] AS product_3,
    products[4] AS product_4, count(DISTINCT path_id) AS paths, count(*) AS occurrences,
    count(DISTINCT path_id) FILTER (carted) AS carted
FROM matches JOIN paths USING (path_id) GROUP BY products HAVING count(DISTINCT path_id) >= 5"""

PATH_STEP_FLOWS = f"""WITH {FEED_PATHS}
SELECT depth, product_type AS from_type, coalesce(next_kind, 'exit') AS outcome,
    next_type AS to_type, count(*) AS paths
FROM steps WHERE kind = 'view' GROUP BY ALL"""

PATH_END_CAUSES = f"""WITH {FEED_PATHS},
counted AS (
    SELECT product_type, next_row.event AS next_event, next_row IS NULL AS at_end, count(*) AS runs
    FROM steps WHERE kind = 'view' AND next_kind IS DISTINCT FROM 'view' GROUP BY ALL)
SELECT *, runs / sum(runs) OVER (PARTITION BY product_type) AS share FROM counted"""

PRODUCT_ENTRY_EXIT = f"""WITH {FEED_PATHS}
SELECT product AS product_id, count(*) AS views, count(*) FILTER (depth = 1) AS entries,
    count(*) FILTER (depth = size) AS exits, count(*) FILTER (size = 1) AS bounces,
    count(*) FILTER (depth = 1 AND carted) AS carted_entries, exits / count(*) AS exit_rate
FROM steps JOIN paths USING (path_id) WHERE kind = 'view' AND product IS NOT NULL
GROUP BY product"""

CO_VIEWED_PRODUCTS = f"""WITH {FEED_PATHS},
pairs AS (
    SELECT one.product AS product_id, other.product AS other_product,
        count(DISTINCT path_id) AS runs
    FROM steps AS one JOIN steps AS other USING (path_id)
    WHERE one.kind = 'view' AND other.kind = 'view' AND one.product <> other.product
        AND abs(one.depth - other.depth) <= 5
    GROUP BY ALL)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY runs DESC, other_product) AS rank,
    other_product, runs
FROM pairs QUALIFY rank <= 10"""

COMPARED_PRODUCTS = f"""WITH {FEED_PATHS},
comparisons AS (
    SELECT DISTINCT one.path_id, least(one.product, one.next_product) AS product_a,
        greatest(one.product, one.next_product) AS product_b
    FROM steps AS one JOIN steps AS again
        ON again.path_id = one.path_id AND again.depth = one.depth + 2
    WHERE again.kind = 'view' AND again.product = one.product AND one.next_product <> one.product)
SELECT product_a, product_b, count(*) AS paths,
    count(*) FILTER (cart_product = product_a) AS a_carted,
    count(*) FILTER (cart_product = product_b) AS b_carted
FROM comparisons JOIN paths USING (path_id) GROUP BY ALL"""

PATH_LENGTH_CONVERSION = f"""WITH {FEED_PATHS},
lengths AS (
    SELECT views, count(*) AS paths, count(*) FILTER (carted) AS carted,
        (sum(count(*)) OVER (ORDER BY views DESC))::BIGINT AS reached,
        avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
    FROM paths GROUP BY views)
SELECT views, paths, carted, reached, carted / paths AS cart_rate,
    carted / reached AS cart_hazard, mean_seconds
FROM lengths"""

SECTION_PATH_CONVERSION = f"""WITH {FEED_PATHS}
SELECT entry_section AS section, count(*) AS paths, {COUNT_VISITORS} AS visitors,
    count(*) FILTER (views = 0) AS direct_carts,
    count(*) FILTER (views > 0 AND carted) AS led_carts,
    (direct_carts + led_carts) / count(*) AS cart_rate, avg(views) AS mean_views
FROM paths GROUP BY entry_section"""

CART_ASSIST_ATTRIBUTION = f"""WITH {FEED_PATHS},
credited AS (
    SELECT path_id, product, cart_product, depth = min(depth) OVER path AS is_first,
        depth = max(depth) OVER path AS is_last, 1 / count(*) OVER path AS credit
    FROM steps JOIN paths USING (path_id) WHERE carted AND kind = 'view' AND product IS NOT NULL
    WINDOW path AS (PARTITION BY path_id))
SELECT product AS product_id, count(*) FILTER (is_first) AS first_touch,
    count(*) FILTER (is_last) AS last_touch, sum(credit) AS linear_credit,
    count(DISTINCT path_id) FILTER (cart_product IS DISTINCT FROM product) AS assists
FROM credited GROUP BY product"""

VIEWED_THEN_CARTED = f"""WITH {FEED_PATHS},
pairs AS (
    SELECT product AS viewed_product, cart_product AS carted_product,
        count(DISTINCT path_id) AS paths,
        count(DISTINCT path_id) / sum(count(DISTINCT path_id)) OVER (PARTITION BY product) AS share
    FROM steps JOIN paths USING (path_id)
    WHERE kind = 'view' AND product IS NOT NULL AND cart_product IS NOT NULL
    GROUP BY product, cart_product)
SELECT viewed_product,
    row_number() OVER (PARTITION BY viewed_product ORDER BY paths DESC, carted_product) AS rank,
    carted_product, paths, share
FROM pairs WHERE carted_product <> viewed_product QUALIFY rank <= 5"""

LIST_POSITION_CLICK_THROUGH = f"""WITH {FEED_EVENTS}, {INTERACTIONS},
usable AS (
    SELECT * FROM touches
    WHERE anonymous_id <> '' AND product_id <> '' AND received_at IS NOT NULL),
credited AS (
    SELECT DISTINCT shown.seq, shown.slot, true AS hit
    FROM usable AS viewed JOIN usable AS shown USING (anonymous_id, product_id)
    WHERE viewed.kind = 'view' AND shown.kind = 'impression'
        AND (shown.received_at, shown.seq) < (viewed.received_at, viewed.seq)
        AND shown.received_at >= viewed.received_at - {HALF_HOUR}
    QUALIFY row_number() OVER (
        PARTITION BY viewed.seq ORDER BY shown.received_at DESC, shown.seq DESC, shown.slot) = 1)
SELECT section, slot, count(*) AS impressions, count(hit) AS clicked,
    count(hit) / count(*) AS click_rate
FROM usable LEFT JOIN credited USING (seq, slot) WHERE kind = 'impression' GROUP BY section, slot"""

ORDER_SECTION_ATTRIBUTION = f"""WITH {FEED_EVENTS}
SELECT bought.seq, bought.user_id, bought.product_id, viewed.seq AS view_seq, viewed.section,
    epoch_us(bought.received_at) - epoch_us(viewed.received_at) AS lag_micros
FROM events AS bought LEFT JOIN events AS viewed
    ON viewed.user_id = bought.user_id AND viewed.product_id = bought.product_id
    AND viewed.kind = 'view' AND viewed.section IS NOT NULL
    AND (viewed.received_at, viewed.seq) < (bought.received_at, bought.seq)
    AND viewed.received_at >= bought.received_at - INTERVAL 168 HOURS
WHERE bought.kind = 'order' AND bought.user_id <> '' AND bought.product_id <> ''
    AND bought.received_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bought.seq ORDER BY viewed.received_at DESC, viewed.seq DESC) = 1"""

CART_ORDER_DELAY = f"""WITH {FEED_EVENTS},
matched AS (
    SELECT received_at, (
        SELECT min(bought.received_at) FROM events AS bought
        WHERE bought.kind = 'order' AND bought.user_id = cart.user_id
            AND bought.product_id = cart.product_id
            AND bought.received_at BETWEEN cart.received_at AND cart.received_at + INTERVAL 7 DAYS
        ) AS ordered_at
    FROM events AS cart
    WHERE kind = 'cart' AND user_id <> '' AND product_id <> '' AND received_at IS NOT NULL),
waits AS (
    SELECT ordered_at, (epoch_us(coalesce(ordered_at, (SELECT max(received_at) FROM events)))
        - epoch_us(received_at)) // 3600000000 AS hours
    FROM matched),
hourly AS (
    SELECT hours, (SELECT count(*) FROM waits AS other WHERE other.hours >= waits.hours) AS waiting,
        count(*) AS orders
    FROM waits WHERE ordered_at IS NOT NULL GROUP BY hours)
SELECT *, 1 - product(1 - hourly.orders / waiting) OVER (ORDER BY hours) AS ordered_share
FROM hourly"""
