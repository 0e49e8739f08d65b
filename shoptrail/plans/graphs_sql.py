"""DuckDB reference SQL for the :mod:`shoptrail.plans.graphs` queries expressible in SQL."""

from shoptrail.plans.common_sql import FEED_PATHS

IDENTITY_COMPONENTS = """WITH RECURSIVE
links AS (
    SELECT DISTINCT anonymous_id, user_id
    FROM shop_events WHERE anonymous_id <> '' AND user_id <> ''),
reach(user_id, reached) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT reach.user_id, other.user_id
    FROM reach JOIN links AS own ON own.user_id = reached JOIN links AS other USING (anonymous_id)),
members AS (
    SELECT anonymous_id, user_id, min(reached) AS group_id
    FROM links JOIN reach USING (user_id) GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT anonymous_id) AS visitors, count(DISTINCT user_id) AS users
    FROM members GROUP BY ALL)
SELECT DISTINCT anonymous_id, group_id, coalesce(visitors, 1) AS visitors,
    coalesce(users, 0) AS users
FROM (SELECT DISTINCT anonymous_id FROM shop_events WHERE anonymous_id <> '')
    LEFT JOIN members USING (anonymous_id) LEFT JOIN sizes USING (group_id)"""

CART_REACH_PROBABILITY = f"""WITH RECURSIVE {FEED_PATHS},
viewed AS MATERIALIZED (
    SELECT product, next_kind, next_product FROM steps WHERE kind = 'view' AND product IS NOT NULL),
chances(taken, product, chance) AS (
    SELECT DISTINCT 0, product, 0::DOUBLE FROM viewed
    UNION ALL
    SELECT own.taken + 1, viewed.product,
        avg(CASE WHEN next_kind = 'cart' THEN 1 ELSE coalesce(onward.chance, 0) END)
    FROM viewed JOIN chances AS own ON own.product = viewed.product
        LEFT JOIN chances AS onward ON onward.product = next_product
    WHERE own.taken < 10 GROUP BY own.taken, viewed.product)
SELECT product AS product_id, count(*) AS views,
    count(*) FILTER (next_kind = 'cart') / count(*) AS direct, chance AS probability
FROM viewed JOIN chances USING (product) WHERE taken = 10 GROUP BY product, chance"""

PRODUCT_CLICK_DEPTH = f"""WITH RECURSIVE {FEED_PATHS},
edges AS MATERIALIZED (SELECT DISTINCT product, next_product FROM steps WHERE product IS NOT NULL),
entrances AS (
    SELECT product FROM steps WHERE depth = 1 AND product IS NOT NULL
    GROUP BY product ORDER BY count(*) DESC, product LIMIT 10),
reached(product, depth, source_product) USING KEY (product) AS (
    SELECT product, 0::BIGINT, product FROM entrances
    UNION ALL
    SELECT next_product, min(depth) + 1, min(source_product)
    FROM reached JOIN edges USING (product)
    WHERE next_product NOT IN (SELECT product FROM recurring.reached) GROUP BY next_product)
SELECT product AS product_id, depth, source_product
FROM (SELECT DISTINCT product FROM edges) LEFT JOIN reached USING (product)"""
