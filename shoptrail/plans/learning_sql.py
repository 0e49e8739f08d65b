"""DuckDB reference SQL for the :mod:`shoptrail.plans.learning` queries that have exact results."""

from shoptrail.plans.common_sql import FEED_PATHS

RECOMMENDATION_BACKTEST = f"""WITH {FEED_PATHS},
moves AS (
    SELECT step.seq, step.product AS source, onward.product AS target,
        onward.received_at::DATE AS event_day, rule,
        [CASE rule WHEN 'same_type' THEN step.product_type WHEN 'successor' THEN step.product END]
            AS key
    FROM steps step JOIN steps onward
        ON onward.path_id = step.path_id AND onward.depth = step.depth + 1,
        (VALUES ('popular'), ('same_type'), ('successor')) AS rules(rule)
    WHERE step.product <> onward.product),
earlier AS (
    SELECT rule, key, asked.event_day, target AS listed, count(*) AS total
    FROM (SELECT DISTINCT rule, key, event_day FROM moves) asked JOIN moves USING (rule, key)
    WHERE moves.event_day < asked.event_day GROUP BY ALL),
lists AS (
    SELECT rule, key, event_day, source, list(listed ORDER BY total DESC, listed)[:10] AS listed
    FROM (SELECT DISTINCT rule, key, event_day, source FROM moves)
        JOIN earlier USING (rule, key, event_day)
    WHERE listed <> source GROUP BY ALL)
SELECT rule, event_day, count(*) AS moves, count(listed) AS served,
    count(list_position(listed, target)) AS hits,
    avg(coalesce(1 / list_position(listed, target), 0)) AS reciprocal_rank
FROM moves LEFT JOIN lists USING (rule, key, event_day, source) GROUP BY ALL"""
