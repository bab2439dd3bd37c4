"""DuckDB reference queries for the event jobs."""

PURCHASE_FUNNEL = """
WITH complete AS (
    SELECT * FROM (SELECT DISTINCT event_id, ts, user_id, event_type FROM events)
    WHERE COLUMNS(*) IS NOT NULL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS n
    FROM complete),
views AS (SELECT * FROM placed WHERE event_type = 'view')
SELECT v.user_id, v.event_id AS view_id, v.ts AS viewed_at,
    if(c.ts < v.ts + INTERVAL 24 HOUR, c.ts, NULL) AS clicked_at,
    if(p.ts < v.ts + INTERVAL 24 HOUR, p.ts, NULL) AS purchased_at,
    (SELECT count(*) FROM views e
        WHERE e.user_id = v.user_id AND e.n <= v.n AND e.ts > v.ts - INTERVAL 24 HOUR) AS day_views
FROM views v
ASOF LEFT JOIN (FROM placed WHERE event_type = 'click') c ON v.user_id = c.user_id AND v.n < c.n
ASOF LEFT JOIN (FROM placed WHERE event_type = 'purchase') p
    ON c.user_id = p.user_id AND c.n < p.n"""
