"""DuckDB reference queries for the reading jobs."""

_NUMBERED = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY reading_id) AS n
    FROM (SELECT DISTINCT * FROM keyed_readings)
    WHERE meter_id IS NOT NULL AND reading IS NOT NULL)"""

_PAIRS = f"""{_NUMBERED},
pairs AS (
    SELECT a.meter_id, a.reading_id AS first_reading_id, b.reading_id AS last_reading_id,
        (a.reading + b.reading) // 2 AS mean
    FROM numbered a JOIN numbered b ON a.meter_id = b.meter_id AND b.n = a.n + 1
        AND (a.n - 1) // 2 = (b.n - 1) // 2)"""

INCREMENTED = (
    "SELECT reading_id, meter_id, reading + 1 AS incremented FROM keyed_readings"
)

SIGN_BRANCHES = """
SELECT CASE WHEN reading IS NULL THEN 'unknown' WHEN reading > 0 THEN 'above_zero'
    ELSE 'zero_or_below' END AS branch, *
FROM keyed_readings"""

PAIR_MEANS = f"""
WITH {_PAIRS}
SELECT meter_id, last_reading_id, mean, '(' || meter_id || ',' || mean || ')' AS printed
FROM pairs"""

PAIR_MEANS_AFTER_HANDOVER = f"""
WITH {_PAIRS},
cut AS (SELECT (min(reading_id) + max(reading_id)) >> 1 FROM keyed_readings)
SELECT meter_id, last_reading_id, mean, first_reading_id <= (FROM cut) AS bridged
FROM pairs WHERE last_reading_id > (FROM cut)"""

COUNT_WINDOW_MEANS = f"""
WITH {_NUMBERED}
SELECT meter_id, window_size, (n - 1) // window_size + 1 AS window_no,
    max(reading_id) AS last_reading_id, sum(reading)::bigint // window_size AS mean
FROM (SELECT *, unnest([2, 5, 100]) AS window_size FROM numbered)
GROUP BY 1, 2, 3 HAVING count(*) = window_size"""

RUNNING_SUMS = f"""
WITH {_NUMBERED}
SELECT reading_id, meter_id, n AS running_count,
    (sum(reading) OVER (PARTITION BY meter_id ORDER BY n))::bigint AS running_sum
FROM numbered"""

SUMS_AT_RESET = f"""
WITH RECURSIVE {_NUMBERED},
walk AS (
    SELECT meter_id, n, reading_id, 1::bigint AS readings, reading AS total
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.meter_id, r.n, r.reading_id, if(total >= 1000, 0, readings) + 1,
        if(total >= 1000, 0, total) + r.reading
    FROM walk JOIN numbered r ON r.meter_id = walk.meter_id AND r.n = walk.n + 1)
SELECT meter_id, reading_id AS last_reading_id, readings, total FROM walk WHERE total >= 1000"""

COUNTDOWN_PASS_PROFILE = """
WITH seeds AS (
    SELECT reading, count(DISTINCT reading_id) AS n FROM keyed_readings
    WHERE reading IS NOT NULL GROUP BY reading),
visits AS (
    SELECT *, unnest(generate_series(1, least(greatest(reading, 1), 1000))) AS pass FROM seeds)
SELECT pass::integer AS pass_no, sum(n)::bigint AS entered,
    sum(if(reading <= pass, n, 0))::bigint AS exited,
    sum(if(reading > pass, n, 0))::bigint AS fed_back
FROM visits GROUP BY pass"""
