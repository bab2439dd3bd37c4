"""DuckDB SQL reference queries for the action jobs."""

_ACTIONS = """
actions AS (
    SELECT DISTINCT *, epoch_us(received_at) AS us,
        concat(userid, ':', ip, ':', action_name, ':') AS counter_key
    FROM user_actions)"""


def _trailing_count_sql(
    partition_by: str, window_seconds: int | str, time_sql: str = "us"
) -> str:
    """Build SQL for a trailing window count up to the current row, breaking ties by `action_id`."""
    return f"""(
        count(*) OVER (
            PARTITION BY {partition_by} ORDER BY {time_sql}
            RANGE BETWEEN {window_seconds}::bigint * 1000000 - 1 PRECEDING AND 1 PRECEDING)
        + row_number() OVER (PARTITION BY {partition_by}, {time_sql} ORDER BY action_id))"""


_HOUR_COUNT = _trailing_count_sql("counter_key", 3600)

COUNTER_KEYS = f"""
WITH {_ACTIONS}
SELECT counter_key, md5(counter_key) AS digest, count(*) AS events,
    count(*) FILTER (userid IS NULL OR ip IS NULL OR action_name IS NULL) AS incomplete_events,
    count(DISTINCT (userid, ip, action_name)) AS field_sets
FROM actions GROUP BY counter_key"""

MASKED_IPV4_ACTIONS = r"""
SELECT DISTINCT action_id, regexp_replace(ip, '\.[0-9]+$', '') AS network,
    regexp_replace(phone[:-5], '(?s).', '*', 'g') || phone[-4:] AS masked_phone
FROM user_actions
WHERE regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
    AND list_max(try_cast(string_split(ip, '.') AS integer[])) <= 255"""

TRAILING_HOUR_COUNTS = f"""
WITH {_ACTIONS}
SELECT action_id,
    {_trailing_count_sql("userid, ip, action_name", 3600, "epoch_us(event_time)")} AS hour_count
FROM actions WHERE event_time IS NOT NULL"""

FREQUENCY_ALERTS = f"""
WITH {_ACTIONS}
SELECT action_id, received_at, counter_key, {_HOUR_COUNT} AS hour_count,
    hour_count >= 10000 AS severe
FROM actions QUALIFY hour_count >= 100"""

HOUR_COUNT_BOUNDS = f"""
WITH {_ACTIONS}
SELECT action_id, counter_key, {_HOUR_COUNT} AS lowest,
    {_trailing_count_sql("counter_key", 3660)} AS highest
FROM actions"""

FIXED_HOUR_ALERTS = f"""
WITH {_ACTIONS}
SELECT counter_key, date_trunc('hour', received_at) AS hour_start, action_id AS trigger_id,
    received_at AS triggered_at, count(*) OVER (PARTITION BY counter_key, hour_start) AS events
FROM actions
QUALIFY 100 = row_number() OVER (PARTITION BY counter_key, hour_start ORDER BY us, action_id)"""

ALERT_EPISODES = f"""
WITH {_ACTIONS},
counted AS (SELECT *, {_HOUR_COUNT} AS hour_count FROM actions),
runs AS (
    SELECT *, count_if(hour_count < 100) OVER (
        PARTITION BY counter_key ORDER BY us, action_id) AS quiet_events
    FROM counted)
SELECT counter_key, first(action_id ORDER BY us, action_id) AS first_id,
    min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS alerts,
    max(hour_count) AS peak_count
FROM runs WHERE hour_count >= 100 GROUP BY counter_key, quiet_events"""

THRESHOLD_BACKTEST = f"""
WITH {_ACTIONS},
counted AS (
    SELECT period_seconds, counter_key,
        {_trailing_count_sql("period_seconds, counter_key", "period_seconds")} AS n
    FROM (SELECT *, unnest([60, 3600, 86400]) AS period_seconds FROM actions)),
grid AS (
    SELECT period_seconds, unnest([10, 100, 1000, 10000]) AS threshold
    FROM (SELECT unnest([60, 3600, 86400]) AS period_seconds))
SELECT period_seconds, threshold, count(*) FILTER (n >= threshold) AS alerts,
    count(DISTINCT counter_key) FILTER (n >= threshold) AS alerted_keys
FROM grid LEFT JOIN counted USING (period_seconds) GROUP BY period_seconds, threshold"""

RULE_SET_ALERTS = rf"""
WITH {_ACTIONS},
parts AS (
    SELECT rule_id, regexp_extract(rule_text,
        '^event_count\(''(0*[1-9]\d*)'',''(second|minute|hour|day)'','
            || 'fields\(''([^'',]+(?:,[^'',]+)*)''\)\) >= (0*[1-9]\d*)$',
        ['period', 'unit', 'fields', 'threshold']) AS part
    FROM rule_texts WHERE applies_to = 'user_actions'),
rules AS (
    SELECT rule_id, string_split(part.fields, ',') AS fields,
        try_cast(part.threshold AS bigint) AS threshold,
        try_cast(part.period AS bigint) * CASE part.unit WHEN 'second' THEN 1 WHEN 'minute' THEN 60
            WHEN 'hour' THEN 3600 ELSE 86400 END AS seconds
    FROM parts WHERE part.unit <> ''),
keyed AS (
    SELECT rule.*, action_id, us, list_aggregate(list_transform(rule.fields, lambda field: concat(
        CASE field WHEN 'userid' THEN userid WHEN 'ip' THEN ip WHEN 'phone' THEN phone
            WHEN 'action_name' THEN action_name END, ':')), 'string_agg', '') AS counter_key
    FROM (SELECT *, unnest((SELECT list(rules) FROM rules)) AS rule FROM actions))
SELECT rule_id, action_id, counter_key,
    {_trailing_count_sql("rule_id, counter_key", "seconds")} AS period_count
FROM keyed QUALIFY period_count >= threshold"""

BUSY_USER_OR_ADDRESS_ALERTS = f"""
WITH {_ACTIONS}
SELECT action_id, {_trailing_count_sql("concat(userid, ':')", 3600)} AS count_1,
    {_trailing_count_sql("concat(ip, ':')", 600)} AS count_2,
    {_trailing_count_sql("concat(ip, ':', userid, ':')", 600)} AS count_3
FROM actions QUALIFY action_name <> 'browse' AND (count_1 >= 100 OR count_2 - count_3 >= 5)"""

BUSY_KEY_OR_NETWORK_LOGIN_ALERTS = f"""
WITH {_ACTIONS},
placed AS (
    SELECT *, coalesce(regexp_replace(ip, '(?s)^(.*)[.:].*$', '\\1'), '') AS network FROM actions)
SELECT action_id, {_HOUR_COUNT} AS hour_count, network,
    {_trailing_count_sql("network", 600)} AS network_count
FROM placed QUALIFY hour_count >= 100 OR (action_name = 'login' AND network_count >= 30)"""

ACTIVE_KEYS = """
SELECT grain, date_trunc(grain, received_at) AS period_start, count(*) AS deliveries,
    count(DISTINCT concat(userid, ':', ip, ':', action_name, ':')) AS active_keys
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM user_actions) GROUP BY ALL"""

LEARNED_THRESHOLDS = f"""
WITH {_ACTIONS},
buckets AS (
    SELECT action_name, date_trunc('hour', received_at) AS hour, count(*) AS size
    FROM actions WHERE action_name IS NOT NULL GROUP BY userid, ip, action_name, hour),
split AS (SELECT *, hour::date = max(hour::date) OVER () AS is_test FROM buckets),
learned AS (
    SELECT action_name, list(size ORDER BY size DESC)[count(*) // 100 + 1] + 1 AS threshold,
        count(*) AS train_buckets
    FROM split WHERE NOT is_test GROUP BY action_name)
SELECT action_name, threshold, train_buckets, count(*) FILTER (is_test) AS test_buckets,
    count(*) FILTER (is_test AND size >= threshold) AS test_alerts
FROM learned JOIN split USING (action_name) GROUP BY action_name, threshold, train_buckets"""
