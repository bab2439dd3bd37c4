"""DuckDB reference queries for the signal jobs."""

_SIGNALS = """
timed AS (SELECT DISTINCT * FROM signal_events WHERE epoch_ms IS NOT NULL),
marked AS (
    SELECT *, max(epoch_ms) OVER (
        ORDER BY signal_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark_ms
    FROM timed),
on_time AS (SELECT * FROM marked WHERE high_mark_ms IS NULL OR epoch_ms >= high_mark_ms)"""

# One row per rule and start event. `e` is the first later event that meets the end condition.
_FIRST_ENDS = """
attempts AS (
    SELECT *, min(struct_pack(epoch_ms, signal_id, signal_value))
        FILTER (signal_value::bigint - expected_value <= 2) OVER (
            PARTITION BY {keys} ORDER BY epoch_ms, signal_id
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS e
    FROM {watched})"""
_ATTEMPTS = _FIRST_ENDS.replace(
    "{watched}", "{signals} JOIN pattern_rules USING (signal_name)"
)

EVENT_TIMES = """
SELECT DISTINCT signal_id, signal_name, signal_value,
    make_timestamptz(epoch_ms * 1000) AS event_time, make_timestamp_ms(epoch_ms)::date AS event_date
FROM signal_events WHERE epoch_ms BETWEEN 0 AND 253402300799999"""

LATE_SIGNALS = f"""
WITH {_SIGNALS}
SELECT signal_id, source_id, epoch_ms, high_mark_ms, high_mark_ms - epoch_ms AS late_by_ms
FROM marked WHERE epoch_ms < high_mark_ms"""

WINDOW_SUMS = f"""
WITH {_SIGNALS}
SELECT floor(epoch_ms / 5000)::bigint * 5000 AS window_start_ms, signal_name, count(*) AS events,
    sum(signal_value)::bigint AS value_total
FROM on_time WHERE signal_name IS NOT NULL GROUP BY ALL"""

ON_TIME_RULE_MATCHES = f"""
WITH {_SIGNALS}, {_ATTEMPTS.format(signals="on_time", keys="rule_id")}
SELECT rule_id, signal_id AS start_id, e.signal_id AS end_id,
    signal_name || '->' || signal_name AS label, e.signal_value::bigint - signal_value AS difference
FROM attempts WHERE e.epoch_ms - epoch_ms < 5000"""

RULE_MATCHES_SINCE_CREATION = f"""
WITH {_SIGNALS}, {_ATTEMPTS.format(signals="timed", keys="rule_id")}
SELECT rule_id, signal_id AS start_id, e.signal_id AS end_id FROM attempts
WHERE e.epoch_ms - epoch_ms < 5000 AND epoch_ms::hugeint * 1000 >= epoch_us(created_at)"""

RULE_MATCHES_UNDER_EDITS = f"""
WITH {_SIGNALS},
log AS (
    SELECT rule_id, created_at AS changed_at, NULL AS change_id,
        struct_pack(signal_name, expected_value, within_ms) AS rule
    FROM pattern_rules
    UNION
    SELECT rule_id, changed_at, change_id,
        if(deleted, NULL, struct_pack(signal_name, expected_value, within_ms))
    FROM pattern_rule_changes),
edits AS (
    SELECT * FROM log QUALIFY rule IS DISTINCT FROM lag(rule) OVER (
        PARTITION BY rule_id ORDER BY changed_at, change_id NULLS FIRST)),
versions AS (
    SELECT rule_id, rule.*, epoch_us(changed_at) AS from_us, lead(from_us) OVER (
        PARTITION BY rule_id ORDER BY changed_at, change_id NULLS FIRST) AS until_us
    FROM edits),
watched AS (
    SELECT * FROM timed JOIN versions USING (signal_name)
    WHERE epoch_ms::hugeint * 1000 >= from_us
        AND (until_us IS NULL OR epoch_ms::hugeint * 1000 < until_us)),
{_FIRST_ENDS.format(watched="watched", keys="rule_id, from_us")}
SELECT rule_id, signal_id AS start_id, e.signal_id AS end_id,
    signal_name || '->' || signal_name AS label, e.signal_value::bigint - signal_value AS difference
FROM attempts WHERE e.epoch_ms - epoch_ms < coalesce(within_ms, 5000)"""

RULE_MATCHES_BY_SOURCE = f"""
WITH {_SIGNALS}, {_ATTEMPTS.format(signals="timed", keys="rule_id, source_id")}
SELECT rule_id, source_id, signal_id AS start_id, e.signal_id AS end_id,
    e.epoch_ms - epoch_ms AS delay_ms
FROM attempts WHERE source_id IS NOT NULL AND delay_ms < coalesce(within_ms, 5000)"""

RULE_BACKTEST = f"""
WITH {_SIGNALS}, {_ATTEMPTS.format(signals="timed", keys="rule_id")},
delays AS (SELECT rule_id, signal_id, e, e.epoch_ms - epoch_ms AS delay FROM attempts)
SELECT rule_id, count(signal_id) AS starts, count(*) FILTER (delay < 5000) AS matches,
    starts - matches AS timeouts,
    count(DISTINCT e.signal_id) FILTER (delay < 5000) AS distinct_ends,
    avg(delay) FILTER (delay < 5000) AS mean_delay_ms
FROM pattern_rules LEFT JOIN delays USING (rule_id) GROUP BY rule_id"""

MATCH_CHAINS = """
WITH RECURSIVE complete AS (SELECT DISTINCT * FROM signal_events WHERE COLUMNS(*) IS NOT NULL),
links AS (
    SELECT a.signal_id, a.signal_value,
        first(b.signal_id ORDER BY b.epoch_ms, b.signal_id) AS next_id
    FROM complete a LEFT JOIN complete b
        ON a.source_id = b.source_id AND a.signal_name = b.signal_name
        AND b.epoch_ms >= a.epoch_ms AND b.epoch_ms < a.epoch_ms + 5000
        AND (b.epoch_ms, b.signal_id) > (a.epoch_ms, a.signal_id)
        AND b.signal_value::bigint - a.signal_value <= 2
    GROUP BY a.signal_id, a.signal_value),
chains AS (
    SELECT *, signal_id AS last_id, signal_value AS last_value, 0::bigint AS hops
    FROM links WHERE next_id IS NULL
    UNION ALL
    SELECT links.*, last_id, last_value, hops + 1
    FROM links JOIN chains ON links.next_id = chains.signal_id)
SELECT signal_id, next_id, last_id, hops, last_value::bigint - signal_value AS difference
FROM chains"""
