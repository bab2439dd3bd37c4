"""DuckDB reference queries for the message jobs."""

_PARSED = """
decoded AS (
    SELECT partition_no, msg_offset, sent_at, payload, try(decode(payload)) AS message
    FROM topic_messages),
split AS (SELECT *, string_split(rtrim(message, ','), ',') AS fields FROM decoded),
judged AS (
    SELECT *, CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN message IS NULL THEN 'bad_encoding'
        WHEN len(fields) < 2 THEN 'missing_value'
        WHEN NOT regexp_full_match(fields[2], '[+-]?[0-9]+') THEN 'not_integer'
        WHEN try_cast(fields[2] AS integer) IS NULL THEN 'out_of_range'
        ELSE 'ok' END AS verdict
    FROM split),
deliveries AS (
    SELECT partition_no, msg_offset, sent_at, message, verdict,
        if(verdict = 'ok', fields[1], NULL) AS name,
        if(verdict = 'ok', try_cast(fields[2] AS integer), NULL) AS value
    FROM judged),
messages AS (SELECT DISTINCT * FROM deliveries),
good AS (SELECT * FROM messages WHERE verdict = 'ok')"""

MESSAGE_VERDICTS = f"WITH {_PARSED} SELECT * EXCLUDE (sent_at) FROM messages"

VALID_DELIVERIES = (
    f"WITH {_PARSED} SELECT name, value FROM deliveries WHERE verdict = 'ok'"
)

VALID_MESSAGES = (
    f"WITH {_PARSED} SELECT partition_no, msg_offset, name, value FROM good"
)

PARTITION_STOPS = f"""
WITH {_PARSED},
stopped AS (
    SELECT *, min(msg_offset) FILTER (verdict <> 'ok') OVER (PARTITION BY partition_no) AS stop
    FROM messages)
SELECT partition_no, stop AS stop_offset,
    count(*) FILTER (stop IS NULL OR msg_offset < stop) AS stored,
    coalesce(sum(value) FILTER (stop IS NULL OR msg_offset < stop), 0)::bigint AS value_total,
    count(*) FILTER (msg_offset >= stop) AS waiting
FROM stopped GROUP BY partition_no, stop"""

DELIVERY_RECONCILIATION = f"""
WITH {_PARSED},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partition_no, msg_offset) AS copy FROM deliveries)
SELECT partition_no, date_trunc('hour', sent_at) AS hour_start, count(*) AS deliveries,
    count(*) FILTER (copy = 1 AND verdict = 'ok') AS good,
    count(*) FILTER (copy = 1 AND verdict <> 'ok') AS bad,
    count(*) FILTER (copy > 1 AND verdict = 'ok') AS surplus,
    coalesce(sum(value) FILTER (copy = 1), 0)::bigint AS value_total
FROM numbered GROUP BY ALL"""

OFFSET_GAPS = """
SELECT partition_no, previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - previous - 1 AS missing
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS previous
    FROM topic_messages)
WHERE msg_offset - previous > 1"""

NAME_TOTALS = f"""
WITH {_PARSED}
SELECT name, count(*) AS messages, sum(value)::bigint AS value_total FROM good GROUP BY name"""

LATEST_VALUES = f"""
WITH {_PARSED}
SELECT name, value, sent_at, partition_no, msg_offset FROM good
QUALIFY 1 = row_number() OVER (
    PARTITION BY name ORDER BY sent_at DESC, partition_no DESC, msg_offset DESC)"""

WINDOW_SUMS = f"""
WITH {_PARSED}
SELECT time_bucket(INTERVAL 5 SECOND, sent_at) AS window_start, name, count(*) AS messages,
    sum(value)::bigint AS value_total
FROM good GROUP BY ALL"""

RULE_MATCHES = f"""
WITH {_PARSED}
SELECT r.rule_id, s.partition_no, s.msg_offset, e.sent_at AS matched_at,
    e.value::bigint - s.value AS difference
FROM pattern_rules r
JOIN good s ON s.name = r.signal_name
JOIN good e ON e.name = s.name AND e.value::bigint - r.expected_value <= 2
    AND e.sent_at >= s.sent_at AND epoch_us(e.sent_at) < epoch_us(s.sent_at) + 5000000
    AND (e.sent_at, e.partition_no, e.msg_offset) > (s.sent_at, s.partition_no, s.msg_offset)
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.rule_id, s.partition_no, s.msg_offset
    ORDER BY e.sent_at, e.partition_no, e.msg_offset)"""

MERGED_PARTITIONS = f"""
WITH {_PARSED},
sorted AS (
    SELECT *, CASE
        WHEN verdict <> 'ok' THEN 'bad'
        WHEN max(sent_at) OVER (PARTITION BY partition_no ORDER BY msg_offset)
            > sent_at + INTERVAL 5 SECOND THEN 'late'
        ELSE 'ordered' END AS outcome
    FROM messages)
SELECT partition_no, msg_offset, outcome, name, value, if(outcome = 'ordered', row_number() OVER (
    PARTITION BY outcome, name ORDER BY sent_at, partition_no, msg_offset), NULL) AS seq_no
FROM sorted"""
