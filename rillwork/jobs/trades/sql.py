"""DuckDB reference queries for the trade jobs."""

# `n` is an event's row number within its account. In `sells`, `buy` is the first subsequent buy.
_TRADES = """
trades AS (SELECT DISTINCT *, epoch_us(event_time) AS us FROM trade_events),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY event_time, event_id) AS n
    FROM trades WHERE account_id IS NOT NULL AND event_time IS NOT NULL),
sells AS (
    SELECT *, min(struct_pack(n, us, event_id, event_time, price)) FILTER (trade_type = 'buy')
        OVER (PARTITION BY account_id ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        AS buy
    FROM placed QUALIFY trade_type = 'sell')"""

_CHEAPER_BUYS = f"""{_TRADES},
cheaper AS (
    SELECT s.account_id, s.us, b.n, s.event_id AS sell_id, b.event_id AS buy_id,
        s.price AS sell_price, b.price AS buy_price
    FROM placed s JOIN placed b
        ON s.account_id = b.account_id AND b.n > s.n AND b.us < s.us + 5000000 AND b.price < s.price
    WHERE s.trade_type = 'sell' AND b.trade_type = 'buy'
    QUALIFY b.n = min(b.n) OVER (PARTITION BY s.event_id))"""

MATCHED_EVENTS_BY_TYPE = """
WITH sells AS (
    SELECT event_id, lead(event_id) OVER (ORDER BY event_id) AS next_id
    FROM (SELECT DISTINCT event_id FROM trade_events WHERE trade_type = 'sell'))
SELECT *, 'Event{type=''sell'', id=' || event_id || '}' AS printed
FROM (
    SELECT 'single' AS pattern, event_id AS match_id, 'start' AS stage, event_id FROM sells
    UNION ALL
    SELECT 'followed', event_id, 'start', event_id FROM sells WHERE next_id IS NOT NULL
    UNION ALL
    SELECT 'followed', event_id, 'any', next_id FROM sells WHERE next_id IS NOT NULL)"""

TAGGED_ACCOUNT_MATCHES = """
WITH sells AS (
    SELECT account_id, event_id, lead(event_id) OVER account AS next_id,
        lead(trade_type) OVER account AS next_type
    FROM (SELECT DISTINCT * FROM trade_events WHERE account_id IS NOT NULL)
    WINDOW account AS (PARTITION BY account_id ORDER BY event_id)
    QUALIFY trade_type = 'sell')
SELECT 'single' AS pattern, account_id, event_id AS first_id, NULL::bigint AS second_id FROM sells
UNION ALL
SELECT 'strict', account_id, event_id, next_id FROM sells WHERE next_type = 'buy'
UNION ALL
SELECT 'followed', account_id, event_id, next_id FROM sells WHERE next_id IS NOT NULL"""

SELL_THEN_NEXT_BUY = f"""
WITH {_TRADES}
SELECT account_id, event_id AS sell_id, buy.event_id AS buy_id, buy.us - us AS delay_us
FROM sells WHERE buy.n = n + 1"""

SELL_THEN_FIRST_BUY = f"""
WITH {_TRADES}
SELECT account_id, event_id AS sell_id, buy.event_id AS buy_id, buy.n - n - 1 AS skipped,
    buy.us - us AS delay_us
FROM sells WHERE buy IS NOT NULL"""

SELL_THEN_QUICK_BUY = f"""
WITH {_TRADES}
SELECT account_id, event_id AS sell_id, buy.event_id AS buy_id, 'sell->buy' AS label,
    buy.price - price AS price_difference
FROM sells WHERE buy.us - us < 5000000"""

SELL_THEN_CHEAPER_BUY = f"WITH {_CHEAPER_BUYS} SELECT * EXCLUDE (us, n) FROM cheaper"

ROUND_TRIPS = f"""
WITH {_CHEAPER_BUYS}
SELECT c.account_id, sell_id AS start_id, buy_id AS middle_id, e.event_id AS end_id,
    e.price - buy_price AS gain
FROM cheaper c JOIN placed e
    ON c.account_id = e.account_id AND e.n > c.n AND e.us < c.us + 5000000 AND e.price > buy_price
WHERE e.trade_type = 'sell'
QUALIFY e.n = min(e.n) OVER (PARTITION BY sell_id)"""

CHURN_MATCHES = f"""
WITH {_TRADES},
bought_back AS (
    SELECT s.account_id, s.us, b.n, b.price, s.price AS sell_price,
        s.event_id AS sell_id, b.event_id AS buy_id
    FROM placed s JOIN placed b
        ON s.account_id = b.account_id AND b.n > s.n AND b.us < s.us + 60000000
    WHERE s.trade_type = 'sell' AND b.trade_type = 'buy' AND b.price * 100 <= s.price * 101
    QUALIFY b.n = min(b.n) OVER (PARTITION BY s.event_id))
SELECT b.account_id, sell_id, buy_id, q.event_id AS sequel_id, r.event_id AS resale_id
FROM bought_back b
JOIN placed q ON q.account_id = b.account_id AND q.n = b.n + 1 AND q.trade_type <> 'cancel'
    AND abs(q.price - b.price) * 50 <= sell_price
JOIN placed r ON r.account_id = b.account_id AND r.n > q.n AND r.us < b.us + 60000000
    AND r.trade_type = 'sell' AND r.price >= b.price
QUALIFY r.n = min(r.n) OVER (PARTITION BY sell_id)"""

SELL_TIMEOUTS = f"""
WITH {_TRADES}
SELECT account_id, event_id AS sell_id, event_time AS sell_time,
    event_time + INTERVAL 5 SECOND AS expired_at
FROM sells WHERE buy IS NULL OR buy.us - us >= 5000000"""

SELL_SELL_BUY = f"""
WITH {_TRADES}
SELECT account_id, lag(event_id) OVER (PARTITION BY account_id ORDER BY n) AS start_id,
    event_id AS middle_id, buy.event_id AS end_id
FROM sells QUALIFY start_id IS NOT NULL AND buy.n = n + 1"""

MARKET_SELL_THEN_BUY = f"""
WITH {_TRADES},
market AS (
    SELECT *, row_number() OVER (ORDER BY event_time, event_id) AS n
    FROM trades WHERE event_time IS NOT NULL)
SELECT s.event_id AS sell_id, b.event_id AS buy_id, b.n = s.n + 1 AS adjacent
FROM (FROM market WHERE trade_type = 'sell') s
ASOF JOIN (FROM market WHERE trade_type = 'buy') b ON s.n < b.n
WHERE b.us - s.us < 5000000"""

SELL_OUTCOMES_BY_HOUR = f"""
WITH {_TRADES}
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS sells,
    count(*) FILTER (buy.us - us < 5000000) AS matched, count(*) - matched AS expired,
    avg((buy.us - us) / 1000) FILTER (buy.us - us < 5000000) AS mean_delay_ms
FROM sells GROUP BY 1"""

REPEATED_MATCH_ALERTS = f"""
WITH {_TRADES}
SELECT account_id, event_id AS sell_id, buy.event_time AS matched_at,
    count(*) OVER (
        PARTITION BY account_id ORDER BY buy.us RANGE BETWEEN 59999999 PRECEDING AND 1 PRECEDING)
    + row_number() OVER (PARTITION BY account_id, buy.us ORDER BY event_id) AS minute_count
FROM sells WHERE buy.us - us < 5000000 QUALIFY minute_count >= 10"""

SELL_DECISIONS = f"""
WITH {_TRADES},
kept AS (
    SELECT * FROM placed QUALIFY us >= max(us) OVER (ORDER BY event_id) - 5000000),
paired AS (
    SELECT s.account_id, s.event_id, s.event_time, if(b.us - s.us < 5000000, b, NULL) AS buy
    FROM (FROM kept WHERE trade_type = 'sell') s
    ASOF LEFT JOIN (FROM kept WHERE trade_type = 'buy') b
        ON s.account_id = b.account_id AND s.n < b.n)
SELECT account_id, event_id AS sell_id, if(buy IS NULL, 'timeout', 'matched') AS outcome,
    buy.event_id AS buy_id, coalesce(buy.event_time, event_time + INTERVAL 5 SECOND) AS decided_at
FROM paired"""

SELL_SELL_BUY_DECISIONS = f"""
WITH {_TRADES},
kept AS (SELECT * FROM placed QUALIFY us >= max(us) OVER (ORDER BY event_id) - 60000000),
followed AS (
    SELECT *, lead(struct_pack(us, event_id, trade_type))
        OVER (PARTITION BY account_id ORDER BY n) AS sequel
    FROM kept QUALIFY trade_type = 'sell'),
paths AS (
    SELECT *, lead(struct_pack(us, event_id)) OVER account AS m, lead(sequel) OVER account AS e
    FROM followed WINDOW account AS (PARTITION BY account_id ORDER BY n)),
seen AS (
    SELECT *, if(pattern = 'untimed' OR m.us - us < 5000000, m.event_id, NULL) AS middle_id,
        if(pattern = 'untimed' OR e.us - us < 5000000, e.event_id, NULL) AS end_id
    FROM (SELECT *, unnest(['timed', 'untimed']) AS pattern FROM paths))
SELECT pattern, account_id, event_id AS start_id, middle_id, end_id,
    if(end_id IS NULL, 'timeout', 'matched') AS outcome,
    if(end_id IS NULL AND pattern = 'timed', event_time + INTERVAL 5 SECOND, NULL) AS expired_at
FROM seen WHERE end_id IS NULL OR e.trade_type = 'buy'"""

DELAY_LOSSES = f"""
WITH {_TRADES},
lateness AS (
    SELECT 'stream' AS scope, account_id, max(us) OVER (ORDER BY event_id) - us AS late_us
    FROM placed
    UNION ALL
    SELECT 'account', account_id, max(us) OVER (PARTITION BY account_id ORDER BY event_id) - us
    FROM placed),
policies AS (
    SELECT scope, unnest([0, 1000, 5000, 60000, 3600000])::bigint AS delay_ms
    FROM (SELECT unnest(['stream', 'account']) AS scope))
SELECT scope, delay_ms, count(late_us) AS events,
    count(*) FILTER (late_us > delay_ms * 1000) AS dropped,
    count(DISTINCT account_id) FILTER (late_us > delay_ms * 1000) AS accounts_hit
FROM policies LEFT JOIN lateness USING (scope) GROUP BY scope, delay_ms"""

DAILY_DELAYS = f"""
WITH {_TRADES}
SELECT event_time::date AS sell_date, list(buy.us - us ORDER BY buy.us - us) AS delays_us
FROM sells WHERE buy IS NOT NULL GROUP BY 1"""
