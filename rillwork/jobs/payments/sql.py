"""DuckDB reference queries for the payment jobs."""

_PAID = """
paid AS (
    SELECT DISTINCT *, (price::decimal(19,2) * discount)::decimal(28,8) AS amount,
        amount < price_limit AS eligible
    FROM payments)"""

DISCOUNT_FLAGS = f"WITH {_PAID} SELECT payment_id, amount, eligible FROM paid"

FIRST_COUPONS = f"""
WITH {_PAID}
SELECT userid, payment_id, paid_at, amount FROM paid WHERE eligible AND userid <> ''
QUALIFY payment_id = min(payment_id) OVER (PARTITION BY userid)"""

DAILY_TOTALS = f"""
WITH {_PAID}
SELECT paid_at::date AS paid_date, channel, count(*) FILTER (p.eligible) AS eligible,
    count(*) FILTER (NOT p.eligible) AS ineligible,
    count(*) FILTER (p.eligible IS NULL) AS undecided,
    coalesce(sum(amount) FILTER (p.eligible), 0) AS eligible_amount
FROM paid p GROUP BY 1, 2"""

GUARDED_DISCOUNTS = f"""
WITH {_PAID},
tallies AS (
    SELECT userid, received_at,
        sum(count(DISTINCT action_id)) OVER (PARTITION BY userid ORDER BY received_at) AS so_far
    FROM user_actions WHERE userid <> '' GROUP BY userid, received_at)
SELECT payment_id, (coalesce(late.so_far, 0) - coalesce(early.so_far, 0))::bigint AS recent_actions,
    eligible AND recent_actions < 100 AS granted
FROM paid p
ASOF LEFT JOIN tallies late ON p.userid = late.userid AND p.paid_at >= late.received_at
ASOF LEFT JOIN tallies early
    ON p.userid = early.userid AND p.paid_at - INTERVAL 1 HOUR >= early.received_at"""

REPEATED_DISCOUNTS = """
WITH RECURSIVE loop AS (
    SELECT DISTINCT payment_id, discount, price_limit, 0 AS passes, price AS amount FROM payments
    WHERE price IS NOT NULL AND price_limit IS NOT NULL AND discount BETWEEN 0 AND 1
    UNION ALL
    SELECT payment_id, discount, price_limit, passes + 1,
        round(amount::decimal(19,2) * discount, 2)::decimal(18,2)
    FROM loop WHERE passes = 0 OR (amount >= price_limit AND passes < 50))
SELECT payment_id, passes, amount, amount < price_limit AS finished FROM loop
QUALIFY passes = max(passes) OVER (PARTITION BY payment_id)"""
