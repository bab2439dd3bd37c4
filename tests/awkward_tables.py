"""Small edge-case tables with ties, nulls, duplicates, boundary values and a hot key in half the rows.

All names, addresses, phone numbers and corrupted payloads here are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from rillwork.sources.tables import SCHEMAS, table_path
from tests.support import START, at, write_parquet

INT_MAX = 2**31 - 1
START_MS = int(START.timestamp() * 1000)

LINES = [
    "a b",
    "a  b",
    " a",
    "a  ",
    "",
    " ",
    "a\tb",
    "a \n",
    None,
    "é é 😀 ｚ b b",
    "A a, a",
]
BAD_PAYLOADS = [
    None,
    b"",
    b"x",
    b"x,",
    b"x,,",
    b",",
    b"x,,5",
    b"x, 5",
    b"x,5 ",
    b"x,5\n",
    b"x,5.0",
    b"x,+",
    b"x,2147483648",
    b"x,-2147483649",
    "x,５".encode(),
    b"\xff,1",
    b"\xed\xa0\x80,1",
    b"x,1,\xc0",
]
EDGE_PAYLOADS = [
    b",-7",
    b"a,+007",
    b"a,7,more",
    b"b,2147483647",
    b"b,-2147483648",
    b'"a",1',
]
FREQUENCY_RULES = [
    "event_count('1','hour',fields('userid,ip,action_name')) >= 100",
    "event_count('1','hour',fields('userid,ip,action_name')) >= 150",
    "event_count('30','second',fields('ip,nickname')) >= 8",
    "event_count('1','day',fields('phone')) >= 1",
    "event_count('0','hour',fields('ip')) >= 5",
    "event_count('1','hour',fields('ip,')) >= 5",
    "event_count('1','week',fields('ip')) >= 5",
    None,
]
# Each rule needs a decimal precision above 38 or a scale above 10 for at least one payment.
PAYMENT_RULES = [
    "is_discount(discount * discount, price, price * discount * discount)",
    "is_discount(0.99999999999, price, price)",
    "is_discount(discount, price, price * price)",
    "price * price * price > 0",
    "price * price * price < price * price * price + price_limit * 1e-45",
    "is_discount(-price * price, price * discount, 1e47 - 0.005)",
    "is_discount(discount, price, 22.05)",
]


def write_tables(output_dir, tables):
    """Write every declared table to `output_dir`, leaving those not in `tables` empty."""
    for name in SCHEMAS:
        write_parquet(table_path(output_dir, name), name, tables.get(name, []))
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=1):
    """Write a deterministic set of edge-case tables."""
    rng = random.Random(seed)
    base_tables = {
        "user_actions": _generate_actions(rng),
        "topic_messages": _generate_messages(rng),
        "keyed_readings": _generate_readings(rng),
        "trade_events": _generate_trades(rng),
        "signal_events": _generate_signals(rng),
        "payments": _generate_payments(rng),
        "events": _generate_shop_events(random.Random(seed)),
        "book_feed": [
            (i, _skewed_choice(rng, 1, [None, *range(2, 30)]), *_generate_book(rng))
            for i in range(150)
        ],
    }
    tables = {name: with_duplicates(rng, rows) for name, rows in base_tables.items()}
    tables["book_catalog"] = [
        (i, *_generate_book(rng), datetime(2020, 1, 1)) for i in range(15, 45)
    ]
    tables["text_lines"] = [
        (i, at(rng.randrange(60) / 2), rng.choice(LINES)) for i in range(150)
    ]
    tables["word_tallies"] = [_generate_word_count(rng) for _ in range(150)]
    tables["pattern_rules"] = [
        (1, "a", 0, None, at(-10)),
        (2, "a", 0, 1000, at(60.0005)),
        (3, "a", INT_MAX, 0, at(150)),
        (4, "b", -3, 3_600_000, at(0)),
        (5, "b", None, None, at(0)),
        (6, None, 1, None, at(0)),
        (7, "unheard", 1, None, at(10**6)),
    ]
    tables["pattern_rule_changes"] = [
        (1, 1, at(50), False, "a", 0, None),
        (2, 1, at(100), True, None, None, None),
        (2, 1, at(100), True, None, None, None),
        (3, 1, at(100), False, "b", 4, None),
        (4, 4, at(30.0005), True, "a", 1, None),
        (5, 4, at(120), False, "a", 3, 2000),
        (6, 8, at(20), True, None, None, None),
        (7, 9, at(170), False, "a", 9, None),
        (8, 2, at(10), False, "b", 5, None),
    ]
    tables["rule_texts"] = [
        (i, "user_actions", text) for i, text in enumerate(FREQUENCY_RULES)
    ]
    tables["rule_texts"] += [
        (i, "payments", text) for i, text in enumerate(PAYMENT_RULES, 100)
    ]
    return write_tables(output_dir, tables)


def with_duplicates(rng, rows):
    """Return the rows in random order with 10% added as duplicates."""
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _skewed_choice(rng, hot_value, other_values):
    return hot_value if rng.random() < 0.5 else rng.choice(other_values)


def _inject_rare_value(rng, default, rare_values):
    return rng.choice(rare_values) if rng.random() < 0.1 else default


def _generate_actions(rng):
    edge_case_keys = [
        (None, "", "tap"),
        ("", None, "tap"),
        ("u:1", "x", "tap"),
        ("u", "1:x", "tap"),
    ]
    edge_case_keys += [
        ("v", "256.1.1.1", None),
        ("v", "1.2.3.004", "Tap"),
        ("w", "1.2.3.4\n", "tap "),
    ]
    rows = []
    for i in range(1200):
        userid, ip, action_name = _skewed_choice(
            rng, ("hot", "192.0.2.1", "tap"), edge_case_keys
        )
        received_seconds = 30 * rng.choice(
            [rng.randrange(130), rng.randrange(240, 330)]
        )
        event_time = _inject_rare_value(
            rng, at(received_seconds), [None, at(-(10**9)), at(received_seconds - 3600)]
        )
        phone = rng.choice([None, "", "123", "1234", "+0005550100", "☎😀12345"])
        rows.append(
            (
                2**40 + i,
                at(received_seconds),
                event_time,
                userid,
                ip,
                phone,
                action_name,
            )
        )
    return rows


def _generate_messages(rng):
    rows = []
    for offset in rng.sample(range(-70, 700), 500):
        partition = _skewed_choice(rng, 0, [1, 2])
        valid_payload = f"{_skewed_choice(rng, 'a', ['b', 'A', ''])},{rng.randrange(-5, 9)}".encode()
        is_edge_case = partition < 2 and offset > 0 and rng.random() < 0.3
        payload = (
            rng.choice(BAD_PAYLOADS + EDGE_PAYLOADS) if is_edge_case else valid_payload
        )
        rows.append((offset, partition, at(3500 + rng.randrange(300)), None, payload))
    return rows


def _generate_readings(rng):
    edge_values = [None, 0, 1000, 2**53 + 1, -(2**40)]
    values = [
        _inject_rare_value(rng, rng.randrange(-300, 700), edge_values)
        for _ in range(500)
    ]
    return [
        (7 * i - 500, _skewed_choice(rng, 1, [None, 2, 3, 4]), v)
        for i, v in enumerate(values)
    ]


def _generate_trades(rng):
    return [
        (
            i,
            _skewed_choice(rng, 1, [None, 2, 3, 4]),
            _inject_rare_value(
                rng, rng.choice(["buy", "sell"]), [None, "", "Sell", "buy ", "cancel"]
            ),
            _inject_rare_value(rng, Decimal(rng.randrange(195, 206)) / 2, [None]),
            _inject_rare_value(
                rng, at(7000 + i // 2), [None, at(6995 + i // 2), at(6994 + i // 2)]
            ),
        )
        for i in range(800)
    ]


def _generate_signals(rng):
    rows = []
    for i in range(600):
        base_time_ms = START_MS + i // 3 * 1000
        name = _skewed_choice(rng, "a", ["a", "b", "A", "", None])
        value = _inject_rare_value(
            rng, rng.randrange(-4, 12), [None, INT_MAX, -INT_MAX - 1]
        )
        event_time_ms = _inject_rare_value(
            rng, base_time_ms, [None, -1, 0, base_time_ms - 1, base_time_ms - 5000]
        )
        rows.append(
            (i, _skewed_choice(rng, 1, [None, 2, 3]), name, value, event_time_ms)
        )
    return rows


def _generate_payments(rng):
    def random_amount(choices):
        return _inject_rare_value(rng, Decimal(rng.choice(choices.split())), [None])

    return [
        (
            i,
            at(30 * rng.randrange(330)),
            _skewed_choice(rng, "hot", [None, "", "u", "v", "stranger"]),
            rng.choice([None, "", "app", "App", "web"]),
            random_amount("180.00 0 -20.05 0.05 62.99 9999999999999999.99"),
            random_amount("0.35 0 1 0.5 0.999999 -0.1 85"),
            random_amount("63.00 0 0.02 -5"),
            rng.choice([None, True, False]),
        )
        for i in range(300)
    ]


def _generate_shop_events(rng):
    """Generate events with duplicate IDs and timestamps spanning daylight saving time changes."""
    event_types = ["view", "view", "click", "purchase", "View", None]
    timestamps = [
        datetime(2024, 3, 8, 2, 30) + timedelta(hours=6 * n) for n in range(120)
    ]
    timestamps += [None, *(ts - timedelta(microseconds=1) for ts in timestamps[:40])]
    return [
        (
            rng.randrange(9),
            rng.choice(timestamps),
            _skewed_choice(rng, 1, [None, 2, 3]),
            rng.choice(event_types),
        )
        for _ in range(400)
    ]


def _generate_book(rng):
    texts = [None, "", "x" * 100, "x" * 100 + " ", "😀" * 100, " Ann ,, Bo,Ann, "]
    return (
        _skewed_choice(rng, "Title", texts),
        _skewed_choice(rng, "Ann", texts),
        _skewed_choice(rng, 2019, [None, -1]),
    )


def _generate_word_count(rng):
    word = rng.choice(
        [None, "", "F", "Foo", "foo", " F", "%", "Ｆ", "F\nx", "a", "a b"]
    )
    return (
        rng.choice([None, 0, -2, INT_MAX]),
        word,
        rng.choice(["left", "right", "Left"]),
    )
