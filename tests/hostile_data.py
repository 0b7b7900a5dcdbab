"""Generate a small adversarial dataset that still satisfies the tables' data contracts.

Keys are skewed: a third of the rows share one customer, account, merchant or transaction. Values
have low cardinality and timestamps are coarse-grained, so ties and boundary values are common.
All data, including the malformed messages, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta

from strongroom.schema import PAYMENT_FIELDS, PII_COLUMNS
from tests.support import md5, make_raw_row, make_record, write_datasets

NAMES = [
    "Ann",
    "ann ",
    "Anna",
    "Anja",
    "An",
    "Änn",
    "änn",
    "A😀n",
    "Nan",
    "a",
    "b",
    "",
    " ",
    None,
]
AMOUNTS = [0.004, 1.005, 2.675, 9.99, 10.0, 10.001, 11.5]
AMOUNTS += [100.0, 100.01, 5000.0, 5000.01, 12345678.9]
STATUSES = ["completed"] * 5 + ["failed"] * 5 + ["pending"] * 2 + ["FAILED", "", None]
EXTREME_TIMESTAMPS = [
    "0001-01-01T00:00:00",
    "1969-12-31T23:59:59.5",
    "9999-12-31T23:59:59.999999",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T12:00:00",
    "2025-03-01 12:00:00",
    "2025-03-01T24:00:00",
    "2025-03-01T12:00:00Z",
    "2025-03-01T12:00:00\n",
    "2025-03-01T12:00:00.1234567",
]
# Mondays, month boundaries, job date range boundaries, and a DST gap in the test time zone.
DAYS = [
    datetime(2025, month, day)
    for month, day in [
        (1, 6),
        (1, 8),
        (2, 7),
        (2, 15),
        (3, 9),
        (3, 10),
        (4, 1),
        (4, 10),
        (5, 1),
    ]
    + [(6, 1), (6, 24), (6, 30)]
]


def _pick_skewed_key(rng, hot_key, other_key):
    return hot_key if rng.random() < 1 / 3 else other_key


def _random_record(rng: random.Random, event_time: datetime) -> dict:
    customer_num = _pick_skewed_key(rng, 0, rng.randrange(90))
    id_format = rng.choice(["C{}"] * 12 + ["c{}", " C{} ", "C{}\t", "Ç{}", "ç{}"])
    return make_record(
        transaction_id=_pick_skewed_key(rng, "T-hot", f"T{rng.randrange(1500)}"),
        customer_id=id_format.format(customer_num) if customer_num != 7 else "",
        account_id=rng.choice([f"A{customer_num // 2}"] * 12 + ["", None]),
        merchant_id=_pick_skewed_key(
            rng, "M0", rng.choice(["M{}", "m{}"]).format(rng.randrange(45))
        ),
        amount=rng.choice(AMOUNTS),
        currency=rng.choice(["EUR"] * 6 + ["USD", "GBP", "eur", None]),
        status=rng.choice(STATUSES),
        merchant_name=rng.choice(["Shop", "SHOP", 'The "Inn"', "ﬁ", "🛒", "", None]),
        category=rng.choice(["dining"] * 3 + ["media", "transit", "Dining", "", None]),
        is_suspicious=rng.random() < 0.1,
        customer_name=rng.choice(NAMES),
        customer_email=rng.choice(
            [
                f"{(customer_num + 1) // 2}@x.example",
                f" {(customer_num + 1) // 2}@X.example",
                "",
                None,
            ]
            if customer_num % 30
            else ["", None, "NL"]
        ),
        customer_country=rng.choice(["NL"] * 4 + ["DE", "nl", " NL", "", None]),
        event_timestamp=rng.choice(
            [event_time.isoformat()] * 20
            + [f"{event_time.isoformat()}.000001", rng.choice(EXTREME_TIMESTAMPS)]
            + [rng.choice(INVALID_TIMESTAMPS)]
        ),
        record_source=rng.choice(["cards", "cards", "stream.mobile", None]),
    )


def _generate_raw_rows(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        event_time = rng.choice(DAYS) + timedelta(minutes=2 * rng.randrange(-5, 80))
        delay = rng.choice([0, 0, 0, 3600, 3601, -60, 86400 * 30])
        rows.append(
            make_raw_row(
                event_time + timedelta(seconds=delay), **_random_record(rng, event_time)
            )
        )
    replays = [
        row | {"load_date": rng.choice(DAYS)} for row in rng.sample(rows, count // 10)
    ]
    return rows + replays + rng.sample(rows, count // 10) + rows[:1] * (count // 10)


def _generate_payment_series(
    rng: random.Random, gaps: list[timedelta], statuses: list[str]
) -> list[dict]:
    """Generate series of near-identical payments with time gaps on either side of a rule's threshold."""
    rows = []
    for _ in range(12):
        event_time = rng.choice(DAYS[:3])
        fields = _random_record(rng, event_time)
        for _ in range(6):
            fields |= {
                "transaction_id": f"S{rng.random()}",
                "status": rng.choice(statuses),
            }
            rows.append(
                make_raw_row(
                    DAYS[-1], **fields | {"event_timestamp": event_time.isoformat()}
                )
            )
            event_time += rng.choice(gaps)
    return rows


def _inject_defect(rng: random.Random, fields: dict) -> dict:
    defects = [{name: None} for name in PAYMENT_FIELDS]
    defects += [
        {"amount": amount}
        for amount in (0.0, -1.0, float("nan"), float("inf"), -float("inf"))
    ]
    return fields | (rng.choice(defects) if rng.random() < 0.2 else {})


def _random_message_value(rng: random.Random, fields: dict) -> bytes | None:
    schema_mismatches = [
        {"amount": "12"},
        {"amount": 7},
        {"is_suspicious": 1},
        {"merchant_id": 42},
    ]
    schema_mismatches += [
        {"amount": {"status": "x"}},
        {"Amount": 1.5},
        {"trace": [1, None]},
    ]
    fields = _inject_defect(rng, fields) | (
        rng.choice(schema_mismatches) if rng.random() < 0.1 else {}
    )
    value = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
    malformed = [
        None,
        b"",
        b"{}",
        b"null",
        b"[" + value + b"]",
        b"\xff\xfe",
        value[:-1],
        value[:40],
    ]
    return rng.choice(malformed) if rng.random() < 0.05 else value


def _generate_messages(rng: random.Random, count: int) -> list[dict]:
    messages, offset = [], 2**33
    for _ in range(count):
        day = datetime(2025, 7, rng.choice([1, 2, 3, 4, 5, 7, 8, 9]))
        received_at = day + timedelta(minutes=5 * rng.randrange(12))
        event_lag = timedelta(minutes=rng.choice([0, 0, 30, 60, -60, 65, 2880]))
        fields = _random_record(rng, received_at - event_lag)
        # Deduplication is only guaranteed for messages close in time, so vary amounts across distant days.
        fields["amount"] += day.day // 3
        value = _random_message_value(rng, fields)
        for delay in rng.choice([[0], [0], [0], [0, 0], [0, 20]]):
            offset += rng.choice([1, 1, 1, 5])
            partition = _pick_skewed_key(rng, 0, len(messages) // 400)
            position = {"msg_partition": partition, "msg_offset": offset}
            msg_time = received_at + timedelta(hours=delay)
            messages.append(
                position | {"msg_time": msg_time, "msg_key": None, "msg_value": value}
            )
    return messages


def _generate_repair_attempts(rng: random.Random, messages: list[dict]) -> list[tuple]:
    """Generate repair attempts for random messages, rejected or not, with many tied timestamps."""
    repairs = [
        (
            message["msg_partition"],
            message["msg_offset"],
            attempt_num,
            datetime(2025, 7, rng.choice([12, 13])),
            _random_message_value(rng, _random_record(rng, message["msg_time"])),
        )
        for attempt_num, message in enumerate(rng.choices(messages, k=len(messages)))
    ]
    return repairs + repairs[:200]


def write(data_dir, seed: int = 1) -> str:
    rng = random.Random(seed)
    raw_rows = _generate_raw_rows(rng, 2000)
    raw_rows += _generate_payment_series(
        rng, [timedelta(days) for days in (0, 25, 26, 30, 30, 35, 36)], ["completed"]
    )
    raw_rows += _generate_payment_series(
        rng, [timedelta(seconds=gap) for gap in (0, 120, 120.000001)], ["completed"]
    )
    retry_gaps = [timedelta(seconds=gap) for gap in (0, 600, 600, 600.000001)]
    raw_rows += _generate_payment_series(
        rng, retry_gaps, ["failed"] * 4 + ["completed"]
    )
    prior_rows = [
        row | {"link_hash_key": row["transaction_hash_key"]} | rng.choice(overrides)
        for row in rng.sample(raw_rows, 200) + _generate_raw_rows(rng, 100)
        for overrides in [
            [{}, {}, {"record_source": "older"}, {"customer_hash_key": md5("gone")}]
        ]
    ]
    for row in prior_rows:
        hashdiff_input = "".join(row[name] or "" for name in PII_COLUMNS)
        row["hashdiff"] = md5(rng.choice([hashdiff_input] * 9 + ["stale"]))
    chargebacks = [
        (
            chargeback_id,
            rng.choice([f"T{rng.randrange(1600)}"] * 9 + ["T-hot", None]),
            "fraud" if chargeback_id < 6 else rng.choice(["Fraud", "faulty", None]),
            rng.choice(DAYS),
        )
        for chargeback_id in range(150)
    ]
    rates = [
        (
            date(2025, 1, 7) + timedelta(days=rng.randrange(0, 170, 13)),
            rng.choice(["USD", "GBP", "EUR"]),
            rng.choice([0.9, 1.1, 1.25, None]),
            rng.choice(DAYS[:2]),
        )
        for _ in range(80)
    ]
    messages = _generate_messages(rng, 1200)
    return write_datasets(
        data_dir,
        raw_transactions=raw_rows,
        topic_messages=messages,
        unsent_transactions=[
            _inject_defect(rng, row)
            for row in raw_rows[:100] + _generate_raw_rows(rng, 200)
        ],
        prior_hub_customer=prior_rows[:150],
        prior_link_transaction=prior_rows,
        prior_sat_customer_info=prior_rows[100:],
        chargebacks=chargebacks + chargebacks[:10],
        erasure_requests=[
            (request_id, customer_id, DAYS[0])
            for request_id, customer_id in enumerate(
                ["c0 ", "C0", "Ç1", "nobody", "", None]
            )
        ],
        fx_rates=rates,
        message_repairs=_generate_repair_attempts(rng, messages),
    )
