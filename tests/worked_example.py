"""A synthetic dataset small enough to calculate every report's expected output by hand.

Ann (C1) has two transactions: T1 moves from pending to completed while her name temporarily changes
to Anna, and T2 fails later. T3 is a large payment on Ann's account, first reported for "c1" and then
for Bob (C2), and is charged back as fraud. Cy (C3) has no links to the other customers.
"""

from datetime import datetime

from tests.support import md5, make_raw_row, write_datasets

SUNDAY, MONDAY, TUESDAY = (datetime(2025, 3, day) for day in (2, 3, 4))
NEXT_MONDAY = datetime(2025, 3, 10)
LONG_AGO = datetime(2024, 12, 1)

_T3 = {"transaction_id": "T3", "merchant_id": "M2", "amount": 6000.0}
_BOB = {
    "customer_id": "C2",
    "customer_name": "Bob",
    "customer_email": "bob@mail.example",
}
_CY = {
    "customer_id": "C3",
    "customer_name": "Cy",
    "customer_email": None,
    "account_id": None,
}

RAW_ROWS = [
    make_raw_row(SUNDAY, customer_name="Ann", status="pending"),
    make_raw_row(MONDAY, customer_name="Anna", event_timestamp="2025-03-02T22:00:00"),
    *[
        make_raw_row(
            TUESDAY,
            transaction_id="T2",
            customer_name="Ann",
            status="failed",
            amount=200.0,
        )
    ]
    * 2,
    make_raw_row(MONDAY, **_T3, customer_id="c1", customer_name="Ann"),
    make_raw_row(TUESDAY, **_T3, **_BOB, account_id="A2", merchant_name="Grand Shop"),
    make_raw_row(
        NEXT_MONDAY, transaction_id="T4", merchant_id="M3", amount=300.0, **_CY
    )
    | {"event_timestamp": None},
]


def _make_legacy_row(load_date: datetime, **overrides) -> dict:
    row = make_raw_row(
        load_date, record_source="older", customer_name="Old", **overrides
    )
    return row | {
        "link_hash_key": row["transaction_hash_key"],
        "hashdiff": md5("stale"),
    }


def write(data_dir) -> str:
    unmatched_rows = [
        _make_legacy_row(LONG_AGO, transaction_id="T9", customer_id="C9")
    ] * 2
    # The first row ties with Ann's first raw row on load_date; the second is newer than T2's raw rows.
    prior_rows = [
        _make_legacy_row(SUNDAY),
        _make_legacy_row(NEXT_MONDAY, transaction_id="T2"),
        *unmatched_rows,
    ]
    return write_datasets(
        data_dir,
        raw_transactions=RAW_ROWS,
        prior_hub_customer=prior_rows,
        prior_link_transaction=prior_rows,
        prior_sat_customer_info=prior_rows,
        chargebacks=[(1, "T3", "fraud", NEXT_MONDAY), (2, "T3", None, TUESDAY)],
    )
