"""A small synthetic dataset with a high density of edge cases."""

from datetime import datetime, timedelta
from random import Random

from tests.tables import change, label_rows, product, registration, txn

MAX_AMOUNT = "9999999999999999.99"

# Covers labels that are named Other, contain a quote or a comma, or have no sales.
PLATFORMS = {
    "shop-b": "partner's, all",
    "app": "app",
    "shop-a": "partner's, all",
    "kiosk": "Other",
    "fax": "Über-fax",
}
CATEGORIES = {"gsm": "phones", "games": "games", "sim": "phones", "unsold": "unsold"}

_MARKETPLACES = [
    "app",
    "app",
    "shop-a",
    "shop-b",
    "kiosk",
    "App",
    "app ",
    "",
    None,
    "café" * 200,
]
_EDGE_CASE_STATUSES = ["PENDING", " success ", "ſuccess", "SUCCESS\n", None]
_STATUSES = ["SUCCESS"] * 14 + ["FAILED"] * 5 + _EDGE_CASE_STATUSES
_PRICES = [None, 0, "-35.10", "0.01", 10, 10, 10, "99.99", 250, 250, "1234.56"]
_EDGE_CASE_CUSTOMER_IDS = ["", " ", "C1", "c1 ", "é", "\U0001f600", "\uffff", "x" * 300]
_MONTHS_WITHOUT_SALES = {(2024, 6), (2025, 7), (2025, 8)}
_BOUNDARY_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 31),
    datetime(2025, 1, 31, 12),
    datetime(2025, 3, 30),
    datetime(2026, 1, 1),
    datetime(2026, 3, 1),
    datetime(2026, 3, 30),
    datetime(2026, 4, 1),
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(1),
    timedelta(30),
    timedelta(90),
]
_ONE_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    customers = [f"c{i}" for i in range(150)] + _EDGE_CASE_CUSTOMER_IDS
    txns = _generate_transactions(rng, customers)
    return {
        "txns": txns,
        "registrations": _generate_registrations(
            rng, [*customers[20:], *(f"n{n}" for n in range(60))]
        ),
        "products": _generate_products(rng),
        "platform_map": label_rows(PLATFORMS),
        "category_map": label_rows(CATEGORIES),
        "txn_status_changes": _generate_status_changes(rng, txns),
    }


def _random_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.3:
        offset = rng.choice(_TIME_OFFSETS) * rng.choice(
            [-1, 1]
        ) + _ONE_MICROSECOND * rng.randint(-1, 1)
        return rng.choice(_BOUNDARY_TIMESTAMPS) + offset
    return datetime(2023, 9, 1) + timedelta(hours=rng.randrange(24 * 1000))


def _random_delay(rng: Random) -> timedelta:
    return timedelta(days=rng.choice([0, 0, 0, 0, 3, 45, 400, -2]))


def _generate_transactions(rng: Random, customers: list[str]) -> list[dict]:
    rows = []
    while len(rows) < 1500:
        event_time = _random_timestamp(rng)
        if (event_time.year, event_time.month) in _MONTHS_WITHOUT_SALES:
            continue
        row = txn(
            "walk-in" if rng.random() < 1 / 3 else rng.choice(customers),
            event_time,
            rng.choice(_PRICES),
            txn_id=rng.randrange(1300),
            status=rng.choice(_STATUSES),
            fees=rng.choice([None, 0, "2.50", "-1"]),
            donation_amount=rng.choice([None, 0, 5]),
            marketplace_name=rng.choice(_MARKETPLACES),
            variant_id=rng.choice([None, *range(40)]),
            loaded_at=event_time + _random_delay(rng),
        )
        n_duplicates = rng.choice([0] * 10 + [1, 3])
        rows += [
            row,
            *(
                {**row, "loaded_at": event_time + _random_delay(rng)}
                for _ in range(n_duplicates)
            ),
        ]
    return [
        *rows,
        txn(
            "whale",
            datetime(2024, 9, 9),
            MAX_AMOUNT,
            fees=MAX_AMOUNT,
            donation_amount=MAX_AMOUNT,
            txn_id=2000,
        ),
        txn("whale", datetime(2024, 10, 9), "-" + MAX_AMOUNT, txn_id=2001),
        txn("freebie", datetime(2025, 8, 9), None, txn_id=2002),
    ]


def _generate_registrations(rng: Random, customers: list[str]) -> list[dict]:
    rows = []
    for customer in [*customers, *rng.choices(customers, k=40), *["walk-in"] * 60]:
        event_time = (
            datetime(1970, 1, 1) if rng.random() < 0.02 else _random_timestamp(rng)
        )
        phone, device = (
            rng.choice([None, "", f"t{rng.randrange(70)}"]) for _ in range(2)
        )
        rows.append(
            registration(
                customer,
                event_time,
                phone_hash=phone,
                device_id=device,
                loaded_at=event_time + _random_delay(rng),
            )
        )
    return rows + rows[::25]


def _generate_products(rng: Random) -> list[dict]:
    categories = ["gsm", "games", "games", "sim", "Games", "concerts", "", None]
    variants = [*range(35), *rng.choices(range(35), k=15)]
    names = [None, "gold 5"]
    return [product(v, rng.choice(categories), rng.choice(names)) for v in variants]


def _generate_status_changes(rng: Random, txns: list[dict]) -> list[dict]:
    rows = [
        change(
            change_id,
            rng.choice(txns)["txn_id"] if change_id % 20 else -change_id,
            rng.choice(["SUCCESS", "REFUNDED", "FAILED"]),
            rng.choice(_BOUNDARY_TIMESTAMPS[:3]),
        )
        for change_id in range(1, 600)
    ]
    return rows + rows[::19]
