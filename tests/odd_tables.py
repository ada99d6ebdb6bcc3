"""Small synthetic test tables with many nulls, duplicates, ties and deliberately corrupted strings."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

_BAD_NUMBERS = [
    None,
    "",
    "N/A",
    "1,5",
    "1d",
    "NaN",
    "inf",
    "2.5",
    "-3",
    "0",
    " 4 ",
    "1e1",
    "3.0",
    "0.005",
    "٣",
    "1e30",
]
_BAD_DATES = [
    None,
    "",
    "2026-3-5",
    "2026-02-30",
    "2026",
    " 2026-01-05",
    "0000-01-01",
    "9999-12-31",
    "1500-06-01",
]
_BAD_IDS = [
    None,
    None,
    "",
    "cli0001",
    "PRD0001 ",
    "CRT00001\n",
    "NA",
    "é",
    "😀",
    "TRX0000001",
]
_NAMES = [
    "Ana Test",
    " ana\tTEST ",
    "Éa Test",
    "ÉA  TEST",
    'a, "b"\r\nc',
    "NA",
    "",
    " ",
    "x" * 3000,
]
_PRICES = ["1.00", "2.50", "2.5", "10.00", "999.95", "1000.00", "3000.00"]
# A cart that is valid except for its negative quantity.
_RETURN_LINE = [
    -9,
    "TRX000999",
    "2026-01-02",
    "CLI0020",
    "CRT00999",
    "PRD0001",
    "-2",
    "1",
    "-2",
    "-2",
    datetime(2026, 1, 2),
]


def _random_date(rng: Random, year: int) -> date:
    return date(year, 1, 1) + timedelta(
        days=rng.choice([0, 1, 1, 30, 31, 45, 120, 121, 364, 365])
    )


def _inject_faults(
    rng: Random, record: list, bad_values: list[list], rate: float
) -> list:
    return [
        rng.choice(bad) if rng.random() < rate else value
        for value, bad in zip(record, bad_values, strict=True)
    ]


def _with_duplicates(rng: Random, records: list) -> list:
    return records + rng.choices(records, k=len(records) // 6)


def _generate_clients(rng: Random) -> list:
    bad_values = [
        _BAD_IDS,
        [None],
        _BAD_NUMBERS + ["120", "121"],
        [None, "f"],
        _BAD_DATES,
        [None, "Active"],
    ]
    records = [
        [
            f"CLI{client_no:04}",
            rng.choice(_NAMES),
            rng.choice(["30", "30.0", "41"]),
            "F",
            "2020-01-01",
            "active",
        ]
        for client_no in [*range(1, 40), 2, 3, 4]
    ]
    return _with_duplicates(
        rng, [_inject_faults(rng, record, bad_values, 0.06) for record in records]
    )


def _generate_products(rng: Random, product_numbers: list[int]) -> list:
    records = [
        [
            f"PRD{product_no:04}",
            rng.choice(_NAMES),
            rng.choice(_PRICES),
            str(_random_date(rng, 2026)),
        ]
        for product_no in product_numbers
    ]
    records.append([None, "Item", "2.50", "2026-02-01"])
    bad_values = [_BAD_IDS, [None], _BAD_NUMBERS, _BAD_DATES]
    return _with_duplicates(
        rng, [_inject_faults(rng, record, bad_values, 0.08) for record in records]
    )


def _generate_lines(rng: Random) -> list:
    bad_values = [
        _BAD_IDS + ["TRX000150"],
        _BAD_DATES,
        _BAD_IDS + ["CLI0002"],
        _BAD_IDS,
        _BAD_IDS,
        *[_BAD_NUMBERS] * 4,
    ]
    price_errors = [0] * 12 + [Decimal("0.01"), Decimal("-0.02"), Decimal("0.04")]
    records = []
    for cart_no in range(40, 160):
        items = [
            (rng.randint(1, 3), Decimal(rng.choice(_PRICES)) + rng.choice(price_errors))
            for _ in range(rng.randint(1, 5))
        ]
        line_totals = [
            quantity * price + rng.choice(price_errors) for quantity, price in items
        ]
        cart_fields = [
            str(_random_date(rng, 2026)),
            f"CLI{rng.choice([1, rng.randint(1, 42)]):04}",
            f"CRT{cart_no:05}",
        ]
        cart_total = sum(line_totals) + rng.choice(price_errors)
        for (quantity, price), line_total in zip(items, line_totals, strict=True):
            ids = [
                f"TRX{len(records) + 150:06}",
                *cart_fields,
                f"PRD{rng.randint(1, 15):04}",
            ]
            records.append(
                _inject_faults(
                    rng,
                    [*ids, *map(str, (quantity, price, line_total, cart_total))],
                    bad_values,
                    0.03,
                )
            )
    records = _with_duplicates(rng, records)
    line_numbers = rng.sample(range(-5, 10 * len(records)), len(records))
    return [
        [
            line_no,
            *record,
            datetime.combine(_random_date(rng, 2026), datetime.min.time())
            + timedelta(minutes=rng.choice([0, 59, 60, 1439])),
        ]
        for line_no, record in zip(line_numbers, records, strict=True)
    ]


def _generate_published_tables(rng: Random) -> dict[str, list]:
    def random_price() -> Decimal:
        return Decimal(rng.choice([*_PRICES, "0", "0.01"]))

    statuses = ["active", "active", "inactive", "Active", "NA"]
    clients = [
        [
            f"CLI{n:04}",
            rng.choice(_NAMES),
            rng.choice([-1, 0, 30, 134]),
            rng.choice("FMX"),
            _random_date(rng, 2020),
            rng.choice(statuses),
        ]
        for n in range(1, 30)
    ]
    clients.append(["CLI0099", "Never Bought", 50, "F", date(2019, 1, 1), "pending"])
    currency_source_pairs = [("EUR", "INTERNE"), ("USD", "EXTERNE"), ("USD", "INTERNE")]
    products = [
        [
            f"PRD{n:04}",
            rng.choice(_NAMES),
            random_price(),
            currency,
            _random_date(rng, 2026),
            source,
        ]
        for n, (currency, source) in enumerate(
            rng.choices(currency_source_pairs, k=20), 2
        )
    ]
    carts = [
        [
            f"CRT{n:05}",
            _random_date(rng, 2025),
            random_price(),
            f"CLI{rng.choice([1, rng.randint(1, 32)]):04}",
        ]
        for n in range(1, 70)
    ]
    lines = [
        [
            f"TRX{n:06}",
            rng.randint(1, 3),
            random_price(),
            random_price(),
            f"CRT{rng.randint(3, 72):05}",
            f"PRD{rng.randint(1, 18):04}",
        ]
        for n in range(1, 260)
    ]
    bad_values = [
        [None, "PRD0002"],
        [None],
        [None, Decimal(-1), Decimal(100_001)],
        [None, "eur"],
        [None],
        [None, "AUTRE"],
    ]
    edited_products = _with_duplicates(
        rng, [_inject_faults(rng, product, bad_values, 0.2) for product in products]
    )
    return {
        "db_client": clients,
        "db_produit": products,
        "db_panier": carts,
        "db_ligne_panier": lines,
        "edited_produit": edited_products,
    }


def generate_dirty_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    return {
        "raw_client": _generate_clients(rng),
        "raw_product_csv": _generate_products(rng, [*range(1, 12), *[1, 2, 3] * 5]),
        "raw_product_xml": _generate_products(rng, [*range(10, 15), 1, 2, 14]),
        "raw_transactions": [*_generate_lines(rng), _RETURN_LINE],
        **_generate_published_tables(rng),
    }
