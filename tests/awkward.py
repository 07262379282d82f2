"""Synthetic edge-case test data: duplicate keys, nulls in every column, ties, boundary values and malformed text.

Values are sampled from small pools so that collisions of every kind occur.
"""

import csv
import io
import math
import os
import random
from datetime import timedelta
from pathlib import Path

from cartlake.sources.catalog import DECLARED_TYPES, SOURCES
from tests.tables import ts, read_export_rows, write_exports

# The last two sort in opposite order by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [None, "", " ", "NaN", "\uff5e", "\U0001f600"]
AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -7.5,
    0.125,
    -0.125,
    2.0,
    10.0,
    50.0,
    50.25,
    1000.0,
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "NaN",
    "soon",
    "2023-02-30",
    "31/12/2024 10:00",
    "2024-11-01 24:00:00",
    "202411",
    "2024",
    "2024-11",
    "2024-11-05",
    " 2024-11-05 00:00:00\t",
    "2024-11-05T00:30",
    "2024-11-05 01:00:00.000001",
    "2024-11-08 00:00:00",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2024-12-01T01:00:00+03:00",
    "2024-11-30T23:59:59.9999999Z",
    "2023-11-30 21:00:00-03:00",
    "2024-09-30 23:59:59",
    "2024-10-01",
    "2024-12-31 23:59:59",
    "2024-02-29 12:00",
]
STATUSES = [
    None,
    "created",
    "approved",
    "shipped",
    "delivered",
    " DELIVERED ",
    "Canceled",
    "unavailable",
]
STATES = [None, "", "AA", "AA", "aa", "AA ", "BB", "CC"]
CITIES = [
    None,
    "",
    " \t",
    "São Luís",
    "sao luis",
    "SA\u0303O  LUI\u0301S ",
    "são\tluís",
    "sao luiz",
    "Ølby",
]
CATEGORIES = [None, "", "toys", "toys", "Toys", "tools", "books", "it's"]
REVIEW_TEXTS = [
    None,
    "",
    "!? 42",
    "Ótimo produto",
    "O\u0301TIMO, ótimo\nproduto!",
    "ruim \U0001f620 ruim",
    "não_chegou",
]
ZIP_COORDINATES = {
    "00001": (10.0, 179.99),
    "00002": (10.02, -179.98),
    "00003": (89.99, 20.0),
    "00004": (89.97, -150.0),
    "1": (0.0, 0.3),
    "00005": (-10.0, 0.0),
    "00006": (10.0, 179.99),
}
CSV_CELLS = [
    "",
    "NA",
    "null",
    "#N/A N/A",
    " NA",
    "na",
    "007",
    "a,b",
    'say "hi"',
    '"',
    "x\ny",
    "x\r\ny",
    "c:\\",
    " é ",
]
CSV_AMOUNTS = [
    "",
    "nan",
    "1",
    " -2.50 ",
    "+.5",
    "3.",
    "1e2",
    "12,50",
    "free",
    " ",
    "1d",
    "Infinity",
    "0x1",
    "1\n",
    "٣",
]


def write_edge_case_exports(output_dir: Path, seed: int = 0) -> str:
    """Write the smallest sample exports with the edge-case rows appended."""
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = {
        name: read_export_rows(base_dir, name) + rows
        for name, rows in generate_edge_case_rows(seed).items()
    }
    return write_exports(output_dir, **tables)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    order_ids, product_ids, customer_ids, seller_ids = (
        EDGE_CASE_IDS + [f"{prefix}{i}" for i in range(count)]
        for prefix, count in (("o", 40), ("p", 12), ("c", 16), ("s", 5))
    )
    zip_prefixes = [None, "99999x", *ZIP_COORDINATES]
    payment_values = AMOUNTS + [4.0, 10.0, 12.5, 30.0] * 12
    hour_offsets = [0, 0, 0.5, 1, 71, 72, 73, 119, 120, 121, 240, 241, 360, 624, 700]
    timestamps = [None, ts("2024-03-10 02:30"), ts("2024-11-08 00:00:00.000001")]
    timestamps += [
        ts("2024-11-05") + timedelta(hours=offset) for offset in hour_offsets
    ]

    def sample_rows(count: int, *pools: list) -> list[tuple]:
        rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
        return rows + rng.sample(rows, count // 8) + [(None,) * len(pools)]

    payment_types = [
        None,
        "",
        "card",
        "card",
        " CARD ",
        "voucher",
        "transfer",
        "bank_slip",
        "crypto",
    ]
    payments = sample_rows(
        70,
        order_ids,
        [None, 1, 2],
        payment_types,
        [None, 0, 1, 6],
        payment_values,
        timestamps,
        timestamps,
    )
    change_types = [None, "UPSERT", "delete", *["upsert"] * 5]
    changes = sample_rows(
        160,
        order_ids[:24] + ["new"],
        change_types,
        customer_ids,
        STATUSES[:5],
        TIMESTAMP_STRINGS,
        timestamps,
    )
    changes = [
        (change_id, *change, rng.choice(timestamps[1:]))
        for change_id, change in enumerate(changes)
    ]
    invalid_coords = [
        (None, 5.0),
        (math.nan, 5.0),
        (5.0, math.inf),
        (0.0, -0.0),
        (90.5, 1.0),
        (1.0, -180.5),
    ]
    return {
        "shop_orders": sample_rows(
            70, order_ids, customer_ids, STATUSES, *[TIMESTAMP_STRINGS] * 4
        ),
        "order_items": sample_rows(
            160,
            order_ids + ["new"],
            [None, 1, 2, 3],
            product_ids,
            seller_ids,
            TIMESTAMP_STRINGS,
            AMOUNTS,
            AMOUNTS,
        ),
        "order_payments": payments
        + [(*row[:-1], ts("2025-01-20")) for row in payments[:10]],
        "products": sample_rows(24, product_ids, CATEGORIES, *[AMOUNTS] * 4),
        "customers": sample_rows(34, customer_ids, zip_prefixes, CITIES, STATES),
        "sellers": sample_rows(12, seller_ids, zip_prefixes, CITIES, STATES),
        "order_reviews": sample_rows(
            90,
            [None, "r1", "r2"],
            order_ids,
            [None, 0, 1, 2, 3, 4, 5, 6],
            REVIEW_TEXTS,
            TIMESTAMP_STRINGS,
        ),
        "geolocation": [(prefix, *coords) for prefix, coords in ZIP_COORDINATES.items()]
        * 2
        + [(prefix, *coords) for prefix in zip_prefixes for coords in invalid_coords]
        + [
            ("1", -0.0, 0.3),
            ("1", 0.2, 0.1),
            ("00005", -90.0, 180.0),
            ("00005", -10.5, 0.0),
        ],
        "category_translation": sample_rows(10, CATEGORIES, [None, "a", "B", ""]),
        "order_changes": changes + changes[:20],
        "csv_uploads": _generate_uploads(rng),
    }


def _generate_uploads(rng: random.Random) -> list[tuple]:
    files = [
        (name, "order_id\no1\n")
        for name in ("a/Orders.csv", "a/orders.csv/x", "a/myorders.csv", "orders_csv")
    ]
    files += [
        (f"empty{n}/orders.csv", text)
        for n, text in enumerate(["", "\ufeff", "\n\r\n", "order_id", '""\n""\n'])
    ]
    files.append(
        (
            "wide/products.csv",
            "product_id,note\n" + 'p1,"' + 'x""\n' * 20_000 + '"\np2' + "," * 20_000,
        )
    )
    for folder in ("", "a/", "a/b/", "a/", "it's a/"):
        files += [
            (f"{folder}{source.name}.csv", _generate_csv_file(rng, source.columns))
            for source in SOURCES
        ]
    arrival_times = [
        ts("2025-01-01") + timedelta(days=rng.randrange(30)) for _ in files
    ]
    return [
        (upload_id, name, arrival_times[upload_id], content)
        for upload_id, (name, content) in enumerate(files)
    ]


def _generate_csv_file(rng: random.Random, columns: tuple[str, ...]) -> str:
    header = [name if rng.random() < 0.9 else f" {name}" for name in columns]
    header += rng.sample(
        [name for name in ("note", "a,b", "Price", "price", "") if name not in columns],
        2,
    )
    rng.shuffle(header)

    def generate_field(name: str) -> str:
        if DECLARED_TYPES.get(name) == "double":
            return rng.choice(CSV_AMOUNTS)
        return (
            f"{name[0]}{rng.randrange(25)}"
            if name.endswith("_id") and rng.random() < 0.8
            else rng.choice(CSV_CELLS)
        )

    buffer = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_terminator,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows([[]] * rng.randrange(2) + [header])
    for _ in range(16):
        n_fields = len(header) + rng.choice([0] * 10 + [1, -1, -len(header)])
        writer.writerow(
            [generate_field(name) for name in [*header, "surplus"][:n_fields]]
        )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_terminator])
    )
