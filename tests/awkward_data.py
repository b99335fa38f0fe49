"""A small synthetic dataset of edge cases for the tests.

Covers empty strings and nulls, NaN, ids that differ only by case or whitespace, ids whose UTF-16 and code-point sort
orders differ, tied scores, skew (a hot user, a hot product and a heavily duplicated row), sequence numbers beyond
32 bits, and timestamps in the daylight saving gap.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank import schemas
from shelfrank.sources.tables import table_path

START = datetime(2026, 3, 8, 2, 30)
USERS = [
    "17",
    "0017",
    "U020",
    "u020",
    "U020 ",
    "",
    "NA",
    "é",
    *(f"U{number}" for number in range(22)),
]
PRODUCTS = ["9", "10", "P1 ", "p1", "", "null", "\uff5e", "\U0001f600", "api-1"]
PRODUCTS += [f"P{number}" for number in range(31)]
RATINGS = [
    *"1234455",
    "4.0",
    " 4",
    "+5",
    "45e-1",
    ".5",
    "3.",
    "0",
    "-1",
    "10",
    "4d",
    "NaN",
    "1e999",
    "4\n",
    "",
    None,
]
TIMES = ["2026-03-08 02:30:00", "2025-12-31 23:59:59", "2026-03-09 00:00:00"] * 6 + [
    "2026-02-30 00:00:00",
    "2026-03-08",
    "2026-3-8 2:30:00",
    "2026-03-08T02:30:00",
    "2026-03-08 02:30:00 ",
    "",
    None,
]
TEXTS = ["plain"] * 12 + [
    'say "hi"',
    '"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "back\\",
    '\\"',
    " pad ",
    "#",
    "",
    "猫",
    None,
]
CATEGORIES = ["Books", "books", "Books ", "Unknown", "", "\uff5e", "\U0001f600", None]
NUMBERS = ["1", "2.5", "4.75", " 3", "5", "2e0"] * 3 + [
    "0",
    "-2",
    "99.5",
    "NaN",
    "on request",
    "",
    None,
]


def make_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        return START + timedelta(
            days=pick([-9, -3, -1, 0, 0, 1]), minutes=rng.randrange(20)
        )

    def pick_skewed(values: list[str]) -> str | None:
        return values[-1] if rng.random() < 1 / 3 else pick([*values, None])

    def random_factors() -> list[float]:
        return [pick([0.0, 0.0, 0.5, 1.0, 1.25]) for _ in range(3)]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return [*rows, *rows[::7]]

    interactions = [
        (
            pick_skewed(USERS),
            pick_skewed(PRODUCTS),
            pick(RATINGS),
            pick(TIMES),
            pick([*"010101", "yes", None]),
            pick(TEXTS),
        )
        for _ in range(500)
    ]
    interactions += (
        [interactions[0]] * 150
        + interactions[:20]
        + [("U1", product, "3", TIMES[0], "1", "s") for product in PRODUCTS]
    )
    product_ids = [*PRODUCTS, "unrated", None]
    products = [
        (pick(product_ids), pick(TEXTS), pick(CATEGORIES), *rng.sample(NUMBERS, 2))
        for _ in range(45)
    ]
    requests = [
        (
            random_timestamp(),
            pick([*USERS, "nobody"]),
            pick([None, -1, 0, 1, 3, 2**31 - 1]),
        )
        for _ in range(60)
    ]
    labels = ["v1", "v2", "v3", "v0", "V1", "latest", "LATEST", "", None]
    lookups = [
        (
            random_timestamp(),
            pick_skewed(USERS) or "nobody",
            pick_skewed(PRODUCTS) or "nothing",
            pick(labels),
        )
        for _ in range(120)
    ]
    titles = ["Café", '"Quoted" title', '"open', " pad ", "a,b\\", "#1", "", None]
    return {
        "raw_interactions": _numbered(
            rng, [(*row, random_timestamp()) for row in interactions]
        ),
        "raw_products": _numbered(rng, [*products, *products[:4]]),
        "source_files": [
            ("a.csv", "interactions", "user_id,rating\nU1,4\n"),
            ("b.json", "products", "[{}]"),
        ],
        "raw_ratings": _numbered(
            rng,
            [
                *(_make_film_rating(rng) for _ in range(200)),
                (None,) * 4,
                (1, 99, math.nan, 0),
            ],
        ),
        "raw_films": [
            (
                movie_id,
                *(pick(titles) for _ in range(4)),
                *(pick([0] * 12 + [1, 2, None]) for _ in schemas.GENRES),
            )
            for movie_id in (-21, 2**40, 99, *range(12))
        ],
        "api_responses": _numbered(rng, _make_responses(rng)),
        "feed_snapshots": _numbered(rng, _make_snapshots(rng)),
        "model_users": [
            (user, random_factors()) for user in [*USERS[:-6], USERS[-1], "idle"]
        ],
        "model_products": [
            (product, random_factors()) for product in [*PRODUCTS[:-6], PRODUCTS[-1]]
        ],
        "recommend_requests": add_duplicates(_numbered(rng, requests)),
        "feature_saves": [
            (save_no, label, START + timedelta(days=days))
            for save_no, label, days in [
                (4, "v1", -2),
                (1, "v1", -5),
                (2, "v3", -20),
                (3, "v2", 0),
            ]
        ],
        "feature_requests": add_duplicates(_numbered(rng, lookups)),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables to ``data_dir`` and return its path."""
    for table_name, rows in tables.items():
        write_part(Path(table_path(str(data_dir), table_name)), table_name, rows)
    return str(data_dir)


def write_part(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the input table ``table_name``."""
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def _numbered(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend a unique random sequence number to each row, independent of the physical row order."""
    return [
        (row_seq, *row)
        for row_seq, row in zip(rng.sample(range(1, 2**45), len(rows)), rows)
    ]


def _make_film_rating(rng: random.Random) -> tuple:
    return (
        rng.choice([*range(9), 2**40, None]),
        rng.choice([3, 3, 3, 3, *range(2, 15), None]),
        rng.choice([1.0, 2.0, 3.5, 4.0, 5.0, 7.0, math.nan, None]),
        rng.choice([-1, 0, 1_772_937_000, 2**33, None]),
    )


def _make_responses(rng: random.Random) -> list[tuple]:
    def make_product() -> dict:
        defaults = {
            "id": rng.randrange(2**62),
            "title": "Wok é",
            "category": "pans",
            "price": 9.5,
            "rating": 4.25,
        }
        overrides = [{}] * 12 + [
            {"id": None},
            {"price": "7.5"},
            {"price": "free"},
            {"rating": 6},
            {"stock": {"id": 1}},
        ]
        return defaults | rng.choice(overrides)

    def make_payload() -> str:
        products = [make_product() for _ in range(rng.randint(1, 3))]
        return json.dumps({"total": 3, "products": products * rng.choice([1, 1, 1, 2])})

    def make_response() -> tuple:
        bodies = [make_payload()[:-9], make_payload() + " x", "", "<html>", "[]", "{}"]
        bodies += ['{"products": []}', '{"products": {"id": 1}}', None]
        bodies += [
            '{"products": [1]}',
            '{"products": [{"id": 1}]}',
            make_payload().replace('"title"', '"Title"'),
        ]
        return rng.choice(
            [
                (200, make_payload()),
                (204, make_payload()),
                (503, make_payload()),
                (None, None),
                *[(200, rng.choice(bodies))] * 3,
            ]
        )

    return [
        (url, START + timedelta(hours=6 * poll), attempt, *make_response())
        for url in ("https://a.invalid/", "https://b.invalid/?q=a b", "")
        for poll in range(8)
        for attempt in rng.sample([1, 2, 3], rng.randint(1, 3))
    ]


def _make_snapshots(rng: random.Random) -> list[tuple]:
    rows = []
    for poll in range(7):
        file_name = (
            f"external_products_{START + timedelta(hours=6 * poll):%Y%m%dT%H%M%S}Z.json"
        )
        invalid_values = [None, math.nan, 0.0] if poll % 3 == 0 else []
        for product in rng.choices([*PRODUCTS[:10], *invalid_values[:1]], k=12):
            rows.append(
                (
                    file_name,
                    product,
                    rng.choice("aaab"),
                    "",
                    rng.choice([5.0] * 6 + [6.5, *invalid_values]),
                    4.0,
                )
            )
        rows = (
            rows
            if invalid_values
            else [
                row
                for index, row in enumerate(rows)
                if row[0] != file_name or row not in rows[:index]
            ]
        )
    return rows
