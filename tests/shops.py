"""Shop datasets for tests. All names, emails, phone numbers and invalid values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from storemetrics.sources import tables

FEEDS = (
    tables.VIEW_FEED,
    tables.BASKET_FEED,
    tables.CUSTOMER_FEED,
    tables.PRODUCT_FEED,
)
TABLES = {
    table.name: table
    for table in (*tables.DIMENSIONS, *tables.FACTS, *FEEDS, tables.ALERT_RULES)
}


def june(day: int, time: str | None = None) -> date | datetime:
    """Return a date in June 2025, or a timestamp if `time` is given. June 9 is a Monday."""
    return (
        datetime.fromisoformat(f"2025-06-{day:02} {time}")
        if time
        else date(2025, 6, day)
    )


def append_parquet_files(data_dir, **rows_by_table) -> None:
    """Append one Parquet file to each named table, atomically so a running stream never reads a partial file."""
    for name, rows in rows_by_table.items():
        schema = to_arrow_schema(TABLES[name].schema)
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(exist_ok=True)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), path / "_incoming")
        (path / "_incoming").rename(path / f"{uuid4().hex}.parquet")


def write_shop(data_dir, **rows_by_table) -> str:
    """Write a shop dataset to `data_dir` and return its path. Unspecified tables are written empty."""
    append_parquet_files(data_dir, **dict.fromkeys(TABLES, ()) | rows_by_table)
    return str(data_dir)


def small_shop_tables() -> dict[str, list]:
    """Return a dataset small enough to calculate every metric by hand."""
    cities = ["Москва", "Москва", "Казань", "Новосибирск", "Екатеринбург"]
    return {
        "customers": [
            (n, f"Customer {n}", f"c{n}@example.com", f"00{n}", city)
            for n, city in enumerate(cities, 1)
        ],
        "brands": [(1, "Alpha"), (2, "Beta")],
        "categories": [(1, "Audio"), (2, "Cables")],
        "products": [
            (1, "Alpha Audio One", 1, 1, Decimal("1000.00")),
            (2, "Beta Cables Two", 2, 2, Decimal("2500.50")),
            (3, "Unlabelled", None, None, Decimal("150000.00")),
        ],
        "product_views": [
            (1, 1, 1, june(2, "10:00")),
            (2, 3, 2, june(5, "09:00")),
            (3, 2, 1, june(8, "23:59:59")),
            (4, 1, 1, june(9, "00:00")),
            (5, 1, 2, june(9, "12:00")),
            (6, 2, 1, june(9, "13:00")),
            (7, None, 2, june(9, "14:00")),
            (8, 4, 3, june(15, "23:59:59")),
        ],
        "shop_orders": [
            (1, 1, june(9, "08:00")),
            (2, 3, june(11, "09:00")),
            (3, 2, june(11, "10:00")),
            (4, None, june(13, "11:00")),
        ],
        "order_items": [
            (1, 1, 1, 2, Decimal("900.00")),
            (2, 1, 2, 1, Decimal("2500.50")),
            (3, 2, 3, 1, Decimal("150000.00")),
            (4, 4, 1, 1, Decimal("1000.00")),
        ],
    }


def edge_case_shop_tables(seed: int = 1) -> dict[str, list]:
    """Generate schema-valid edge cases: extreme IDs and amounts, nulls, orphaned rows, ties and duplicates.

    The dates include 2025-03-09, when daylight saving time starts in many American time zones.
    """
    rng = random.Random(seed)
    choice = rng.choice
    customer_ids = [-(2**62), -1, 0, *range(3, 40), 2**62]
    product_ids = [-7, 0, *range(9, 19), 2**40]
    order_ids = [n * 2**33 - 5 for n in range(-3, 117)]
    cities = [
        "Ольм",
        "Ольм",
        "Ольм",
        "ольм",
        "Ольм ",
        "",
        "a/b",
        "D'Or",
        "É",
        "É",
        "😀",
        "￮",
    ]
    prices = [
        Decimal(text)
        for text in ("0.00", "0.01", "19.99", "19.99", "1250.50", "99999999.99")
    ]
    quantities = [1, 1, 1, 1, 1, 1, 3, 3, 2**31 - 1, 2**31 - 1, 0, -1]
    time_offsets_us = [
        0,
        0,
        1,
        1_800 * 10**6,
        3_600 * 10**6 - 1,
        9_000 * 10**6,
        43_200 * 10**6,
        86_400 * 10**6 - 1,
    ]

    def sample_timestamp(day_offsets):
        return datetime(2025, 2, 12) + timedelta(
            choice(day_offsets), microseconds=choice(time_offsets_us)
        )

    def sample_customer_id():
        return choice([3, 3, 4, None, 404, *rng.sample(customer_ids, 4)])

    def sample_product_id():
        return choice([9, 9, None, 404, *rng.sample(product_ids, 8)])

    def generate_feed_fields(key, load_day):
        """Return the common feed fields and a validity flag. Every third batch is valid, but may span other dates."""
        is_valid = load_day % 3 == 0
        event_time = sample_timestamp(
            [load_day] * 8 + [load_day + 1, load_day - 1, load_day - 9, -9_000, 9_000]
        )
        customer_id = (
            choice([None, *customer_ids]) if is_valid else sample_customer_id()
        )
        return (
            key,
            date(2025, 2, 12) + timedelta(load_day),
            customer_id,
            choice([event_time] * 9 + [event_time if is_valid else None]),
            is_valid,
        )

    def generate_view_row(key):
        *leading_fields, event_time, is_valid = generate_feed_fields(
            key, choice(load_days)
        )
        return (
            *leading_fields,
            choice(product_ids) if is_valid else sample_product_id(),
            event_time,
        )

    def generate_basket_row(key):
        *basket_fields, is_valid = generate_feed_fields(key, choice(load_days))
        invalid_items = (
            [] if is_valid else [None, (None, 1), (404, 1), (9, None), (9, 0), (9, -2)]
        )
        items = [
            (choice(product_ids), choice([1, 2])) for _ in range(30)
        ] + invalid_items
        return *basket_fields, choice(
            [None, [], *(rng.sample(items, n) for n in (1, 2, 3, 4))]
        )

    history_days = [0, 1, 2, 4, 11, 12, 25, 25, 26, 32, 32, 32, 39, 46, 46, 54]
    load_days = [53, 54, 55, 57, 60, 61, 68]
    orders = [
        (n, sample_customer_id(), sample_timestamp(history_days[1:])) for n in order_ids
    ]
    order_items = [
        (choice([None, 404, *order_ids[:90]]), sample_product_id(), choice(quantities))
        for _ in range(420)
    ]
    for n, original in enumerate([*orders[:6], *orders[:2], orders[-1]], 1):
        orders.append((n, *original[1:]))
        order_items += [
            (n, *item[1:]) for item in reversed(order_items) if item[0] == original[0]
        ][n == 6 :]
    view_feed = [generate_view_row(key * 2**35) for key in range(-20, 130)]
    basket_feed = [generate_basket_row(f"{choice('bБ😀')}-{key}") for key in range(70)]
    emails = [
        f"{' ' * (n % 2)}{'Uu'[n % 3 > 0]}{n // 3}@example.com"
        for n in range(len(customer_ids))
    ]
    names = [
        "Ольм",
        "Ольм",
        "Alpha",
        "alpha",
        "Alpha ",
        "New",
        "",
        "😀" * 100,
        "😀" * 101,
        "x" * 70,
        None,
    ]
    raw_prices = [
        "-5",
        "0",
        "1000.005",
        "1000.015",
        "2500.1251",
        "99999999.9949",
        "99999999.995",
        "-1e9",
    ]
    rows_by_table = {
        "brands": [(-1, "Alpha"), (2**50, "Ольм"), (3, "unused")],
        "categories": [(0, "Ольм"), (7, "alpha"), (8, "")],
        "customers": [
            (
                n,
                "Имя 😀 ",
                email,
                choice(["", "-", "000", *(f"+1 ({rng.randrange(40)})" for _ in "abc")]),
                choice(cities),
            )
            for n, email in zip(customer_ids, emails)
        ],
        "products": [
            (
                n,
                choice(["Lamp", "ЛАМПА x", ""]),
                choice([0, 7, 8, None, 404]),
                choice([-1, 2**50, None, 404]),
                choice(prices),
            )
            for n in product_ids
        ],
        "product_views": [
            (
                n * 2**34,
                sample_customer_id(),
                sample_product_id(),
                sample_timestamp(history_days),
            )
            for n in range(-50, 850)
        ]
        + [
            (1, None, None, datetime(2025, 2, 9)),
            (2, None, 404, datetime(2025, 4, 14)),
        ],
        "shop_orders": orders,
        "order_items": [
            (n * 2**32, *item, choice(prices)) for n, item in enumerate(order_items, -9)
        ],
        "view_feed": view_feed + view_feed[:15] + view_feed[:1] * 60,
        "basket_feed": basket_feed + basket_feed[:15],
        "customer_feed": [
            (
                n,
                choice(["Имя 😀 ", *names]),
                choice([*emails[:4], *names]),
                choice(["", "1" * 20, "1" * 21]),
                choice(cities),
            )
            for n in range(-5, 75)
        ],
        "product_feed": [
            (
                n,
                choice(names),
                choice(names),
                choice(["éCLAIR pro", "2X", *names]),
                choice([None, *map(Decimal, raw_prices)]),
            )
            for n in range(-5, 95)
        ],
        "alert_rules": [
            (9, "a", "DAU", "dau", Decimal(20), 0, "{value} and {value}: $1 \\ 100%"),
            (-1, "a", "DAU", "dau", Decimal(20), -3, "no figure"),
            (2, None, None, "conversion_pct", Decimal("14.5"), 9, None),
            (3, None, "Revenue", "revenue", Decimal("1e27"), 4, ""),
            (4, "A", "Revenue", "revenue", Decimal("1e18"), None, "{value}"),
            (5, "a", "Orders", "orders", None, 0, "{value}"),
            (6, "a", "DAU", "DAU", Decimal(99), 0, "{value}"),
            (7, "a", "DAU", None, Decimal(99), 0, "{value}"),
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}
