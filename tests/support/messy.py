"""Generators for small input tables with a high rate of edge cases.

All data is synthetic, including the corrupt files and error pages. Counts are kept small so that
ties, zero sums and exact halves occur frequently.
"""

import csv
from datetime import date, datetime, timedelta
from io import StringIO
from itertools import count
from random import Random

from tests.support.builders import (
    FUEL_LABELS,
    Sheet,
    to_sheet_rows,
    fetch,
    month_at,
    build_sheet,
    build_workbook,
)

MARKETS = [
    "nz",
    "hk",
    "us",
    "uk",
    "north-isle",
    "big",
    "fuels",
    "no-bev",
    "all-bev",
    "young",
]
MAKES = [
    None,
    "",
    "Altamira",
    "ALTAMIRA",
    "Altamira ",
    "Altamora",
    "Altamoras",
    "Boreal, Inc.",
    'Cobalt "GT"',
    "two\r\nlines",
    "back\\slash",
    "100%2C %",
    "Škorpion",
    "电车",
    "Ａuto",
    "\U0001f697 Co",
    "Z" * 300,
]
FUELS = [
    None,
    "",
    "BEV",
    "BEV",
    "BEV",
    "bev",
    "Bev",
    "BEV ",
    "petrol",
    "Petrol",
    "PHEV",
    "date",
]
ALIASES = [
    ("Altamira", "Altamira"),
    ("Altamira", "Altamira"),
    ("ALTAMIRA", "Altamira"),
    ("ALTAMIRA", "Northern Group"),
    ("Boreal, Inc.", "Northern Group"),
    ('Cobalt "GT"', 'Cobalt, "the" maker'),
    ("电动车", "Dian"),
    ("Nowhere Motors", "Nowhere"),
]

_COUNTS = [None, 0, 0, 1, 1, 1, 2, 2, 3, 5, 8, -1, -2, 40]
_LABELS = [label for label, _ in FUEL_LABELS]
_UNMAPPED_LABELS = ["Steam", "Diesel ", "diesel", 'Gas "LPG"', "85%25, E"]


def generate_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table."""
    rng = Random(seed)
    tables = {
        "monthly_registrations": [
            row for market in MARKETS for row in _facts(rng, market)
        ],
        "market_coverage": [
            (name, rng.random() < 0.75) for name in [*MARKETS[1:], "silent"]
        ],
        "wide_releases": _generate_wide_releases(rng),
        "workbook_releases": _generate_workbook_releases(rng),
        "sheet_rows": _generate_sheet_rows(rng),
        "make_totals": _totals(rng, MAKES[:9]),
        "fuel_totals": [
            row
            for row in _totals(rng, ["petrol", "BEV", "other"])
            if row[3] is not None
        ],
        "export_requests": _generate_requests(rng),
        "fuel_labels": FUEL_LABELS,
        "make_aliases": ALIASES,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def generate_messy_history_csv(rng: Random, last_month_index: int) -> str:
    """Generate a history CSV ending at ``last_month_index``; about one in three is malformed."""
    header = [
        "Month",
        "Year",
        "Driving power",
        *rng.sample(MAKES[2:], rng.randrange(5)),
    ]
    rng.shuffle(header)
    rows = [header]
    for month_index in range(
        last_month_index - rng.choice([-1, 2, 3, 3, 3, 3]), last_month_index + 1
    ):
        month_name = rng.choice([str.upper, str.lower, str.title])(
            f"{month_at(month_index):%B}"
        )
        for label in rng.choices(
            [*_LABELS[:5], *_UNMAPPED_LABELS, "", "0", "-,0,-"], k=4
        ):
            id_values = {
                "Month": month_name,
                "Year": str(month_at(month_index).year),
                "Driving power": label,
            }
            count_values = ["-", "", "0", "-0", "0.00", "007", "1", "2", "-3", "2.5"]
            rows.append(
                [id_values.get(column, rng.choice(count_values)) for column in header]
            )
    if rng.random() < 0.25:
        row = rng.choice(rows)
        invalid_values = [
            "n/a",
            " 1",
            "1e3",
            "1,000",
            "+1",
            "1.",
            "Janvier",
            "23",
            "",
            "Year",
            "4\n",
        ]
        position = rng.randrange(len(row))
        row[position : position + 1] = rng.choices(
            invalid_values, k=rng.choice([0, 1, 1, 1, 2])
        )

    buffer = StringIO()
    line_ending = rng.choice(["\n", "\r\n", "\r\n\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(rows)
    text = rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]) + buffer.getvalue()
    if rng.random() < 0.1:
        text = text[: rng.randrange(len(text))].rstrip("\r")
    return text.removesuffix(line_ending) if rng.random() < 0.3 else text


def _generate_arrival_time(rng: Random, reg_month: date) -> datetime:
    delay_days = rng.choice([20, 31, 31, 40, 40, 40, 70, 400])
    arrival_time = datetime(reg_month.year, reg_month.month, 1) + timedelta(delay_days)
    return datetime(2025, 1, 1) if rng.random() < 0.01 else arrival_time


def _facts(rng: Random, market: str) -> list[tuple]:
    first_month_index = 74 if market == "young" else rng.randrange(-6, 36)
    makes = [None] if market == "fuels" else MAKES
    fuels = {"no-bev": ["petrol", None], "all-bev": ["BEV"]}.get(market, FUELS)
    rows = []
    for reg_month in map(
        month_at, range(first_month_index, rng.choice([78, 83, 84, 84, 85]))
    ):
        counts = rng.choices([_COUNTS, [0], [None]], [30, 1, 1])[0]
        n_rows = 40 if market == "big" else rng.choices([0, 1, 12], [1, 1, 25])[0]
        for _ in range(n_rows):
            row = market, reg_month, *map(rng.choice, (makes, fuels, counts))
            rows += [(*row, _generate_arrival_time(rng, reg_month))] * rng.choice(
                [1, 1, 1, 2]
            )
    return rows


def _generate_wide_releases(rng: Random) -> list[tuple]:
    rows = []
    for release_id in rng.sample(range(1000), 90):
        month_index = rng.choice([81, 82, 83])
        body = generate_messy_history_csv(
            rng, month_index + rng.choice([0, 0, 0, -1, 1])
        )
        body = rng.choices([body, None, "", "<html>Try later</html>"], [20, 1, 1, 1])[0]
        fetched_at = (
            f"{month_at(month_index + 1):%Y-%m}-{rng.choice(['01', '09', '09T12:00'])}"
        )
        market = rng.choice([*MARKETS[:4], "csv-a", "csv-b", "csv-c", "csv-d", "csv-e"])
        status = rng.choices([200, 404], [15, 1])[0]
        rows.append(fetch(release_id, body, fetched_at, market, status=status))
    return rows + [(1000 + row[0], *row[1:]) for row in rows[:10]]


def _generate_sheet(rng: Random) -> Sheet:
    makes = rng.choices([None, *MAKES[2:9]], k=rng.randrange(7))
    fuels = [
        rng.choice([*_LABELS[1:], *_UNMAPPED_LABELS])
        for _ in range(rng.choice([6, 7, 8]))
    ]
    total_marker = rng.choices(["Total", "TOTAL"], [12, 1])[0]
    fuel_marker = rng.choices(["Benzin", "Benzin "], [12, 1])[0]
    blocks = [[*makes, total_marker], [fuel_marker, *fuels, total_marker]]
    entries = []
    for label in sum(blocks if rng.random() < 0.9 else blocks[::-1], []):
        sampled_count = rng.choices(
            [rng.choice(_COUNTS), 2.5, "12", "n/a", "-"], [90, 2, 2, 1, 1]
        )
        entries += [None] * (rng.random() < 0.1) + [(label, sampled_count[0])]
    return [
        cells[:1] if cells[3:] == [None] else cells for cells in build_sheet(*entries)
    ] + [["* A note"]]


def _generate_fetch_times(rng: Random) -> list[tuple[str, date, str]]:
    return [
        (
            market,
            month_at(month_index),
            f"{month_at(month_index + lag_months):%Y-%m}-{day}",
        )
        for market in ("nz", "big", "sheets")
        for month_index in range(79, 84)
        for lag_months, day in rng.sample(
            [(0, "28"), (1, "01"), (1, "05"), (1, "05T18:00"), (1, "20"), (3, "02")],
            rng.randrange(1, 6),
        )
    ]


def _generate_workbook_releases(rng: Random) -> list[tuple]:
    rows, release_ids = [], count()
    for market, reg_month, fetched_at in _generate_fetch_times(rng):
        file_stems = [
            f"{reg_month:%Y-%m}",
            f"CARS{reg_month.year}_{reg_month.month}",
            "latest",
            "2024-13",
            "CARS2024_03",
        ]
        path = f"{fetched_at[:7]}/{rng.choices(file_stems, [12, 12, 1, 1, 1])[0]}.xlsx"
        body = build_workbook(
            _generate_sheet(rng), rng.choices([9, 8], [15, 1])[0], rng.random() < 0.5
        )
        body = rng.choices([body, body[:200], b"", None], [25, 1, 1, 1])[0]
        for _ in range(rng.choice([1, 1, 2])):
            status = rng.choices([200, 500], [15, 1])[0]
            rows.append(
                fetch(next(release_ids), body, fetched_at, market, path, status)
            )
    return rows


def _generate_sheet_rows(rng: Random) -> list[tuple]:
    rows, sheet = [], _generate_sheet(rng)
    for market, reg_month, fetched_at in _generate_fetch_times(rng):
        sheet = sheet if rng.random() < 0.3 else _generate_sheet(rng)
        rows += to_sheet_rows(sheet, f"{reg_month:%Y-%m}", fetched_at, market)
    return rows + rng.sample(rows, len(rows) // 5)


def _totals(rng: Random, labels: list[str | None]) -> list[tuple]:
    rows = []
    for _ in range(120):
        market = rng.choice(["nz", "big", "sheets"])
        reg_month = month_at(rng.randint(70, 81))
        values = (
            rng.choice(labels),
            rng.choice(_COUNTS),
            _generate_arrival_time(rng, reg_month),
        )
        rows += [(market, reg_month, *values)] * rng.choice([1, 1, 2])
    return rows


def _generate_requests(rng: Random) -> list[tuple]:
    market_codes = [*MARKETS, "NZ", "Big", "world", "WORLD", "no-such-land"]
    rows = []
    for request_id in range(120):
        request = (
            request_id,
            datetime(2025, 1, 30),
            rng.randint(1, 4),
            rng.choices(market_codes, k=rng.choice([0, 1, 2, 4])),
            rng.choice([None, 1, 2, 3, 7, 12]),
            rng.choice([None, True, False]),
            rng.choice([None, "BEV", "bev", "Petrol", "ICE"]),
            rng.choice([None, "Unlisted", *(maker for _, maker in ALIASES)]),
            rng.choice([None, [], [0], [0, 0, 5], [1, 36]]),
        )
        rows += [request] * rng.choice([1, 1, 2])
    return rows
