"""Synthetic market data with deliberately malformed and edge-case rows in every table."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, timedelta

from folioforge.functions.dates import add_months
from tests.tables import make_bar, make_pull_rows, utc

# The last two sort one way by code point and the other way in UTF-16.
TICKERS = [f"T{number}" for number in range(12)] + ["NA", "B-B", "ＡX", "\U0001f4c8"]
PORTFOLIO_IDS = [-(2**63), -7, 0, *range(1, 45), 2**63 - 1]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
PADDING = ["", "", "", " ", "\t", "\xa0", "\u2003", "\x1f", "\n", "\x85"]
NAMES = [
    None,
    "",
    " Alpha ",
    'Say "when"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "工業",
    "NA",
    "\\",
    "#",
]
SECTORS = [None, "", "Energy", " energy\t", "Metals, Mining", "Health"]
VALID_SHARES = [
    "10",
    "1,200",
    " 50.5\xa0",
    "",
    "0",
    "+5",
    ".5",
    "5.",
    "1.2E+03",
    "-0",
    ",",
    None,
]
INVALID_SHARES = [
    "ten",
    "10f",
    "$5",
    "(40)",
    "NaN",
    "inf",
    "1e999",
    "0x1p3",
    "١٢",
    "1 2",
    ".",
    "-3",
]
BULK_DOWNLOAD_TIMES = [utc(date(2025, 6, 25)), utc(date(2025, 7, 10))]
SERIES_INTERVAL_DAYS = {
    "WEEKLY": 7,
    "MONTHLY": 30,
    "monthly": 30,
    "FLAT": 30,
    "QUARTERLY": 91,
}


def build(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of each input table, keyed by table name."""
    rng = random.Random(seed)
    portfolios = [
        _generate_portfolio(rng, portfolio_id) for portfolio_id in PORTFOLIO_IDS[:-3]
    ]
    rows_by_table = {
        "portfolios": portfolios,
        "sheet_rows": _generate_sheet_rows(rng),
        "sheet_exports": [
            _generate_export(rng, portfolio_id) for portfolio_id in PORTFOLIO_IDS
        ],
        "position_snapshots": [
            row for id_ in PORTFOLIO_IDS for row in _generate_snapshots(rng, id_)
        ],
        "portfolio_weights": _generate_weights(rng),
        "universe_rows": _generate_universe(rng),
        "price_bars": [
            row for ticker in TICKERS for row in _generate_bars(rng, ticker)
        ],
        "factor_lines": _generate_factor_lines(rng),
        "macro_observations": _generate_macro_observations(rng),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _randomize_case_and_padding(rng: random.Random, text: str) -> str:
    return rng.choice(PADDING) + rng.choice([text, text.lower()]) + rng.choice(PADDING)


def _generate_portfolio(rng: random.Random, portfolio_id: int) -> tuple:
    return (
        portfolio_id,
        rng.choice(NAMES),
        rng.choice(["Ticker"] * 20 + [None, " Ticker", "TICKER"]),
        rng.choice(["No. of shares"] * 20 + [None]),
        rng.choice(["Name", "Name", None, "Ticker", ""]),
        rng.choice(["Sector", None]),
        rng.choice([True, False, None]),
    )


def _generate_sheet_grid(rng: random.Random) -> list[list]:
    headers = ["Ticker", "No. of shares", "Name", "Sector", "", "Note", "Note"]
    if rng.random() < 0.1:
        headers[rng.randrange(4)] = rng.choice(headers[:4])
    rng.shuffle(headers)
    grid = [
        [
            rng.choice(PADDING) + header + rng.choice(PADDING) or None
            for header in headers
        ]
    ]
    tickers = rng.sample(TICKERS, rng.choice([0, 1, 2, 3, 3, 4])) + [
        ""
    ] * rng.randrange(2)
    if rng.random() < 0.1:
        tickers *= 3
    for ticker in tickers:
        cells = {
            "Ticker": _randomize_case_and_padding(rng, ticker),
            "No. of shares": rng.choice(
                INVALID_SHARES if rng.random() < 0.1 else VALID_SHARES
            ),
            "Sector": rng.choice(SECTORS),
        }
        row = [cells.get(header, rng.choice(NAMES)) for header in headers] + ["surplus"]
        grid.append(row[: rng.choice([0, 3, 7, 7, 7, 7, 7, 7, 8])])
    return grid


def _generate_sheet_rows(rng: random.Random) -> list[tuple]:
    midnight = utc(date(2025, 6, 24))
    timestamps = [
        midnight + timedelta(microseconds=offset)
        for offset in (-1, 0, 1, 10**10, 10**11)
    ]
    return [
        row
        for portfolio_id in PORTFOLIO_IDS
        for timestamp in rng.sample(timestamps, rng.randrange(5))
        for row in make_pull_rows(portfolio_id, timestamp, *_generate_sheet_grid(rng))
    ]


def _generate_export(rng: random.Random, portfolio_id: int) -> tuple:
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
        _generate_sheet_grid(rng)
    )
    text = buffer.getvalue()
    variants = [
        text,
        "\ufeff" + text,
        text.removesuffix(line_ending),
        text + line_ending,
    ] * 3
    return (
        portfolio_id,
        date(2025, 6, 26),
        rng.choice([*variants, text + '"cut', "", None]),
    )


def _generate_snapshots(rng: random.Random, portfolio_id: int) -> list[tuple]:
    edge_dates = [
        (2020, 4, 1),
        (2022, 10, 20),
        (2025, 6, 23),
        (2025, 6, 24),
        (2025, 6, 28),
    ]
    days = [
        date(*day) for day in [*edge_dates, (2025, 6, 29), (2025, 6, 30), (2025, 7, 2)]
    ]
    days += [date(2024, 11, 1) + timedelta(days=offset) for offset in range(0, 220, 17)]
    holdings = dict.fromkeys(rng.sample(TICKERS, rng.randint(1, 4)), 100.0)
    rows = []
    for day in sorted(rng.sample(days, rng.randrange(7))):
        holdings[rng.choice([*TICKERS, *holdings])] = rng.choice(
            [0.0, 0.1, 100.0, 250.5, -40.0, -900.0]
        )
        positions = [
            (_randomize_case_and_padding(rng, ticker), shares)
            for ticker, shares in holdings.items()
            if rng.random() < 0.9
        ]
        edge_cases = [
            (None, 5.0),
            (" ", -5.0),
            ("GONE", 1.0),
            *((t, rng.choice(NON_FINITE_VALUES)) for t in holdings),
        ]
        positions += rng.choice(
            [
                [],
                [],
                [],
                positions[:1] * 2,
                [rng.choice(edge_cases)],
                [rng.choice(edge_cases)],
            ]
        )
        if rng.random() < 0.08:
            positions = [rng.choice(edge_cases)]
        rows += [
            (
                portfolio_id,
                day,
                3 * index,
                *position,
                rng.choice(NAMES),
                rng.choice(SECTORS),
            )
            for index, position in enumerate(positions)
        ]
    return rows


def _generate_weights(rng: random.Random) -> list[tuple]:
    rows, allocation = [], []
    for portfolio_id in PORTFOLIO_IDS:
        if not allocation or rng.random() < 0.6:
            weight_options = [
                [1.0],
                [0.5, 0.5],
                [0.2] * 5,
                [0.8, 0.2],
                [1.3, -0.3],
                [0.25, 0.25, 0.5],
            ]
            weights = rng.choice(weight_options)
            allocation = list(zip(rng.choices(TICKERS, k=len(weights)), weights))
        elif rng.random() < 0.6:
            allocation = [*allocation[1:], (rng.choice(TICKERS), allocation[0][1])]
        edge_cases = [
            (rng.choice([*TICKERS, "t0"]), w)
            for w in [*NON_FINITE_VALUES, 0.0, 5e-7, 2e-6, 99.0]
        ]
        rows += [
            (portfolio_id, *row)
            for row in allocation + rng.sample(edge_cases, rng.choice([0, 0, 1]))
        ]
    return [
        *rows,
        (100, "T0", None),
        (101, "GONE", 1.0),
        (102, "GONE", 0.0),
        (102, "T0", 1.0),
    ]


def _generate_universe(rng: random.Random) -> list[tuple]:
    roles = ["HOLDING", "WATCHLIST", "WATCHLIST", "BENCHMARK", "MAYBE", ""]
    rows = [
        (
            portfolio_id,
            _randomize_case_and_padding(rng, rng.choice([*TICKERS, "GONE", ""])),
            _randomize_case_and_padding(rng, rng.choice(roles)),
        )
        for portfolio_id in PORTFOLIO_IDS
        for _ in range(rng.randrange(14))
    ]
    return [*rows, *rows[:20], (1, None, "HOLDING"), (1, "T0", None)]


def _generate_bars(rng: random.Random, ticker: str) -> list[tuple]:
    """Generate bars every third day, then each weekday in the final weeks, skipping October 2022."""
    days = [date(2020, 6, 24) + timedelta(days=offset) for offset in range(0, 1800, 3)]
    days += [
        date(2025, 6, 2) + timedelta(days=offset)
        for offset in range(32)
        if offset % 7 < 5
    ]
    start_date, end_date = {
        "T1": (date(2023, 2, 10), date.max),
        "T2": (date.min, date(2024, 12, 5)),
        "T3": (date.min, date(2025, 6, 26)),
        "T4": (date(2025, 2, 3), date(2025, 6, 20)),
    }.get(ticker, (date.min, date.max))
    missing_months = {(2022, 10), (2021, 3)} if ticker == "T5" else {(2022, 10)}
    close, rows = rng.uniform(5, 200), []
    for day in days:
        close *= math.exp(rng.gauss(0, 0.02))
        if (
            not start_date <= day <= end_date
            or (day.year, day.month) in missing_months
            or rng.random() < 0.02
        ):
            continue
        quoted_close = round(close, 2)
        if rng.random() < (0.05 if ticker in ("T6", "T7") else 0.002):
            quoted_close = rng.choice(
                [*NON_FINITE_VALUES, 0.0, 0.0, -quoted_close, 10 * quoted_close]
            )
        fetched_at = utc(day, 23, 59) + timedelta(
            minutes=rng.choice([0] * 20 + [1, 5_000, -3_000])
        )
        volume = {"T8": None, "T9": 0}.get(ticker, rng.choice([None, 10, 2**62]))
        rows += [make_bar(ticker, day, quoted_close, fetched_at, volume)] * rng.choice(
            [1, 1, 1, 2]
        )
        for refetched_at in [utc(day + timedelta(days=2), 1), *BULK_DOWNLOAD_TIMES]:
            if rng.random() < 0.03:
                revised_close = rng.choice(
                    [
                        *NON_FINITE_VALUES,
                        quoted_close,
                        round(close, 2) * 1.01,
                        close * 1.2,
                    ]
                )
                rows.append(make_bar(ticker, day, revised_close, refetched_at, volume))
    return rows


def _generate_factor_lines(rng: random.Random) -> list[tuple]:
    def make_line(period: str) -> str:
        return ",".join(
            [
                period,
                *(f"{rng.choice(PADDING[:7])}{rng.gauss(0, 3):.2f}" for _ in range(4)),
            ]
        )

    months = [f"{add_months(date(2019, 11, 1), offset):%Y%m}" for offset in range(68)]
    lines = [
        "Made-up factors, in percent",
        make_line("199913"),
        make_line("199901"),
        ",Mkt-RF,SMB,HML,RF",
    ]
    lines += [
        make_line(month)
        for month in months
        if month not in ("202104", "202105", "202307")
    ]
    lines += [
        make_line(" 202104"),
        "202105,1,1.20d,1,1",
        "202307,1,1,1",
        make_line("202201") + ",extra",
    ]
    lines += [
        "202202,1,,1,1",
        "201901,-99.99,+1e1,.5,5.",
        "",
        make_line("  2024"),
        make_line("2021066"),
        "End",
    ]
    return [(5 * index - 7, text) for index, text in enumerate(lines)]


def _generate_macro_observations(rng: random.Random) -> list[tuple]:
    rows = []
    for series_code, interval_days in SERIES_INTERVAL_DAYS.items():
        for offset in range(0, 2300, interval_days):
            day = date(2019, 3, 1) + timedelta(days=offset)
            for delay in rng.sample([-2, 5, 40, 400], rng.randint(1, 2)):
                valid_value = (
                    "2.5"
                    if series_code == "FLAT"
                    else f"{rng.choice(PADDING)}{rng.gauss(0, 5):.1f}"
                )
                value = rng.choice([valid_value] * 20 + [".", None, "1f", "NaN"])
                rows += [
                    (series_code, day, day + timedelta(days=delay), value)
                ] * rng.randint(1, 2)
    return rows
