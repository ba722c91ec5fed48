"""Test cleaning, validation and CSV parsing of sheet pulls."""

from __future__ import annotations

import csv
import io
from datetime import date

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from folioforge import schemas
from folioforge.operators import sheets
from folioforge.operators.sheets import ColumnMapping
from folioforge.plans.catalog import QUERIES
from tests.compare import assert_same_table, run_sql
from tests.tables import make_pull_rows, utc, write_dataset

DAY = date(2025, 6, 24)
MAPPING = ColumnMapping("TICKER", "SHARES", "STOCK")
HEADER = [" TICKER ", "SHARES", "STOCK"]


def _clean_rows(frame, sheet_rows):
    rows_df = frame(schemas.SHEET_ROWS, sheet_rows)
    return sheets.clean_rows(rows_df, MAPPING.for_portfolios(rows_df))


def _split_exports(frame, csv_texts):
    exports_df = frame(
        schemas.SHEET_EXPORTS, [(i, DAY, text) for i, text in enumerate(csv_texts)]
    )
    rows_df, unreadable_df = sheets.parse_exports(exports_df)
    results = {row.portfolio_id: row.status for row in unreadable_df.collect()}
    for row in rows_df.orderBy("row_no").collect():
        results.setdefault(row.portfolio_id, []).append(row.cells)
    return [results[index] for index in range(len(csv_texts))]


def test_cleaning_normalizes_tickers_and_shares_but_preserves_names(frame):
    raw_rows = [
        [" aaa ", "1,200", "Alpha"],
        ["\tbbb", " 50.5 ", " Beta "],
        [],
        ["ccc", "0"],
        ["na", ""],
    ]
    rows_df = _clean_rows(frame, make_pull_rows(1, utc(DAY, 23), HEADER, *raw_rows))
    positions_df = sheets.get_latest_positions(
        rows_df, sheets.compute_pull_status(rows_df)
    ).orderBy("row_no")
    assert positions_df.select(
        "as_of", "ticker", "shares", "name", "sector"
    ).collect() == [
        (DAY, "AAA", 1200.0, "Alpha", None),
        (DAY, "BBB", 50.5, " Beta ", None),
        (DAY, "CCC", 0.0, "", None),
        (DAY, "NA", None, "", None),
    ]


def test_pull_status_reports_first_failed_rule(frame):
    grids = {
        "empty_sheet": [["no", "such", "headers"]],
        "bad_columns": [["ticker", "SHARES", "STOCK"], ["A", "ten"]],
        "bad_shares": [HEADER, ["", "10f"], ["A", "-1"], ["A", "1"]],
        "no_positions": [HEADER, [" ", "-1"]],
        "duplicate_ticker": [HEADER, ["A", "-1"], [" a", "1"]],
        "negative_shares": [HEADER, ["A", "-1"]],
        "ok": [HEADER, ["A", "-0"], ["", "-1"], ["", ""]],
    }
    rows = [
        row
        for i, grid in enumerate(grids.values())
        for row in make_pull_rows(i, utc(DAY), *grid)
    ]
    status_df = sheets.compute_pull_status(_clean_rows(frame, rows)).orderBy(
        "portfolio_id"
    )
    assert [row.status for row in status_df.collect()] == list(grids)


def test_csv_edge_cases(frame):
    # Synthetic files, several of them deliberately malformed.
    long_field = 'x""\n,' * 100_000
    expected = {
        "\ufeffa,b\r\n1,2": [["a", "b"], ["1", "2"]],
        '\ufeff"a"\n\n': [["a"], [""]],
        'a\\,"b\\"\n': [["a\\", "b\\"]],
        '"","""",\n': [["", '"', ""]],
        "lone\rreturn\r": [["lone\rreturn\r"]],
        f'"{long_field}"': [[long_field.replace('""', '"')]],
        None: "empty_sheet",
        "\ufeff": "empty_sheet",
        'a\n"cut, off\n': "bad_csv",
        'a\n"closed" too early': "bad_csv",
        'a\n5" pipe': "bad_csv",
        '"""': "bad_csv",
    }
    assert _split_exports(frame, list(expected)) == list(expected.values())


_GRIDS = st.lists(st.lists(st.text(',"\r\n\\ aé', max_size=5), min_size=1), min_size=1)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(grids=st.lists(_GRIDS, min_size=15, max_size=30))
def test_csv_round_trip_preserves_grid(frame, grids):
    def to_csv(grid):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(grid)
        return buffer.getvalue()

    assert _split_exports(frame, [to_csv(grid) for grid in grids]) == grids


def test_sync_from_csv_matches_sync_from_equivalent_pulls(spark, awkward_dir, tmp_path):
    sheet_rows = []
    for export in pq.read_table(f"{awkward_dir}/sheet_exports.parquet").to_pylist():
        buffer = io.StringIO(
            (export["csv_text"] or "").removeprefix("\ufeff"), newline=""
        )
        try:
            grid = [cells or [""] for cells in csv.reader(buffer, strict=True)]
        except csv.Error:
            continue
        sheet_rows += make_pull_rows(
            export["portfolio_id"], utc(export["exported_on"]), *grid
        )
    portfolios = pq.read_table(f"{awkward_dir}/portfolios.parquet").to_pylist()
    pulls_dir = write_dataset(
        tmp_path,
        sheet_rows=sheet_rows,
        portfolios=[tuple(row.values()) for row in portfolios],
    )

    expected = run_sql("sync_positions", pulls_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES["sync_positions_from_csv"](spark, awkward_dir), expected)
    assert sorted(QUERIES["scan_sheet"](spark, awkward_dir).collect()) == sorted(
        (portfolio_id, (row_no + 1) // 2, column_no, cell)
        for portfolio_id, _, row_no, cells in sheet_rows
        for column_no, cell in enumerate(cells, start=1)
    )
