"""Tests for the sheet rejection report, per-portfolio CSV exports and header-based factor parsing."""

from __future__ import annotations

from datetime import date

import pytest

from folioforge import schemas
from folioforge.jobs import holdings
from folioforge.operators import factors
from folioforge.operators.validation import ValidationError
from folioforge.plans.catalog import QUERIES
from tests.compare import assert_same_table, run_sql
from tests.tables import make_bar, make_pull_rows, utc, write_dataset, write_table

DAY = date(2025, 6, 30)


def test_rejection_report_lists_violations_for_each_status(spark, tmp_path):
    header = ["T", "Q"]
    portfolio_configs = [(id_, None, *header, None, None, None) for id_ in range(2, 9)]
    portfolio_configs += [
        (1, None, None, "gone", None, None, None),
        (9, None, "T", "Q", "N", "S", None),
    ]
    sheets = {
        1: [header, ["a", "1"]],
        2: [header, ["a", "ten"], ["", " 1x"], ["b", "-1"], ["A", "1"]],
        3: [header, ["a", "1"], [" A", "-2"], ["a", "3"]],
        4: [header, ["a", "1"]],
        5: [header, ["", "1"]],
        6: [["other"]],
        9: [[" T ", "Q", "Q", "S", 'x,"y'], ["a", "1"]],
    }
    exports = [
        (2, DAY, "T,Q\n\nb,-1\n"),
        (3, DAY, 'T,Q\n"cut'),
        (4, DAY, None),
        (1, DAY, "T,Q"),
    ]
    data_dir = write_dataset(
        tmp_path,
        portfolios=portfolio_configs,
        sheet_rows=[
            row
            for id_, sheet in sheets.items()
            for row in make_pull_rows(id_, utc(DAY, 9), *sheet)
        ],
        sheet_exports=exports,
    )
    report_df = QUERIES["sync_rejection_report"](spark, data_dir)
    assert set(report_df.toArrow()["received_at"].to_pylist()) == {
        utc(DAY),
        utc(DAY, 9),
    }
    available_columns = ["T", "Q", "Q", "S", 'x,"y']
    assert sorted(report_df.drop("received_at").collect()) == [
        ("csv", 1, "empty_sheet", "", 0, None, None, None),
        ("csv", 2, "negative_shares", "", 3, "B", "-1", None),
        ("csv", 3, "bad_csv", "", 0, None, None, None),
        ("csv", 4, "empty_sheet", "", 0, None, None, None),
        ("sheet", 1, "bad_mapping", "ticker", 0, None, None, None),
        ("sheet", 2, "bad_shares", "", 3, "A", "ten", None),
        ("sheet", 2, "bad_shares", "", 5, "", " 1x", None),
        ("sheet", 3, "duplicate_ticker", "", 5, "A", "-2", None),
        ("sheet", 5, "no_positions", "", 0, None, None, None),
        ("sheet", 6, "empty_sheet", "", 0, None, None, None),
        ("sheet", 9, "bad_columns", "name", 0, None, "N", available_columns),
        ("sheet", 9, "bad_columns", "shares", 0, None, "Q", available_columns),
    ]


def test_exports_one_file_per_portfolio_and_rerun_overwrites_only_selected(
    spark, tmp_path
):
    bars = [make_bar("NA", DAY, 2.0), make_bar('A,"B', DAY, 3.0)]
    bars_path = write_table(tmp_path / "bars.parquet", schemas.PRICE_BARS, bars)
    output_dir = tmp_path / "for dashboards"

    def export(positions, portfolio_id=None):
        rows = [
            (id_, DAY, row_no, ticker, shares, None, None)
            for id_, row_no, ticker, shares in positions
        ]
        snapshots_path = write_table(
            tmp_path / "archive.parquet", schemas.POSITION_SNAPSHOTS, rows
        )
        holdings.export_holdings_files(
            spark, snapshots_path, bars_path, str(output_dir), DAY, portfolio_id
        )
        return {
            path.parent.name: path.read_text() for path in output_dir.glob("[0-9]/*")
        }

    first_output = export(
        [(1, 7, 'A,"B', 2.0), (1, 2, "na", 1.0), (1, 9, "NA", None), (2, 1, "NA", 5.0)]
    )
    assert first_output["1"].splitlines() == [
        "as_of,ticker,shares,price,value,weight",
        "2025-06-30,NA,1.0,2.0,2.0,0.25",
        '2025-06-30,"A,""B",2.0,3.0,6.0,0.75',
        "2025-06-30,NA,,2.0,,",
    ]
    assert (
        export([(1, 1, "UNPRICED", 1.0), (2, 1, "NA", 5.0), (3, 1, "NA", 0.0)])
        == first_output
    )
    rerun_output = export([(1, 1, "NA", 1.0), (2, 1, "NA", 6.0)], portfolio_id=2)
    assert rerun_output == first_output | {
        "2": first_output["2"].replace("5.0,2.0,10.0", "6.0,2.0,12.0")
    }


def test_holdings_files_preserve_row_order_on_edge_case_data(spark, awkward_dir):
    record_no_expr = "bigint(row_number() OVER (PARTITION BY portfolio_id ORDER BY row_no)) AS record_no"
    expected_df = spark.createDataFrame(
        run_sql("build_holdings", awkward_dir)
    ).selectExpr(
        "portfolio_id",
        record_no_expr,
        "concat(portfolio_id, '/holdings_latest.csv') AS file_path",
        *schemas.columns(schemas.HOLDINGS_FILE),
    )
    assert_same_table(QUERIES["export_holdings_files"](spark, awkward_dir), expected_df)


def test_parses_five_factor_file_by_header(frame):
    lines = ["Made-up factors", "", "", "Date,RF,HML,RMW,SMB,Mkt-RF,SMB"]
    lines += [
        "202401,9,9,9,9,9,9",
        "202401, 1,2,3,4,5,6,surplus",
        "202402,1,2,3,4,5,bad",
        "2024,1",
    ]
    lines_df = frame(schemas.FACTOR_LINES, enumerate(lines))
    january = date(2024, 1, 1)
    expected = {"RF": 0.01, "HML": 0.02, "RMW": 0.03, "SMB": 0.04, "Mkt-RF": 0.05}
    assert factors.parse_all_factors(lines_df).collect() == [
        (january, *item) for item in expected.items()
    ]
    columns = factors.map_header_to_columns(factors.parse_header_names(lines_df))
    assert factors.parse_monthly_factors(lines_df, columns).collect() == [
        (january, 0.05, 0.04, 0.02, 0.01)
    ]

    bad_header_df = frame(
        schemas.FACTOR_LINES, enumerate(["", "", "", ",Mkt-RF,smb,HML, RF"])
    )
    with pytest.raises(ValidationError, match=r"lacks \['SMB', 'RF'\]"):
        factors.parse_all_factors(bad_header_df)
