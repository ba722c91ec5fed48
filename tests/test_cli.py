"""CLI tests: an end-to-end run from CSV export to factor loadings, plus command smoke tests."""

from __future__ import annotations

import random
import re
from datetime import date

import pytest

from folioforge import cli, schemas
from folioforge.functions.dates import add_months
from tests.tables import make_bar, write_table

MAPPING = "ticker=Symbol;shares=Qty;name=Company"

# In these options, @name is a placeholder for the path of that input table.
BARS_ARG = "--bars @price_bars"
FACTORS_ARG = "--factors factors.txt"
MACRO_ARG = "--macro @macro_observations"
PORTFOLIOS_ARG = "--portfolios @portfolios"
POSITIONS_ARG = "--positions @position_snapshots"
SNAPSHOTS_ARG = "--snapshots @position_snapshots"
MODEL_ARGS = f"--weights @portfolio_weights {BARS_ARG} {FACTORS_ARG}"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


@pytest.fixture
def run(tmp_path):
    def run_command(command, *flags, **options):
        options |= {"output": tmp_path, "as-of": "2025-01-20"}
        cli.main(
            [command, *flags, *(f"--{name}={value}" for name, value in options.items())]
        )

    return run_command


def test_sync_value_and_fit_recover_known_loadings(spark, run, tmp_path, capsys):
    rng, close, bars = random.Random(1), 100.0, []
    lines = ["Made-up factors", "", "", ",SMB,Mkt-RF,HML,RMW,CMA,RF"]
    for month in range(25):
        day = add_months(date(2023, 1, 17), month)
        mkt_rf, smb, hml = (round(rng.gauss(0, 3), 2) for _ in range(3))
        close *= 1 + (0.3 + 0.2 + 1.1 * mkt_rf + 0.4 * smb - 0.5 * hml) / 100
        lines.append(f"{day:%Y%m}, {smb}, {mkt_rf}, {hml}, 7, {month}, 0.30")
        bars += [make_bar("AAA", day, close), make_bar("NA", day, close / 4)]
    (tmp_path / "factors.csv").write_text("\n".join(lines))
    (tmp_path / "sheet.csv").write_text(
        'Company, Symbol ,Qty\nAlpha,aaa,"1,000"\nNa Inc,NA,"1,000"\n'
    )
    bars_path = write_table(tmp_path / "bars.parquet", schemas.PRICE_BARS, bars)

    run("sync-csv", "--strict", exports=tmp_path / "sheet.csv", mappings=MAPPING)
    run(
        "value", "--strict", positions=tmp_path / "positions_latest.csv", bars=bars_path
    )
    assert "AAA" in capsys.readouterr().out
    weights_path = tmp_path / "holdings_latest.csv"
    factors_path = tmp_path / "factors.csv"
    run(
        "fit",
        "--strict",
        weights=weights_path,
        bars=bars_path,
        factors=factors_path,
        years=1,
    )

    coefficients = spark.read.parquet(str(tmp_path / "coefficients")).collect()
    # The one-year lookback window contains 12 closes, which give 11 returns.
    assert {row.n_obs for row in coefficients} == {11}
    assert {row.term: row.coef for row in coefficients} == pytest.approx(
        {"const": 0.002, "mkt_rf": 1.1, "smb": 0.4, "hml": -0.5}
    )
    for table in ("fit_statistics", "diagnostics"):
        assert spark.read.parquet(str(tmp_path / table)).count() == 1


@pytest.mark.parametrize(
    ("sheet", "reason"),
    [
        ("Symbol,Qty\nAAA,1\n", r"bad_columns.*'Company'.*\['Symbol', 'Qty'\]"),
        (
            "Symbol,Qty,Company\naaa,1\nAAA,2\n",
            "duplicate_ticker.*'row_no': 3, 'ticker': 'AAA'",
        ),
        ("", "empty_sheet"),
    ],
)
def test_strict_mode_exits_with_rejection_reason(run, tmp_path, capsys, sheet, reason):
    (tmp_path / "sheet.csv").write_text(sheet)
    with pytest.raises(SystemExit, match="1"):
        run("sync-csv", "--strict", exports=tmp_path / "sheet.csv", mappings=MAPPING)
    assert re.search(reason, capsys.readouterr().err)


def test_rejects_wrong_schema_or_missing_table(run, empty_dir, tmp_path, capsys):
    snapshots_path = f"{empty_dir}/position_snapshots.parquet"
    for bars_path, reason in [
        (snapshots_path, "adj_close"),
        (tmp_path / "absent.parquet", "nothing at"),
    ]:
        with pytest.raises(SystemExit, match="1"):
            run("value", positions=snapshots_path, bars=bars_path)
        assert reason in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_catalog_query_respects_as_of_date(spark, run, awkward_dir, tmp_path):
    run("query", name="monthly_closes", data=awkward_dir)
    closes_df = spark.read.parquet(str(tmp_path / "monthly_closes"))
    assert closes_df.selectExpr("max(period)").first()[0] == date(2025, 1, 1)


@pytest.mark.parametrize(
    ("commands", "written"),
    [
        (["sync --sheets @sheet_rows --mappings @portfolios"], "positions_latest.csv"),
        (
            ["publish-positions --sheets @sheet_rows --mappings @portfolios"],
            "rejected_pulls.csv",
        ),
        (
            [f"publish-dashboard {POSITIONS_ARG} {BARS_ARG} {PORTFOLIOS_ARG}"],
            "rejected_portfolios.csv",
        ),
        ([f"advance-fits {MODEL_ARGS}"], "coefficients"),
        (["ingest-prices --deliveries @price_bars/.."], "quarantined_files.csv"),
        (["import-archive --snapshots @position_snapshots"], "position_snapshots"),
        (
            [f"backfill {SNAPSHOTS_ARG} {BARS_ARG} --first-day 2025-01-01"],
            "holdings_history",
        ),
        (
            [f"export {POSITIONS_ARG} {BARS_ARG} --portfolios @portfolios"],
            "portfolio_summary.csv",
        ),
        (
            [f"export-files {POSITIONS_ARG} {BARS_ARG} --portfolio 1"],
            "rejected_portfolios.csv",
        ),
        (
            [f"store-fits {MODEL_ARGS}", f"refresh-fits {MODEL_ARGS} --run-id 1"],
            "last_refresh/changes",
        ),
        (
            [
                f"run-all --sheets @sheet_rows --mappings @portfolios {BARS_ARG} {FACTORS_ARG}"
            ],
            "outcomes",
        ),
        (
            [
                f"publish {POSITIONS_ARG} {BARS_ARG} --universe @universe_rows {MACRO_ARG}"
            ],
            "macro",
        ),
        (
            [f"merge-prices {BARS_ARG} --fetched-since 2025-01-01 --compact"],
            "price_changes",
        ),
        (
            ["stream-positions --sheets @sheet_rows --portfolios @portfolios"],
            "positions_latest",
        ),
        ([f"stream-prices {BARS_ARG}"], "prices_daily"),
        ([f"stream-returns {BARS_ARG}"], "monthly_closes"),
        ([f"stream-values {BARS_ARG} {SNAPSHOTS_ARG}"], "portfolio_values"),
        ([f"stream-freshness {BARS_ARG}"], "feed_freshness"),
        ([f"stream-alerts {BARS_ARG}"], "revision_alerts"),
    ],
)
def test_command_creates_expected_output(empty_dir, tmp_path, commands, written):
    (factors_path := tmp_path / "factors.txt").write_text("\n\n\n,Mkt-RF,SMB,HML,RF\n")
    for command in (
        command.replace(factors_path.name, str(factors_path)) for command in commands
    ):
        args = [
            re.sub(r"@(\w+)", rf"{empty_dir}/\1.parquet", arg)
            for arg in command.split()
        ]
        cli.main([*args, "--output", str(tmp_path)])
    assert (tmp_path / written).is_dir()
