"""Explicit schemas for the jobs' input and output tables. Schema inference is never used."""

# Default id for rows from single-portfolio files, which have no id column.
SINGLE_PORTFOLIO_ID = 0

# Inputs

PORTFOLIOS = """portfolio_id bigint, portfolio_name string, ticker_header string,
    shares_header string, name_header string, sector_header string, include_as_of boolean"""

SHEET_ROWS = (
    "portfolio_id bigint, pulled_at timestamp, row_no bigint, cells array<string>"
)

SHEET_EXPORTS = "portfolio_id bigint, exported_on date, csv_text string"

POSITION_SNAPSHOTS = """portfolio_id bigint, snapshot_date date, row_no bigint, ticker string,
    shares double, stock_name string, sector string"""

PORTFOLIO_WEIGHTS = "portfolio_id bigint, ticker string, weight double"

UNIVERSE_ROWS = "portfolio_id bigint, ticker string, ticker_role string"

PRICE_BARS = """ticker string, trade_date date, adj_open double, adj_high double, adj_low double,
    adj_close double, volume bigint, fetched_at timestamp"""

FACTOR_LINES = "line_no bigint, line_text string"

MACRO_OBSERVATIONS = (
    "series_code string, obs_date date, released_on date, obs_value string"
)

TRADING_LIMITS = """portfolio_id bigint, max_turnover double, max_sector_weight double,
    max_beta_shift double, max_idle_cash double"""

# Outputs

SNAPSHOT_HISTORY = """portfolio_id bigint, snapshot_date date, row_no bigint, ticker string,
    shares double, name string, sector string, as_of date, pulled_at timestamp"""

LATEST_POSITIONS = """portfolio_id bigint, as_of date, ticker string, shares double, name string,
    sector string, row_no bigint"""

POSITION_FILES = """portfolio_id bigint, file_path string, record_no bigint, header string,
    as_of date, ticker string, shares double, name string, sector string"""

PULL_STATUS = "portfolio_id bigint, pulled_at timestamp, n_rows bigint, status string"

REJECTION_REPORT = """portfolio_id bigint, received_at timestamp, status string, field string,
    row_no bigint, ticker string, detail string, available array<string>"""

HOLDINGS = """portfolio_id bigint, row_no bigint, as_of date, ticker string, shares double,
    price_date date, price double, value double, weight double"""

HOLDINGS_FILE = """as_of date, ticker string, shares double, price double, value double,
    weight double"""

POSITIONS_CURRENT = f"{HOLDINGS}, name string, sector string"

VALUATION_VIOLATIONS = """portfolio_id bigint, as_of date, ticker string, rule string,
    price_date date"""

PORTFOLIO_TOTALS = """portfolio_id bigint, as_of date, price_date date, n_positions bigint,
    total_value double, rule string"""

PORTFOLIO_SUMMARY = """portfolio_id bigint, portfolio_name string, as_of date, price_date date,
    n_positions bigint, total_value double, max_weight double"""

PRICES_DAILY = (
    "ticker string, trade_date date, close double, volume bigint, fetched_at timestamp"
)

PRICE_CHANGES = (
    "ticker string, trade_date date, change string, old_close double, new_close double"
)

FILE_VERDICTS = (
    "file_name string, status string, bad_columns array<string>, n_rows bigint"
)

MONTHLY_CLOSES = "ticker string, period date, trade_date date, close double"

MARKS = "ticker string, trade_date date, close double, fetched_at timestamp"

PORTFOLIO_VALUES = """portfolio_id bigint, n_positions bigint, n_unpriced bigint,
    total_value double, oldest_mark date, newest_mark date"""

FEED_FRESHNESS = (
    "fetch_date date, n_bars bigint, n_empty bigint, n_old bigint, max_lag_days bigint"
)

REVISION_ALERTS = """ticker string, trade_date date, first_close double, last_close double,
    revised_at timestamp"""

COEFFICIENTS = """portfolio_id bigint, term string, status string, n_obs bigint, coef double,
    std_err double, t_stat double, p_value double, ci_low double, ci_high double"""

FIT_STATISTICS = """portfolio_id bigint, n_obs bigint, df_model bigint, df_resid bigint,
    r_squared double, adj_r_squared double, f_stat double, f_p_value double,
    log_likelihood double, aic double, bic double"""

FIT_CHANGES = """portfolio_id bigint, n_revised bigint, old_n_obs bigint, new_n_obs bigint,
    old_alpha double, new_alpha double, old_beta_mkt double, new_beta_mkt double"""

OUTCOMES = """portfolio_id bigint, outcome string, n_positions bigint, total_value double,
    n_obs bigint, alpha double, beta_mkt double, beta_smb double, beta_hml double,
    r_squared double, reason string"""


def columns(schema: str) -> list[str]:
    """Return the column names of one of this module's DDL schemas, in order."""
    return [field.split()[0] for field in schema.split(",")]
