-- Each position change with the money that it took, at the latest close on or before its date.
SELECT changed.*, (new_shares - old_shares) * close AS amount
FROM position_changes changed
ASOF LEFT JOIN clean_prices_daily priced
  ON changed.ticker = priced.ticker AND snapshot_date >= trade_date
