SELECT ticker, date_trunc('month', trade_date)::DATE AS period, trade_date, close
FROM clean_prices_daily WHERE trade_date >= $as_of - INTERVAL 5 YEAR AND trade_date < $as_of
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker, period)
