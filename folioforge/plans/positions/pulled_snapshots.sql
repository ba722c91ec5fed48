-- The positions of the last accepted pull of each portfolio and UTC day.
SELECT portfolio_id, make_timestamp(epoch_us(pulled_at))::DATE AS snapshot_date,
       row_no, ticker, shares, name, sector,
       CASE WHEN coalesce(include_as_of, true) THEN snapshot_date END AS as_of, pulled_at
FROM sheet_data_rows
JOIN sync_status USING (portfolio_id, pulled_at)
JOIN portfolios USING (portfolio_id)
WHERE status = 'ok' AND ticker <> ''
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY portfolio_id, snapshot_date)
