WITH records AS (
    SELECT *, 'raw/positions/positions_' || snapshot_date || '.csv' AS file FROM pulled_snapshots
    UNION ALL
    SELECT *, 'processed/positions_latest.csv' FROM pulled_snapshots
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY portfolio_id)
)
SELECT portfolio_id, portfolio_id || '/' || file AS file_path,
       row_number() OVER (PARTITION BY portfolio_id, file ORDER BY row_no) AS record_no,
       concat_ws(',', CASE WHEN coalesce(include_as_of, true) THEN 'as_of' END, 'ticker,shares',
                 CASE WHEN name_header IS NOT NULL THEN 'name' END,
                 CASE WHEN sector_header IS NOT NULL THEN 'sector' END) AS header,
       as_of, ticker, shares, name, sector
FROM records JOIN portfolios USING (portfolio_id)
