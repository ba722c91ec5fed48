-- The archive with tickers in canonical spelling and non-finite shares as null.
SELECT * REPLACE (upper(trim(ticker, $white_space)) AS ticker,
                  CASE WHEN isfinite(shares) THEN shares END AS shares)
FROM position_snapshots
