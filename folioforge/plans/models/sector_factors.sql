SELECT *, sector_return - avg(sector_return) OVER (PARTITION BY period) AS sector_factor
FROM (SELECT period, known_sector AS sector, count(*) AS n_tickers,
             avg(asset_return) AS sector_return
      FROM one_month_returns JOIN known_sectors USING (ticker) GROUP BY ALL)
