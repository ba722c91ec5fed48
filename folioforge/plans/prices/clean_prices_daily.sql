SELECT ticker, trade_date, adj_close AS close, volume, fetched_at
FROM price_bars WHERE isfinite(adj_close)
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) = 1
