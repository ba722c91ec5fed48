SELECT * FROM recent_closes SEMI JOIN held_tickers USING (ticker)
