SELECT series_code, period, obs_date, released_on, value
FROM macro_releases JOIN load_factor_file ON released_on <= last_day(period)
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_code, period
                           ORDER BY obs_date DESC, released_on DESC) = 1
