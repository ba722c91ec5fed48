SELECT series_code, obs_date, value, released_on, count(*) OVER observation AS n_releases
FROM macro_releases WHERE released_on <= DATE '2025-06-30'
WINDOW observation AS (PARTITION BY series_code, obs_date)
QUALIFY released_on = max(released_on) OVER observation
