-- Each distinct release with its figure as a number, if it is one.
SELECT DISTINCT series_code, obs_date, released_on,
       CASE WHEN regexp_full_match(figure, $decimal_number) AND isfinite(try_cast(figure AS DOUBLE))
            THEN try_cast(figure AS DOUBLE) END AS value
FROM (SELECT *, trim(obs_value, $white_space) AS figure FROM macro_observations)
