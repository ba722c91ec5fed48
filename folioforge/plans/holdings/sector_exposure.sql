WITH own AS (
    SELECT portfolio_id,
           coalesce(nullif(upper(trim(sector, $white_space)), ''), 'UNKNOWN') AS sector,
           count(*) AS n_positions, coalesce(sum(value), 0) AS value,
           coalesce(sum(weight), 0) AS weight
    FROM export_positions_current GROUP BY 1, 2
)
SELECT *, sum(value) OVER (PARTITION BY sector) / sum(value) OVER () AS pooled_weight FROM own
