WITH trades AS (
    SELECT portfolio_id, ticker, snapshot_date,
           greatest(new_shares, 0) - greatest(coalesce(old_shares, 0), 0) AS traded,
           sum(abs(traded)) OVER (PARTITION BY portfolio_id, ticker, sign(traded)
                                  ORDER BY snapshot_date) AS upto
    FROM position_grid WHERE snapshot_date <= DATE '2025-06-30'
), ends AS (
    SELECT portfolio_id, ticker, snapshot_date AS end_date, true AS realised,
           upto + traded AS since, upto AS until
    FROM trades WHERE traded < 0
    UNION ALL
    SELECT portfolio_id, ticker, DATE '2025-06-30', false, sum(greatest(-traded, 0)), 'inf'::DOUBLE
    FROM trades GROUP BY portfolio_id, ticker
), lots AS (
    SELECT portfolio_id, ticker, snapshot_date AS bought_on, end_date, realised,
           round(least(upto, until) - greatest(upto - traded, since), 6) AS shares
    FROM trades JOIN ends USING (portfolio_id, ticker) WHERE traded > 0 AND shares > 0
)
SELECT lots.*, shares * paid.close AS cost, shares * fetched.close AS end_value,
       end_value - cost AS gain
FROM lots
ASOF LEFT JOIN clean_prices_daily AS paid
    ON paid.ticker = lots.ticker AND paid.trade_date <= bought_on
ASOF LEFT JOIN clean_prices_daily AS fetched
    ON fetched.ticker = lots.ticker AND fetched.trade_date <= end_date
