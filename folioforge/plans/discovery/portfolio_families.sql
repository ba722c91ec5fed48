WITH RECURSIVE links(a, b) AS (
    SELECT portfolio_a, portfolio_b FROM portfolio_overlap
    UNION ALL
    SELECT portfolio_b, portfolio_a FROM portfolio_overlap
), reached(portfolio_id, other) AS (
    SELECT DISTINCT portfolio_id, portfolio_id FROM net_weights
    UNION
    SELECT portfolio_id, b FROM reached JOIN links ON other = a
)
SELECT portfolio_id, min(other) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
