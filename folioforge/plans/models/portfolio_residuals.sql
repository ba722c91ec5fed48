-- The rows of every portfolio that can be fitted, with its coefficients and their residual.
WITH observations AS MATERIALIZED (
    SELECT *, portfolio_id AS id, excess_return AS y, mkt_rf AS x1, smb AS x2, hml AS x3
    FROM regression_input
)
SELECT * FROM $least_squares
