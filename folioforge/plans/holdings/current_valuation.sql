-- The current positions valued at the run date, rejected portfolios included.
WITH to_value AS MATERIALIZED (SELECT *, $as_of AS as_of FROM current_positions)
SELECT * FROM $valued_positions
