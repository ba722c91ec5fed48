WITH to_value AS MATERIALIZED (SELECT *, snapshot_date AS as_of FROM stored_positions)
SELECT * EXCLUDE (rule) FROM $valued_positions WHERE rule IS NULL
