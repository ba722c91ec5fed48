(SELECT 'head' AS side, * FROM load_factor_file ORDER BY period LIMIT 5)
UNION ALL
(SELECT 'tail' AS side, * FROM load_factor_file ORDER BY period DESC LIMIT 5)
