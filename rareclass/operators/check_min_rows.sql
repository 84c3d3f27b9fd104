-- The table holds at least 1,000 rows.
SELECT 'min_rows' AS check_name, count(*) AS observed, CAST(1000 AS BIGINT) AS bound,
       CASE WHEN count(*) >= 1000 THEN 'pass' ELSE 'fail' END AS status FROM card_txns
