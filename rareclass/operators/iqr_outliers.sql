-- Exact interquartile fences per feature column and the count of values outside them.
WITH v AS (SELECT * FROM (
SELECT 'V1' AS "column", V1 AS value FROM card_txns
UNION ALL
SELECT 'V2' AS "column", V2 AS value FROM card_txns
UNION ALL
SELECT 'V3' AS "column", V3 AS value FROM card_txns
UNION ALL
SELECT 'V4' AS "column", V4 AS value FROM card_txns
UNION ALL
SELECT 'V5' AS "column", V5 AS value FROM card_txns
UNION ALL
SELECT 'V6' AS "column", V6 AS value FROM card_txns
UNION ALL
SELECT 'V7' AS "column", V7 AS value FROM card_txns
UNION ALL
SELECT 'V8' AS "column", V8 AS value FROM card_txns
UNION ALL
SELECT 'V9' AS "column", V9 AS value FROM card_txns
UNION ALL
SELECT 'V10' AS "column", V10 AS value FROM card_txns
UNION ALL
SELECT 'V11' AS "column", V11 AS value FROM card_txns
UNION ALL
SELECT 'V12' AS "column", V12 AS value FROM card_txns
UNION ALL
SELECT 'V13' AS "column", V13 AS value FROM card_txns
UNION ALL
SELECT 'V14' AS "column", V14 AS value FROM card_txns
UNION ALL
SELECT 'V15' AS "column", V15 AS value FROM card_txns
UNION ALL
SELECT 'V16' AS "column", V16 AS value FROM card_txns
UNION ALL
SELECT 'V17' AS "column", V17 AS value FROM card_txns
UNION ALL
SELECT 'V18' AS "column", V18 AS value FROM card_txns
UNION ALL
SELECT 'V19' AS "column", V19 AS value FROM card_txns
UNION ALL
SELECT 'V20' AS "column", V20 AS value FROM card_txns
UNION ALL
SELECT 'V21' AS "column", V21 AS value FROM card_txns
UNION ALL
SELECT 'V22' AS "column", V22 AS value FROM card_txns
UNION ALL
SELECT 'V23' AS "column", V23 AS value FROM card_txns
UNION ALL
SELECT 'V24' AS "column", V24 AS value FROM card_txns
UNION ALL
SELECT 'V25' AS "column", V25 AS value FROM card_txns
UNION ALL
SELECT 'V26' AS "column", V26 AS value FROM card_txns
UNION ALL
SELECT 'V27' AS "column", V27 AS value FROM card_txns
UNION ALL
SELECT 'V28' AS "column", V28 AS value FROM card_txns
UNION ALL
SELECT 'Amount' AS "column", Amount AS value FROM card_txns
) WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT "column", count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY "column"),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f."column", f.n, f.q1, f.q3, f.lower, f.upper,
       (SELECT count(*) FROM v WHERE v."column" = f."column" AND (v.value < f.lower OR v.value > f.upper)) AS outliers
FROM f
