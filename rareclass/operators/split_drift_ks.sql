-- Two-sample Kolmogorov-Smirnov statistic between train and test of the three-way split.
WITH latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
cand AS (SELECT DISTINCT c.* FROM card_txns c JOIN latest l ON c.id = l.id AND c.ingested_at = l.t),
cur AS (SELECT * FROM cand WHERE id IN (SELECT id FROM cand GROUP BY id HAVING count(*) = 1)),
lab AS (SELECT * FROM cur WHERE Class IN (0, 1)),
r3 AS (SELECT *, row_number() OVER (PARTITION BY Class ORDER BY h, id) AS rk, count(*) OVER (PARTITION BY Class) AS nc
  FROM (SELECT *, CAST(('0x' || substr(md5('split:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) AS h FROM lab)),
sp AS (SELECT *, CASE WHEN rk <= (nc * 70) // 100 THEN 'train' WHEN rk <= (nc * 85) // 100 THEN 'val' ELSE 'test' END AS split FROM r3),
v AS (SELECT * FROM (
  SELECT split, 'V1' AS "column", V1 AS value FROM sp
  UNION ALL
  SELECT split, 'V2' AS "column", V2 AS value FROM sp
  UNION ALL
  SELECT split, 'V3' AS "column", V3 AS value FROM sp
  UNION ALL
  SELECT split, 'V4' AS "column", V4 AS value FROM sp
  UNION ALL
  SELECT split, 'V5' AS "column", V5 AS value FROM sp
  UNION ALL
  SELECT split, 'V6' AS "column", V6 AS value FROM sp
  UNION ALL
  SELECT split, 'V7' AS "column", V7 AS value FROM sp
  UNION ALL
  SELECT split, 'V8' AS "column", V8 AS value FROM sp
  UNION ALL
  SELECT split, 'V9' AS "column", V9 AS value FROM sp
  UNION ALL
  SELECT split, 'V10' AS "column", V10 AS value FROM sp
  UNION ALL
  SELECT split, 'V11' AS "column", V11 AS value FROM sp
  UNION ALL
  SELECT split, 'V12' AS "column", V12 AS value FROM sp
  UNION ALL
  SELECT split, 'V13' AS "column", V13 AS value FROM sp
  UNION ALL
  SELECT split, 'V14' AS "column", V14 AS value FROM sp
  UNION ALL
  SELECT split, 'V15' AS "column", V15 AS value FROM sp
  UNION ALL
  SELECT split, 'V16' AS "column", V16 AS value FROM sp
  UNION ALL
  SELECT split, 'V17' AS "column", V17 AS value FROM sp
  UNION ALL
  SELECT split, 'V18' AS "column", V18 AS value FROM sp
  UNION ALL
  SELECT split, 'V19' AS "column", V19 AS value FROM sp
  UNION ALL
  SELECT split, 'V20' AS "column", V20 AS value FROM sp
  UNION ALL
  SELECT split, 'V21' AS "column", V21 AS value FROM sp
  UNION ALL
  SELECT split, 'V22' AS "column", V22 AS value FROM sp
  UNION ALL
  SELECT split, 'V23' AS "column", V23 AS value FROM sp
  UNION ALL
  SELECT split, 'V24' AS "column", V24 AS value FROM sp
  UNION ALL
  SELECT split, 'V25' AS "column", V25 AS value FROM sp
  UNION ALL
  SELECT split, 'V26' AS "column", V26 AS value FROM sp
  UNION ALL
  SELECT split, 'V27' AS "column", V27 AS value FROM sp
  UNION ALL
  SELECT split, 'V28' AS "column", V28 AS value FROM sp
  UNION ALL
  SELECT split, 'Amount' AS "column", Amount AS value FROM sp
) WHERE split IN ('train', 'test') AND value IS NOT NULL AND NOT isnan(value)),
c AS (SELECT "column", value, count(*) FILTER (WHERE split = 'train') AS wa, count(*) FILTER (WHERE split = 'test') AS wb FROM v GROUP BY ALL),
cum AS (SELECT "column", value,
               sum(wa) OVER w AS ca, sum(wb) OVER w AS cb,
               sum(wa) OVER (PARTITION BY "column") AS n, sum(wb) OVER (PARTITION BY "column") AS m
        FROM c WINDOW w AS (PARTITION BY "column" ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT "column", CAST(n AS BIGINT) AS n, CAST(m AS BIGINT) AS m, max(abs(ca / n - cb / m)) AS d FROM cum GROUP BY ALL)
SELECT "column", n, m, d, sqrt(-ln(0.05 / 2) * (n + m) / (2.0 * n * m)) AS critical,
       d > sqrt(-ln(0.05 / 2) * (n + m) / (2.0 * n * m)) AS drift,
       d > sqrt(-ln(0.05 / 29 / 2) * (n + m) / (2.0 * n * m)) AS drift_corrected
FROM d WHERE n >= 1 AND m >= 1
