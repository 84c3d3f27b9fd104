-- Kolmogorov-Smirnov statistic of every delivered file against the baseline file.
WITH v AS (SELECT * FROM (
  SELECT source_file, 'V1' AS "column", V1 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V2' AS "column", V2 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V3' AS "column", V3 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V4' AS "column", V4 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V5' AS "column", V5 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V6' AS "column", V6 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V7' AS "column", V7 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V8' AS "column", V8 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V9' AS "column", V9 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V10' AS "column", V10 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V11' AS "column", V11 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V12' AS "column", V12 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V13' AS "column", V13 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V14' AS "column", V14 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V15' AS "column", V15 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V16' AS "column", V16 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V17' AS "column", V17 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V18' AS "column", V18 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V19' AS "column", V19 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V20' AS "column", V20 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V21' AS "column", V21 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V22' AS "column", V22 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V23' AS "column", V23 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V24' AS "column", V24 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V25' AS "column", V25 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V26' AS "column", V26 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V27' AS "column", V27 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'V28' AS "column", V28 AS value FROM card_txns
  UNION ALL
  SELECT source_file, 'Amount' AS "column", Amount AS value FROM card_txns
) WHERE value IS NOT NULL AND NOT isnan(value)),
base AS (SELECT "column", value FROM v WHERE source_file = 'cards_full_export.csv'),
files AS (SELECT DISTINCT source_file FROM v WHERE source_file <> 'cards_full_export.csv'),
u AS (SELECT f.source_file, b."column", b.value, 1 AS wa, 0 AS wb FROM files f CROSS JOIN base b
      UNION ALL
      SELECT source_file, "column", value, 0, 1 FROM v WHERE source_file <> 'cards_full_export.csv'),
c AS (SELECT source_file, "column", value, sum(wa) AS wa, sum(wb) AS wb FROM u GROUP BY ALL),
cum AS (SELECT source_file, "column", value, sum(wa) OVER w AS ca, sum(wb) OVER w AS cb,
               sum(wa) OVER (PARTITION BY source_file, "column") AS n, sum(wb) OVER (PARTITION BY source_file, "column") AS m
        FROM c WINDOW w AS (PARTITION BY source_file, "column" ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT source_file, "column", CAST(n AS BIGINT) AS n, CAST(m AS BIGINT) AS m, max(abs(ca / n - cb / m)) AS d
      FROM cum WHERE n >= 1 AND m >= 1 GROUP BY ALL)
SELECT source_file, "column", n, m, d, sqrt(-ln(0.05 / 2) * (n + m) / (2.0 * n * m)) AS critical,
       d > sqrt(-ln(0.05 / 2) * (n + m) / (2.0 * n * m)) AS drift,
       d > sqrt(-ln(0.05 / 29 / 2) * (n + m) / (2.0 * n * m)) AS drift_corrected
FROM d
