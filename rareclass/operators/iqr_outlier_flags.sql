-- Per row, the feature columns whose value lies outside that column's exact IQR fences.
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
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY "column"),
fl AS (SELECT "column", q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
f AS (SELECT max(lower) FILTER (WHERE "column" = 'V1') AS lo_V1, max(upper) FILTER (WHERE "column" = 'V1') AS hi_V1,
       max(lower) FILTER (WHERE "column" = 'V2') AS lo_V2, max(upper) FILTER (WHERE "column" = 'V2') AS hi_V2,
       max(lower) FILTER (WHERE "column" = 'V3') AS lo_V3, max(upper) FILTER (WHERE "column" = 'V3') AS hi_V3,
       max(lower) FILTER (WHERE "column" = 'V4') AS lo_V4, max(upper) FILTER (WHERE "column" = 'V4') AS hi_V4,
       max(lower) FILTER (WHERE "column" = 'V5') AS lo_V5, max(upper) FILTER (WHERE "column" = 'V5') AS hi_V5,
       max(lower) FILTER (WHERE "column" = 'V6') AS lo_V6, max(upper) FILTER (WHERE "column" = 'V6') AS hi_V6,
       max(lower) FILTER (WHERE "column" = 'V7') AS lo_V7, max(upper) FILTER (WHERE "column" = 'V7') AS hi_V7,
       max(lower) FILTER (WHERE "column" = 'V8') AS lo_V8, max(upper) FILTER (WHERE "column" = 'V8') AS hi_V8,
       max(lower) FILTER (WHERE "column" = 'V9') AS lo_V9, max(upper) FILTER (WHERE "column" = 'V9') AS hi_V9,
       max(lower) FILTER (WHERE "column" = 'V10') AS lo_V10, max(upper) FILTER (WHERE "column" = 'V10') AS hi_V10,
       max(lower) FILTER (WHERE "column" = 'V11') AS lo_V11, max(upper) FILTER (WHERE "column" = 'V11') AS hi_V11,
       max(lower) FILTER (WHERE "column" = 'V12') AS lo_V12, max(upper) FILTER (WHERE "column" = 'V12') AS hi_V12,
       max(lower) FILTER (WHERE "column" = 'V13') AS lo_V13, max(upper) FILTER (WHERE "column" = 'V13') AS hi_V13,
       max(lower) FILTER (WHERE "column" = 'V14') AS lo_V14, max(upper) FILTER (WHERE "column" = 'V14') AS hi_V14,
       max(lower) FILTER (WHERE "column" = 'V15') AS lo_V15, max(upper) FILTER (WHERE "column" = 'V15') AS hi_V15,
       max(lower) FILTER (WHERE "column" = 'V16') AS lo_V16, max(upper) FILTER (WHERE "column" = 'V16') AS hi_V16,
       max(lower) FILTER (WHERE "column" = 'V17') AS lo_V17, max(upper) FILTER (WHERE "column" = 'V17') AS hi_V17,
       max(lower) FILTER (WHERE "column" = 'V18') AS lo_V18, max(upper) FILTER (WHERE "column" = 'V18') AS hi_V18,
       max(lower) FILTER (WHERE "column" = 'V19') AS lo_V19, max(upper) FILTER (WHERE "column" = 'V19') AS hi_V19,
       max(lower) FILTER (WHERE "column" = 'V20') AS lo_V20, max(upper) FILTER (WHERE "column" = 'V20') AS hi_V20,
       max(lower) FILTER (WHERE "column" = 'V21') AS lo_V21, max(upper) FILTER (WHERE "column" = 'V21') AS hi_V21,
       max(lower) FILTER (WHERE "column" = 'V22') AS lo_V22, max(upper) FILTER (WHERE "column" = 'V22') AS hi_V22,
       max(lower) FILTER (WHERE "column" = 'V23') AS lo_V23, max(upper) FILTER (WHERE "column" = 'V23') AS hi_V23,
       max(lower) FILTER (WHERE "column" = 'V24') AS lo_V24, max(upper) FILTER (WHERE "column" = 'V24') AS hi_V24,
       max(lower) FILTER (WHERE "column" = 'V25') AS lo_V25, max(upper) FILTER (WHERE "column" = 'V25') AS hi_V25,
       max(lower) FILTER (WHERE "column" = 'V26') AS lo_V26, max(upper) FILTER (WHERE "column" = 'V26') AS hi_V26,
       max(lower) FILTER (WHERE "column" = 'V27') AS lo_V27, max(upper) FILTER (WHERE "column" = 'V27') AS hi_V27,
       max(lower) FILTER (WHERE "column" = 'V28') AS lo_V28, max(upper) FILTER (WHERE "column" = 'V28') AS hi_V28,
       max(lower) FILTER (WHERE "column" = 'Amount') AS lo_Amount, max(upper) FILTER (WHERE "column" = 'Amount') AS hi_Amount FROM fl),
r AS (SELECT id, source_file, ingested_at, list_filter([
    CASE WHEN V1 IS NOT NULL AND NOT isnan(V1) AND (V1 < f.lo_V1 OR V1 > f.hi_V1) THEN 'V1' END,
    CASE WHEN V2 IS NOT NULL AND NOT isnan(V2) AND (V2 < f.lo_V2 OR V2 > f.hi_V2) THEN 'V2' END,
    CASE WHEN V3 IS NOT NULL AND NOT isnan(V3) AND (V3 < f.lo_V3 OR V3 > f.hi_V3) THEN 'V3' END,
    CASE WHEN V4 IS NOT NULL AND NOT isnan(V4) AND (V4 < f.lo_V4 OR V4 > f.hi_V4) THEN 'V4' END,
    CASE WHEN V5 IS NOT NULL AND NOT isnan(V5) AND (V5 < f.lo_V5 OR V5 > f.hi_V5) THEN 'V5' END,
    CASE WHEN V6 IS NOT NULL AND NOT isnan(V6) AND (V6 < f.lo_V6 OR V6 > f.hi_V6) THEN 'V6' END,
    CASE WHEN V7 IS NOT NULL AND NOT isnan(V7) AND (V7 < f.lo_V7 OR V7 > f.hi_V7) THEN 'V7' END,
    CASE WHEN V8 IS NOT NULL AND NOT isnan(V8) AND (V8 < f.lo_V8 OR V8 > f.hi_V8) THEN 'V8' END,
    CASE WHEN V9 IS NOT NULL AND NOT isnan(V9) AND (V9 < f.lo_V9 OR V9 > f.hi_V9) THEN 'V9' END,
    CASE WHEN V10 IS NOT NULL AND NOT isnan(V10) AND (V10 < f.lo_V10 OR V10 > f.hi_V10) THEN 'V10' END,
    CASE WHEN V11 IS NOT NULL AND NOT isnan(V11) AND (V11 < f.lo_V11 OR V11 > f.hi_V11) THEN 'V11' END,
    CASE WHEN V12 IS NOT NULL AND NOT isnan(V12) AND (V12 < f.lo_V12 OR V12 > f.hi_V12) THEN 'V12' END,
    CASE WHEN V13 IS NOT NULL AND NOT isnan(V13) AND (V13 < f.lo_V13 OR V13 > f.hi_V13) THEN 'V13' END,
    CASE WHEN V14 IS NOT NULL AND NOT isnan(V14) AND (V14 < f.lo_V14 OR V14 > f.hi_V14) THEN 'V14' END,
    CASE WHEN V15 IS NOT NULL AND NOT isnan(V15) AND (V15 < f.lo_V15 OR V15 > f.hi_V15) THEN 'V15' END,
    CASE WHEN V16 IS NOT NULL AND NOT isnan(V16) AND (V16 < f.lo_V16 OR V16 > f.hi_V16) THEN 'V16' END,
    CASE WHEN V17 IS NOT NULL AND NOT isnan(V17) AND (V17 < f.lo_V17 OR V17 > f.hi_V17) THEN 'V17' END,
    CASE WHEN V18 IS NOT NULL AND NOT isnan(V18) AND (V18 < f.lo_V18 OR V18 > f.hi_V18) THEN 'V18' END,
    CASE WHEN V19 IS NOT NULL AND NOT isnan(V19) AND (V19 < f.lo_V19 OR V19 > f.hi_V19) THEN 'V19' END,
    CASE WHEN V20 IS NOT NULL AND NOT isnan(V20) AND (V20 < f.lo_V20 OR V20 > f.hi_V20) THEN 'V20' END,
    CASE WHEN V21 IS NOT NULL AND NOT isnan(V21) AND (V21 < f.lo_V21 OR V21 > f.hi_V21) THEN 'V21' END,
    CASE WHEN V22 IS NOT NULL AND NOT isnan(V22) AND (V22 < f.lo_V22 OR V22 > f.hi_V22) THEN 'V22' END,
    CASE WHEN V23 IS NOT NULL AND NOT isnan(V23) AND (V23 < f.lo_V23 OR V23 > f.hi_V23) THEN 'V23' END,
    CASE WHEN V24 IS NOT NULL AND NOT isnan(V24) AND (V24 < f.lo_V24 OR V24 > f.hi_V24) THEN 'V24' END,
    CASE WHEN V25 IS NOT NULL AND NOT isnan(V25) AND (V25 < f.lo_V25 OR V25 > f.hi_V25) THEN 'V25' END,
    CASE WHEN V26 IS NOT NULL AND NOT isnan(V26) AND (V26 < f.lo_V26 OR V26 > f.hi_V26) THEN 'V26' END,
    CASE WHEN V27 IS NOT NULL AND NOT isnan(V27) AND (V27 < f.lo_V27 OR V27 > f.hi_V27) THEN 'V27' END,
    CASE WHEN V28 IS NOT NULL AND NOT isnan(V28) AND (V28 < f.lo_V28 OR V28 > f.hi_V28) THEN 'V28' END,
    CASE WHEN Amount IS NOT NULL AND NOT isnan(Amount) AND (Amount < f.lo_Amount OR Amount > f.hi_Amount) THEN 'Amount' END
  ], lambda x: x IS NOT NULL) AS outlier_columns FROM card_txns, f)
SELECT id, source_file, ingested_at, outlier_columns, CAST(len(outlier_columns) AS INTEGER) AS n_outliers FROM r
