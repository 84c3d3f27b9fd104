-- Per-class counts, means and deviations per feature, with the standardised mean difference.
WITH s AS (
SELECT 'V1' AS "column", count(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V2' AS "column", count(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V3' AS "column", count(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V4' AS "column", count(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V5' AS "column", count(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V6' AS "column", count(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V7' AS "column", count(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V8' AS "column", count(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V9' AS "column", count(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V10' AS "column", count(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V11' AS "column", count(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V12' AS "column", count(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V13' AS "column", count(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V14' AS "column", count(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V15' AS "column", count(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V16' AS "column", count(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V17' AS "column", count(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V18' AS "column", count(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V19' AS "column", count(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V20' AS "column", count(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V21' AS "column", count(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V22' AS "column", count(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V23' AS "column", count(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V24' AS "column", count(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V25' AS "column", count(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V26' AS "column", count(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V27' AS "column", count(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'V28' AS "column", count(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
UNION ALL
SELECT 'Amount' AS "column", count(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) FILTER (WHERE Class = 0) AS n0, count(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) FILTER (WHERE Class = 1) AS n1,
  avg(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) FILTER (WHERE Class = 0) AS mean0, avg(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) FILTER (WHERE Class = 1) AS mean1,
  stddev_samp(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) FILTER (WHERE Class = 0) AS sd0, stddev_samp(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) FILTER (WHERE Class = 1) AS sd1 FROM card_txns WHERE Class IN (0, 1)
)
SELECT *, CASE WHEN sqrt((sd0 * sd0 + sd1 * sd1) / 2) > 0 THEN (mean1 - mean0) / sqrt((sd0 * sd0 + sd1 * sd1) / 2) END AS smd FROM s
