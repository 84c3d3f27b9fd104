-- Count, nulls, NaNs, min, max, mean and sample stddev per numeric column.
SELECT 'V1' AS "column", count(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS count, count(*) FILTER (WHERE V1 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V1)) AS nans, min(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS min, max(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS max, avg(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS mean, stddev_samp(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V2' AS "column", count(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS count, count(*) FILTER (WHERE V2 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V2)) AS nans, min(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS min, max(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS max, avg(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS mean, stddev_samp(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V3' AS "column", count(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS count, count(*) FILTER (WHERE V3 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V3)) AS nans, min(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS min, max(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS max, avg(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS mean, stddev_samp(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V4' AS "column", count(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS count, count(*) FILTER (WHERE V4 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V4)) AS nans, min(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS min, max(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS max, avg(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS mean, stddev_samp(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V5' AS "column", count(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS count, count(*) FILTER (WHERE V5 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V5)) AS nans, min(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS min, max(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS max, avg(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS mean, stddev_samp(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V6' AS "column", count(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS count, count(*) FILTER (WHERE V6 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V6)) AS nans, min(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS min, max(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS max, avg(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS mean, stddev_samp(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V7' AS "column", count(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS count, count(*) FILTER (WHERE V7 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V7)) AS nans, min(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS min, max(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS max, avg(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS mean, stddev_samp(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V8' AS "column", count(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS count, count(*) FILTER (WHERE V8 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V8)) AS nans, min(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS min, max(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS max, avg(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS mean, stddev_samp(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V9' AS "column", count(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS count, count(*) FILTER (WHERE V9 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V9)) AS nans, min(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS min, max(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS max, avg(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS mean, stddev_samp(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V10' AS "column", count(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS count, count(*) FILTER (WHERE V10 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V10)) AS nans, min(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS min, max(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS max, avg(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS mean, stddev_samp(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V11' AS "column", count(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS count, count(*) FILTER (WHERE V11 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V11)) AS nans, min(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS min, max(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS max, avg(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS mean, stddev_samp(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V12' AS "column", count(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS count, count(*) FILTER (WHERE V12 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V12)) AS nans, min(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS min, max(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS max, avg(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS mean, stddev_samp(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V13' AS "column", count(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS count, count(*) FILTER (WHERE V13 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V13)) AS nans, min(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS min, max(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS max, avg(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS mean, stddev_samp(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V14' AS "column", count(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS count, count(*) FILTER (WHERE V14 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V14)) AS nans, min(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS min, max(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS max, avg(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS mean, stddev_samp(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V15' AS "column", count(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS count, count(*) FILTER (WHERE V15 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V15)) AS nans, min(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS min, max(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS max, avg(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS mean, stddev_samp(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V16' AS "column", count(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS count, count(*) FILTER (WHERE V16 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V16)) AS nans, min(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS min, max(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS max, avg(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS mean, stddev_samp(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V17' AS "column", count(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS count, count(*) FILTER (WHERE V17 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V17)) AS nans, min(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS min, max(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS max, avg(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS mean, stddev_samp(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V18' AS "column", count(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS count, count(*) FILTER (WHERE V18 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V18)) AS nans, min(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS min, max(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS max, avg(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS mean, stddev_samp(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V19' AS "column", count(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS count, count(*) FILTER (WHERE V19 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V19)) AS nans, min(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS min, max(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS max, avg(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS mean, stddev_samp(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V20' AS "column", count(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS count, count(*) FILTER (WHERE V20 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V20)) AS nans, min(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS min, max(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS max, avg(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS mean, stddev_samp(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V21' AS "column", count(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS count, count(*) FILTER (WHERE V21 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V21)) AS nans, min(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS min, max(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS max, avg(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS mean, stddev_samp(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V22' AS "column", count(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS count, count(*) FILTER (WHERE V22 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V22)) AS nans, min(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS min, max(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS max, avg(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS mean, stddev_samp(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V23' AS "column", count(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS count, count(*) FILTER (WHERE V23 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V23)) AS nans, min(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS min, max(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS max, avg(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS mean, stddev_samp(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V24' AS "column", count(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS count, count(*) FILTER (WHERE V24 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V24)) AS nans, min(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS min, max(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS max, avg(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS mean, stddev_samp(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V25' AS "column", count(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS count, count(*) FILTER (WHERE V25 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V25)) AS nans, min(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS min, max(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS max, avg(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS mean, stddev_samp(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V26' AS "column", count(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS count, count(*) FILTER (WHERE V26 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V26)) AS nans, min(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS min, max(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS max, avg(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS mean, stddev_samp(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V27' AS "column", count(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS count, count(*) FILTER (WHERE V27 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V27)) AS nans, min(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS min, max(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS max, avg(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS mean, stddev_samp(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS stddev FROM card_txns
UNION ALL
SELECT 'V28' AS "column", count(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS count, count(*) FILTER (WHERE V28 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(V28)) AS nans, min(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS min, max(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS max, avg(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS mean, stddev_samp(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS stddev FROM card_txns
UNION ALL
SELECT 'Amount' AS "column", count(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) AS count, count(*) FILTER (WHERE Amount IS NULL) AS nulls, count(*) FILTER (WHERE isnan(Amount)) AS nans, min(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) AS min, max(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) AS max, avg(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) AS mean, stddev_samp(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) AS stddev FROM card_txns
UNION ALL
SELECT 'Class' AS "column", count(CAST(Class AS DOUBLE)) AS count, count(*) FILTER (WHERE Class IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, min(CAST(Class AS DOUBLE)) AS min, max(CAST(Class AS DOUBLE)) AS max, avg(CAST(Class AS DOUBLE)) AS mean, stddev_samp(CAST(Class AS DOUBLE)) AS stddev FROM card_txns
