-- Features standardised with train-split means and sample deviations.
WITH latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
cand AS (SELECT DISTINCT c.* FROM card_txns c JOIN latest l ON c.id = l.id AND c.ingested_at = l.t),
cur AS (SELECT * FROM cand WHERE id IN (SELECT id FROM cand GROUP BY id HAVING count(*) = 1)),
lab AS (SELECT * FROM cur WHERE Class IN (0, 1)),
r AS (SELECT *, row_number() OVER (PARTITION BY Class ORDER BY h, id) AS rk, count(*) OVER (PARTITION BY Class) AS nc
  FROM (SELECT *, CAST(('0x' || substr(md5('split:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) AS h FROM lab)),
sp AS (SELECT *, CASE WHEN rk <= (nc * 80) // 100 THEN 'train' ELSE 'test' END AS split FROM r),
s AS (SELECT avg(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS m_V1, stddev_samp(CASE WHEN isnan(V1) THEN NULL ELSE V1 END) AS s_V1, avg(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS m_V2, stddev_samp(CASE WHEN isnan(V2) THEN NULL ELSE V2 END) AS s_V2, avg(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS m_V3, stddev_samp(CASE WHEN isnan(V3) THEN NULL ELSE V3 END) AS s_V3, avg(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS m_V4, stddev_samp(CASE WHEN isnan(V4) THEN NULL ELSE V4 END) AS s_V4, avg(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS m_V5, stddev_samp(CASE WHEN isnan(V5) THEN NULL ELSE V5 END) AS s_V5, avg(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS m_V6, stddev_samp(CASE WHEN isnan(V6) THEN NULL ELSE V6 END) AS s_V6, avg(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS m_V7, stddev_samp(CASE WHEN isnan(V7) THEN NULL ELSE V7 END) AS s_V7, avg(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS m_V8, stddev_samp(CASE WHEN isnan(V8) THEN NULL ELSE V8 END) AS s_V8, avg(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS m_V9, stddev_samp(CASE WHEN isnan(V9) THEN NULL ELSE V9 END) AS s_V9, avg(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS m_V10, stddev_samp(CASE WHEN isnan(V10) THEN NULL ELSE V10 END) AS s_V10, avg(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS m_V11, stddev_samp(CASE WHEN isnan(V11) THEN NULL ELSE V11 END) AS s_V11, avg(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS m_V12, stddev_samp(CASE WHEN isnan(V12) THEN NULL ELSE V12 END) AS s_V12, avg(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS m_V13, stddev_samp(CASE WHEN isnan(V13) THEN NULL ELSE V13 END) AS s_V13, avg(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS m_V14, stddev_samp(CASE WHEN isnan(V14) THEN NULL ELSE V14 END) AS s_V14, avg(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS m_V15, stddev_samp(CASE WHEN isnan(V15) THEN NULL ELSE V15 END) AS s_V15, avg(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS m_V16, stddev_samp(CASE WHEN isnan(V16) THEN NULL ELSE V16 END) AS s_V16, avg(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS m_V17, stddev_samp(CASE WHEN isnan(V17) THEN NULL ELSE V17 END) AS s_V17, avg(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS m_V18, stddev_samp(CASE WHEN isnan(V18) THEN NULL ELSE V18 END) AS s_V18, avg(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS m_V19, stddev_samp(CASE WHEN isnan(V19) THEN NULL ELSE V19 END) AS s_V19, avg(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS m_V20, stddev_samp(CASE WHEN isnan(V20) THEN NULL ELSE V20 END) AS s_V20, avg(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS m_V21, stddev_samp(CASE WHEN isnan(V21) THEN NULL ELSE V21 END) AS s_V21, avg(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS m_V22, stddev_samp(CASE WHEN isnan(V22) THEN NULL ELSE V22 END) AS s_V22, avg(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS m_V23, stddev_samp(CASE WHEN isnan(V23) THEN NULL ELSE V23 END) AS s_V23, avg(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS m_V24, stddev_samp(CASE WHEN isnan(V24) THEN NULL ELSE V24 END) AS s_V24, avg(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS m_V25, stddev_samp(CASE WHEN isnan(V25) THEN NULL ELSE V25 END) AS s_V25, avg(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS m_V26, stddev_samp(CASE WHEN isnan(V26) THEN NULL ELSE V26 END) AS s_V26, avg(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS m_V27, stddev_samp(CASE WHEN isnan(V27) THEN NULL ELSE V27 END) AS s_V27, avg(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS m_V28, stddev_samp(CASE WHEN isnan(V28) THEN NULL ELSE V28 END) AS s_V28, avg(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) AS m_Amount, stddev_samp(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) AS s_Amount FROM sp WHERE split = 'train')
SELECT id, Class, split,
       CASE WHEN V1 IS NULL THEN NULL WHEN isnan(V1) THEN V1 WHEN s.s_V1 IS NULL OR s.s_V1 = 0 THEN 0.0 ELSE (V1 - s.m_V1) / s.s_V1 END AS V1,
       CASE WHEN V2 IS NULL THEN NULL WHEN isnan(V2) THEN V2 WHEN s.s_V2 IS NULL OR s.s_V2 = 0 THEN 0.0 ELSE (V2 - s.m_V2) / s.s_V2 END AS V2,
       CASE WHEN V3 IS NULL THEN NULL WHEN isnan(V3) THEN V3 WHEN s.s_V3 IS NULL OR s.s_V3 = 0 THEN 0.0 ELSE (V3 - s.m_V3) / s.s_V3 END AS V3,
       CASE WHEN V4 IS NULL THEN NULL WHEN isnan(V4) THEN V4 WHEN s.s_V4 IS NULL OR s.s_V4 = 0 THEN 0.0 ELSE (V4 - s.m_V4) / s.s_V4 END AS V4,
       CASE WHEN V5 IS NULL THEN NULL WHEN isnan(V5) THEN V5 WHEN s.s_V5 IS NULL OR s.s_V5 = 0 THEN 0.0 ELSE (V5 - s.m_V5) / s.s_V5 END AS V5,
       CASE WHEN V6 IS NULL THEN NULL WHEN isnan(V6) THEN V6 WHEN s.s_V6 IS NULL OR s.s_V6 = 0 THEN 0.0 ELSE (V6 - s.m_V6) / s.s_V6 END AS V6,
       CASE WHEN V7 IS NULL THEN NULL WHEN isnan(V7) THEN V7 WHEN s.s_V7 IS NULL OR s.s_V7 = 0 THEN 0.0 ELSE (V7 - s.m_V7) / s.s_V7 END AS V7,
       CASE WHEN V8 IS NULL THEN NULL WHEN isnan(V8) THEN V8 WHEN s.s_V8 IS NULL OR s.s_V8 = 0 THEN 0.0 ELSE (V8 - s.m_V8) / s.s_V8 END AS V8,
       CASE WHEN V9 IS NULL THEN NULL WHEN isnan(V9) THEN V9 WHEN s.s_V9 IS NULL OR s.s_V9 = 0 THEN 0.0 ELSE (V9 - s.m_V9) / s.s_V9 END AS V9,
       CASE WHEN V10 IS NULL THEN NULL WHEN isnan(V10) THEN V10 WHEN s.s_V10 IS NULL OR s.s_V10 = 0 THEN 0.0 ELSE (V10 - s.m_V10) / s.s_V10 END AS V10,
       CASE WHEN V11 IS NULL THEN NULL WHEN isnan(V11) THEN V11 WHEN s.s_V11 IS NULL OR s.s_V11 = 0 THEN 0.0 ELSE (V11 - s.m_V11) / s.s_V11 END AS V11,
       CASE WHEN V12 IS NULL THEN NULL WHEN isnan(V12) THEN V12 WHEN s.s_V12 IS NULL OR s.s_V12 = 0 THEN 0.0 ELSE (V12 - s.m_V12) / s.s_V12 END AS V12,
       CASE WHEN V13 IS NULL THEN NULL WHEN isnan(V13) THEN V13 WHEN s.s_V13 IS NULL OR s.s_V13 = 0 THEN 0.0 ELSE (V13 - s.m_V13) / s.s_V13 END AS V13,
       CASE WHEN V14 IS NULL THEN NULL WHEN isnan(V14) THEN V14 WHEN s.s_V14 IS NULL OR s.s_V14 = 0 THEN 0.0 ELSE (V14 - s.m_V14) / s.s_V14 END AS V14,
       CASE WHEN V15 IS NULL THEN NULL WHEN isnan(V15) THEN V15 WHEN s.s_V15 IS NULL OR s.s_V15 = 0 THEN 0.0 ELSE (V15 - s.m_V15) / s.s_V15 END AS V15,
       CASE WHEN V16 IS NULL THEN NULL WHEN isnan(V16) THEN V16 WHEN s.s_V16 IS NULL OR s.s_V16 = 0 THEN 0.0 ELSE (V16 - s.m_V16) / s.s_V16 END AS V16,
       CASE WHEN V17 IS NULL THEN NULL WHEN isnan(V17) THEN V17 WHEN s.s_V17 IS NULL OR s.s_V17 = 0 THEN 0.0 ELSE (V17 - s.m_V17) / s.s_V17 END AS V17,
       CASE WHEN V18 IS NULL THEN NULL WHEN isnan(V18) THEN V18 WHEN s.s_V18 IS NULL OR s.s_V18 = 0 THEN 0.0 ELSE (V18 - s.m_V18) / s.s_V18 END AS V18,
       CASE WHEN V19 IS NULL THEN NULL WHEN isnan(V19) THEN V19 WHEN s.s_V19 IS NULL OR s.s_V19 = 0 THEN 0.0 ELSE (V19 - s.m_V19) / s.s_V19 END AS V19,
       CASE WHEN V20 IS NULL THEN NULL WHEN isnan(V20) THEN V20 WHEN s.s_V20 IS NULL OR s.s_V20 = 0 THEN 0.0 ELSE (V20 - s.m_V20) / s.s_V20 END AS V20,
       CASE WHEN V21 IS NULL THEN NULL WHEN isnan(V21) THEN V21 WHEN s.s_V21 IS NULL OR s.s_V21 = 0 THEN 0.0 ELSE (V21 - s.m_V21) / s.s_V21 END AS V21,
       CASE WHEN V22 IS NULL THEN NULL WHEN isnan(V22) THEN V22 WHEN s.s_V22 IS NULL OR s.s_V22 = 0 THEN 0.0 ELSE (V22 - s.m_V22) / s.s_V22 END AS V22,
       CASE WHEN V23 IS NULL THEN NULL WHEN isnan(V23) THEN V23 WHEN s.s_V23 IS NULL OR s.s_V23 = 0 THEN 0.0 ELSE (V23 - s.m_V23) / s.s_V23 END AS V23,
       CASE WHEN V24 IS NULL THEN NULL WHEN isnan(V24) THEN V24 WHEN s.s_V24 IS NULL OR s.s_V24 = 0 THEN 0.0 ELSE (V24 - s.m_V24) / s.s_V24 END AS V24,
       CASE WHEN V25 IS NULL THEN NULL WHEN isnan(V25) THEN V25 WHEN s.s_V25 IS NULL OR s.s_V25 = 0 THEN 0.0 ELSE (V25 - s.m_V25) / s.s_V25 END AS V25,
       CASE WHEN V26 IS NULL THEN NULL WHEN isnan(V26) THEN V26 WHEN s.s_V26 IS NULL OR s.s_V26 = 0 THEN 0.0 ELSE (V26 - s.m_V26) / s.s_V26 END AS V26,
       CASE WHEN V27 IS NULL THEN NULL WHEN isnan(V27) THEN V27 WHEN s.s_V27 IS NULL OR s.s_V27 = 0 THEN 0.0 ELSE (V27 - s.m_V27) / s.s_V27 END AS V27,
       CASE WHEN V28 IS NULL THEN NULL WHEN isnan(V28) THEN V28 WHEN s.s_V28 IS NULL OR s.s_V28 = 0 THEN 0.0 ELSE (V28 - s.m_V28) / s.s_V28 END AS V28,
       CASE WHEN Amount IS NULL THEN NULL WHEN isnan(Amount) THEN Amount WHEN s.s_Amount IS NULL OR s.s_Amount = 0 THEN 0.0 ELSE (Amount - s.m_Amount) / s.s_Amount END AS Amount
FROM sp, s
