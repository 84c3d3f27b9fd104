-- Pairs of feature columns with |r| of at least 0.75.
SELECT * FROM (
SELECT 'V1' AS col_a, 'V2' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V2) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V2))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V2 IS NOT NULL AND NOT isnan(V2)
UNION ALL
SELECT 'V1' AS col_a, 'V3' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V3) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V3))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V3 IS NOT NULL AND NOT isnan(V3)
UNION ALL
SELECT 'V1' AS col_a, 'V4' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V4) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V4))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V4 IS NOT NULL AND NOT isnan(V4)
UNION ALL
SELECT 'V1' AS col_a, 'V5' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V5) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V5))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V5 IS NOT NULL AND NOT isnan(V5)
UNION ALL
SELECT 'V1' AS col_a, 'V6' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V6) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V6))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V6 IS NOT NULL AND NOT isnan(V6)
UNION ALL
SELECT 'V1' AS col_a, 'V7' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V7) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V7))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V7 IS NOT NULL AND NOT isnan(V7)
UNION ALL
SELECT 'V1' AS col_a, 'V8' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V8) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V8))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V8 IS NOT NULL AND NOT isnan(V8)
UNION ALL
SELECT 'V1' AS col_a, 'V9' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V9) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V9))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V9 IS NOT NULL AND NOT isnan(V9)
UNION ALL
SELECT 'V1' AS col_a, 'V10' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V10) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V10))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V10 IS NOT NULL AND NOT isnan(V10)
UNION ALL
SELECT 'V1' AS col_a, 'V11' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V11) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V11))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V11 IS NOT NULL AND NOT isnan(V11)
UNION ALL
SELECT 'V1' AS col_a, 'V12' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V12) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V12))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V12 IS NOT NULL AND NOT isnan(V12)
UNION ALL
SELECT 'V1' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V13))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V1' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V14))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V1' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V15))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V1' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V16))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V1' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V17))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V1' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V18))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V1' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V19))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V1' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V20))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V1' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V21))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V1' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V22))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V1' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V23))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V1' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V24))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V1' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V25))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V1' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V26))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V1' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V27))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V1' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V1, V28))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V1' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V1) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V1, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V1 IS NOT NULL AND NOT isnan(V1) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V2' AS col_a, 'V3' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V3) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V3))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V3 IS NOT NULL AND NOT isnan(V3)
UNION ALL
SELECT 'V2' AS col_a, 'V4' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V4) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V4))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V4 IS NOT NULL AND NOT isnan(V4)
UNION ALL
SELECT 'V2' AS col_a, 'V5' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V5) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V5))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V5 IS NOT NULL AND NOT isnan(V5)
UNION ALL
SELECT 'V2' AS col_a, 'V6' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V6) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V6))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V6 IS NOT NULL AND NOT isnan(V6)
UNION ALL
SELECT 'V2' AS col_a, 'V7' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V7) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V7))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V7 IS NOT NULL AND NOT isnan(V7)
UNION ALL
SELECT 'V2' AS col_a, 'V8' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V8) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V8))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V8 IS NOT NULL AND NOT isnan(V8)
UNION ALL
SELECT 'V2' AS col_a, 'V9' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V9) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V9))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V9 IS NOT NULL AND NOT isnan(V9)
UNION ALL
SELECT 'V2' AS col_a, 'V10' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V10) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V10))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V10 IS NOT NULL AND NOT isnan(V10)
UNION ALL
SELECT 'V2' AS col_a, 'V11' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V11) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V11))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V11 IS NOT NULL AND NOT isnan(V11)
UNION ALL
SELECT 'V2' AS col_a, 'V12' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V12) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V12))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V12 IS NOT NULL AND NOT isnan(V12)
UNION ALL
SELECT 'V2' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V13))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V2' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V14))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V2' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V15))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V2' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V16))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V2' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V17))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V2' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V18))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V2' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V19))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V2' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V20))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V2' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V21))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V2' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V22))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V2' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V23))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V2' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V24))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V2' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V25))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V2' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V26))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V2' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V27))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V2' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V2, V28))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V2' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V2) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V2, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V2 IS NOT NULL AND NOT isnan(V2) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V3' AS col_a, 'V4' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V4) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V4))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V4 IS NOT NULL AND NOT isnan(V4)
UNION ALL
SELECT 'V3' AS col_a, 'V5' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V5) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V5))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V5 IS NOT NULL AND NOT isnan(V5)
UNION ALL
SELECT 'V3' AS col_a, 'V6' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V6) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V6))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V6 IS NOT NULL AND NOT isnan(V6)
UNION ALL
SELECT 'V3' AS col_a, 'V7' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V7) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V7))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V7 IS NOT NULL AND NOT isnan(V7)
UNION ALL
SELECT 'V3' AS col_a, 'V8' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V8) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V8))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V8 IS NOT NULL AND NOT isnan(V8)
UNION ALL
SELECT 'V3' AS col_a, 'V9' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V9) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V9))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V9 IS NOT NULL AND NOT isnan(V9)
UNION ALL
SELECT 'V3' AS col_a, 'V10' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V10) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V10))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V10 IS NOT NULL AND NOT isnan(V10)
UNION ALL
SELECT 'V3' AS col_a, 'V11' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V11) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V11))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V11 IS NOT NULL AND NOT isnan(V11)
UNION ALL
SELECT 'V3' AS col_a, 'V12' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V12) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V12))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V12 IS NOT NULL AND NOT isnan(V12)
UNION ALL
SELECT 'V3' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V13))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V3' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V14))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V3' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V15))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V3' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V16))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V3' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V17))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V3' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V18))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V3' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V19))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V3' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V20))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V3' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V21))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V3' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V22))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V3' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V23))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V3' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V24))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V3' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V25))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V3' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V26))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V3' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V27))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V3' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V3, V28))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V3' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V3) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V3, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V3 IS NOT NULL AND NOT isnan(V3) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V4' AS col_a, 'V5' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V5) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V5))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V5 IS NOT NULL AND NOT isnan(V5)
UNION ALL
SELECT 'V4' AS col_a, 'V6' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V6) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V6))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V6 IS NOT NULL AND NOT isnan(V6)
UNION ALL
SELECT 'V4' AS col_a, 'V7' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V7) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V7))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V7 IS NOT NULL AND NOT isnan(V7)
UNION ALL
SELECT 'V4' AS col_a, 'V8' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V8) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V8))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V8 IS NOT NULL AND NOT isnan(V8)
UNION ALL
SELECT 'V4' AS col_a, 'V9' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V9) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V9))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V9 IS NOT NULL AND NOT isnan(V9)
UNION ALL
SELECT 'V4' AS col_a, 'V10' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V10) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V10))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V10 IS NOT NULL AND NOT isnan(V10)
UNION ALL
SELECT 'V4' AS col_a, 'V11' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V11) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V11))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V11 IS NOT NULL AND NOT isnan(V11)
UNION ALL
SELECT 'V4' AS col_a, 'V12' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V12) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V12))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V12 IS NOT NULL AND NOT isnan(V12)
UNION ALL
SELECT 'V4' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V13))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V4' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V14))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V4' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V15))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V4' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V16))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V4' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V17))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V4' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V18))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V4' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V19))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V4' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V20))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V4' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V21))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V4' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V22))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V4' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V23))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V4' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V24))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V4' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V25))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V4' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V26))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V4' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V27))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V4' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V4, V28))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V4' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V4) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V4, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V4 IS NOT NULL AND NOT isnan(V4) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V5' AS col_a, 'V6' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V6) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V6))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V6 IS NOT NULL AND NOT isnan(V6)
UNION ALL
SELECT 'V5' AS col_a, 'V7' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V7) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V7))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V7 IS NOT NULL AND NOT isnan(V7)
UNION ALL
SELECT 'V5' AS col_a, 'V8' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V8) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V8))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V8 IS NOT NULL AND NOT isnan(V8)
UNION ALL
SELECT 'V5' AS col_a, 'V9' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V9) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V9))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V9 IS NOT NULL AND NOT isnan(V9)
UNION ALL
SELECT 'V5' AS col_a, 'V10' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V10) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V10))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V10 IS NOT NULL AND NOT isnan(V10)
UNION ALL
SELECT 'V5' AS col_a, 'V11' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V11) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V11))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V11 IS NOT NULL AND NOT isnan(V11)
UNION ALL
SELECT 'V5' AS col_a, 'V12' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V12) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V12))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V12 IS NOT NULL AND NOT isnan(V12)
UNION ALL
SELECT 'V5' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V13))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V5' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V14))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V5' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V15))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V5' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V16))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V5' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V17))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V5' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V18))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V5' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V19))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V5' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V20))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V5' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V21))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V5' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V22))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V5' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V23))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V5' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V24))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V5' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V25))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V5' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V26))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V5' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V27))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V5' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V5, V28))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V5' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V5) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V5, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V5 IS NOT NULL AND NOT isnan(V5) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V6' AS col_a, 'V7' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V7) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V7))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V7 IS NOT NULL AND NOT isnan(V7)
UNION ALL
SELECT 'V6' AS col_a, 'V8' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V8) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V8))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V8 IS NOT NULL AND NOT isnan(V8)
UNION ALL
SELECT 'V6' AS col_a, 'V9' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V9) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V9))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V9 IS NOT NULL AND NOT isnan(V9)
UNION ALL
SELECT 'V6' AS col_a, 'V10' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V10) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V10))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V10 IS NOT NULL AND NOT isnan(V10)
UNION ALL
SELECT 'V6' AS col_a, 'V11' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V11) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V11))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V11 IS NOT NULL AND NOT isnan(V11)
UNION ALL
SELECT 'V6' AS col_a, 'V12' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V12) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V12))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V12 IS NOT NULL AND NOT isnan(V12)
UNION ALL
SELECT 'V6' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V13))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V6' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V14))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V6' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V15))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V6' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V16))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V6' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V17))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V6' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V18))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V6' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V19))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V6' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V20))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V6' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V21))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V6' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V22))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V6' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V23))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V6' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V24))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V6' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V25))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V6' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V26))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V6' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V27))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V6' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V6, V28))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V6' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V6) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V6, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V6 IS NOT NULL AND NOT isnan(V6) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V7' AS col_a, 'V8' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V8) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V8))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V8 IS NOT NULL AND NOT isnan(V8)
UNION ALL
SELECT 'V7' AS col_a, 'V9' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V9) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V9))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V9 IS NOT NULL AND NOT isnan(V9)
UNION ALL
SELECT 'V7' AS col_a, 'V10' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V10) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V10))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V10 IS NOT NULL AND NOT isnan(V10)
UNION ALL
SELECT 'V7' AS col_a, 'V11' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V11) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V11))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V11 IS NOT NULL AND NOT isnan(V11)
UNION ALL
SELECT 'V7' AS col_a, 'V12' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V12) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V12))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V12 IS NOT NULL AND NOT isnan(V12)
UNION ALL
SELECT 'V7' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V13))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V7' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V14))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V7' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V15))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V7' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V16))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V7' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V17))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V7' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V18))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V7' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V19))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V7' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V20))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V7' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V21))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V7' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V22))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V7' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V23))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V7' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V24))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V7' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V25))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V7' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V26))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V7' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V27))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V7' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V7, V28))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V7' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V7) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V7, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V7 IS NOT NULL AND NOT isnan(V7) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V8' AS col_a, 'V9' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V9) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V9))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V9 IS NOT NULL AND NOT isnan(V9)
UNION ALL
SELECT 'V8' AS col_a, 'V10' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V10) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V10))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V10 IS NOT NULL AND NOT isnan(V10)
UNION ALL
SELECT 'V8' AS col_a, 'V11' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V11) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V11))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V11 IS NOT NULL AND NOT isnan(V11)
UNION ALL
SELECT 'V8' AS col_a, 'V12' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V12) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V12))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V12 IS NOT NULL AND NOT isnan(V12)
UNION ALL
SELECT 'V8' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V13))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V8' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V14))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V8' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V15))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V8' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V16))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V8' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V17))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V8' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V18))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V8' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V19))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V8' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V20))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V8' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V21))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V8' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V22))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V8' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V23))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V8' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V24))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V8' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V25))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V8' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V26))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V8' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V27))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V8' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V8, V28))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V8' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V8) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V8, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V8 IS NOT NULL AND NOT isnan(V8) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V9' AS col_a, 'V10' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V10) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V10))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V10 IS NOT NULL AND NOT isnan(V10)
UNION ALL
SELECT 'V9' AS col_a, 'V11' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V11) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V11))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V11 IS NOT NULL AND NOT isnan(V11)
UNION ALL
SELECT 'V9' AS col_a, 'V12' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V12) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V12))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V12 IS NOT NULL AND NOT isnan(V12)
UNION ALL
SELECT 'V9' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V13))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V9' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V14))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V9' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V15))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V9' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V16))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V9' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V17))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V9' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V18))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V9' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V19))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V9' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V20))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V9' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V21))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V9' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V22))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V9' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V23))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V9' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V24))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V9' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V25))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V9' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V26))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V9' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V27))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V9' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V9, V28))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V9' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V9) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V9, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V9 IS NOT NULL AND NOT isnan(V9) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V10' AS col_a, 'V11' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V11) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V11))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V11 IS NOT NULL AND NOT isnan(V11)
UNION ALL
SELECT 'V10' AS col_a, 'V12' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V12) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V12))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V12 IS NOT NULL AND NOT isnan(V12)
UNION ALL
SELECT 'V10' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V13))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V10' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V14))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V10' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V15))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V10' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V16))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V10' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V17))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V10' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V18))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V10' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V19))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V10' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V20))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V10' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V21))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V10' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V22))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V10' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V23))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V10' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V24))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V10' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V25))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V10' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V26))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V10' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V27))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V10' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V10, V28))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V10' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V10) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V10, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V10 IS NOT NULL AND NOT isnan(V10) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V11' AS col_a, 'V12' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V12) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V12))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V12 IS NOT NULL AND NOT isnan(V12)
UNION ALL
SELECT 'V11' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V13))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V11' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V14))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V11' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V15))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V11' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V16))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V11' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V17))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V11' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V18))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V11' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V19))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V11' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V20))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V11' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V21))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V11' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V22))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V11' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V23))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V11' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V24))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V11' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V25))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V11' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V26))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V11' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V27))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V11' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V11, V28))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V11' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V11) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V11, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V11 IS NOT NULL AND NOT isnan(V11) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V12' AS col_a, 'V13' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V13) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V13))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V13 IS NOT NULL AND NOT isnan(V13)
UNION ALL
SELECT 'V12' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V14))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V12' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V15))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V12' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V16))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V12' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V17))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V12' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V18))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V12' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V19))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V12' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V20))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V12' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V21))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V12' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V22))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V12' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V23))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V12' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V24))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V12' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V25))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V12' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V26))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V12' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V27))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V12' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V12, V28))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V12' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V12) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V12, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V12 IS NOT NULL AND NOT isnan(V12) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V13' AS col_a, 'V14' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V14) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V14))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V14 IS NOT NULL AND NOT isnan(V14)
UNION ALL
SELECT 'V13' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V15))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V13' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V16))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V13' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V17))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V13' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V18))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V13' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V19))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V13' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V20))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V13' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V21))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V13' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V22))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V13' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V23))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V13' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V24))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V13' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V25))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V13' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V26))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V13' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V27))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V13' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V13, V28))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V13' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V13) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V13, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V13 IS NOT NULL AND NOT isnan(V13) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V14' AS col_a, 'V15' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V15) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V15))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V15 IS NOT NULL AND NOT isnan(V15)
UNION ALL
SELECT 'V14' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V16))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V14' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V17))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V14' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V18))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V14' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V19))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V14' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V20))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V14' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V21))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V14' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V22))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V14' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V23))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V14' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V24))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V14' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V25))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V14' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V26))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V14' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V27))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V14' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V14, V28))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V14' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V14) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V14, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V14 IS NOT NULL AND NOT isnan(V14) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V15' AS col_a, 'V16' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V16) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V16))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V16 IS NOT NULL AND NOT isnan(V16)
UNION ALL
SELECT 'V15' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V17))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V15' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V18))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V15' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V19))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V15' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V20))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V15' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V21))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V15' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V22))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V15' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V23))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V15' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V24))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V15' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V25))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V15' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V26))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V15' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V27))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V15' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V15, V28))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V15' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V15) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V15, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V15 IS NOT NULL AND NOT isnan(V15) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V16' AS col_a, 'V17' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V17) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V17))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V17 IS NOT NULL AND NOT isnan(V17)
UNION ALL
SELECT 'V16' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V18))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V16' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V19))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V16' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V20))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V16' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V21))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V16' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V22))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V16' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V23))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V16' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V24))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V16' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V25))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V16' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V26))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V16' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V27))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V16' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V16, V28))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V16' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V16) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V16, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V16 IS NOT NULL AND NOT isnan(V16) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V17' AS col_a, 'V18' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(V18) > 0 THEN greatest(-1.0, least(1.0, corr(V17, V18))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND V18 IS NOT NULL AND NOT isnan(V18)
UNION ALL
SELECT 'V17' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V17, V19))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V17' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V17, V20))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V17' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V17, V21))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V17' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V17, V22))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V17' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V17, V23))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V17' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V17, V24))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V17' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V17, V25))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V17' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V17, V26))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V17' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V17, V27))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V17' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V17, V28))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V17' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V17) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V17, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V17 IS NOT NULL AND NOT isnan(V17) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V18' AS col_a, 'V19' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V18) > 0 AND var_samp(V19) > 0 THEN greatest(-1.0, least(1.0, corr(V18, V19))) END AS r, count(*) AS n FROM card_txns WHERE V18 IS NOT NULL AND NOT isnan(V18) AND V19 IS NOT NULL AND NOT isnan(V19)
UNION ALL
SELECT 'V18' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V18) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V18, V20))) END AS r, count(*) AS n FROM card_txns WHERE V18 IS NOT NULL AND NOT isnan(V18) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V18' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V18) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V18, V21))) END AS r, count(*) AS n FROM card_txns WHERE V18 IS NOT NULL AND NOT isnan(V18) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V18' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V18) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V18, V22))) END AS r, count(*) AS n FROM card_txns WHERE V18 IS NOT NULL AND NOT isnan(V18) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V18' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V18) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V18, V23))) END AS r, count(*) AS n FROM card_txns WHERE V18 IS NOT NULL AND NOT isnan(V18) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V18' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V18) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V18, V24))) END AS r, count(*) AS n FROM card_txns WHERE V18 IS NOT NULL AND NOT isnan(V18) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V18' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V18) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V18, V25))) END AS r, count(*) AS n FROM card_txns WHERE V18 IS NOT NULL AND NOT isnan(V18) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V18' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V18) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V18, V26))) END AS r, count(*) AS n FROM card_txns WHERE V18 IS NOT NULL AND NOT isnan(V18) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V18' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V18) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V18, V27))) END AS r, count(*) AS n FROM card_txns WHERE V18 IS NOT NULL AND NOT isnan(V18) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V18' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V18) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V18, V28))) END AS r, count(*) AS n FROM card_txns WHERE V18 IS NOT NULL AND NOT isnan(V18) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V18' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V18) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V18, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V18 IS NOT NULL AND NOT isnan(V18) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V19' AS col_a, 'V20' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V19) > 0 AND var_samp(V20) > 0 THEN greatest(-1.0, least(1.0, corr(V19, V20))) END AS r, count(*) AS n FROM card_txns WHERE V19 IS NOT NULL AND NOT isnan(V19) AND V20 IS NOT NULL AND NOT isnan(V20)
UNION ALL
SELECT 'V19' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V19) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V19, V21))) END AS r, count(*) AS n FROM card_txns WHERE V19 IS NOT NULL AND NOT isnan(V19) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V19' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V19) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V19, V22))) END AS r, count(*) AS n FROM card_txns WHERE V19 IS NOT NULL AND NOT isnan(V19) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V19' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V19) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V19, V23))) END AS r, count(*) AS n FROM card_txns WHERE V19 IS NOT NULL AND NOT isnan(V19) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V19' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V19) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V19, V24))) END AS r, count(*) AS n FROM card_txns WHERE V19 IS NOT NULL AND NOT isnan(V19) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V19' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V19) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V19, V25))) END AS r, count(*) AS n FROM card_txns WHERE V19 IS NOT NULL AND NOT isnan(V19) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V19' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V19) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V19, V26))) END AS r, count(*) AS n FROM card_txns WHERE V19 IS NOT NULL AND NOT isnan(V19) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V19' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V19) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V19, V27))) END AS r, count(*) AS n FROM card_txns WHERE V19 IS NOT NULL AND NOT isnan(V19) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V19' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V19) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V19, V28))) END AS r, count(*) AS n FROM card_txns WHERE V19 IS NOT NULL AND NOT isnan(V19) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V19' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V19) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V19, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V19 IS NOT NULL AND NOT isnan(V19) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V20' AS col_a, 'V21' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V20) > 0 AND var_samp(V21) > 0 THEN greatest(-1.0, least(1.0, corr(V20, V21))) END AS r, count(*) AS n FROM card_txns WHERE V20 IS NOT NULL AND NOT isnan(V20) AND V21 IS NOT NULL AND NOT isnan(V21)
UNION ALL
SELECT 'V20' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V20) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V20, V22))) END AS r, count(*) AS n FROM card_txns WHERE V20 IS NOT NULL AND NOT isnan(V20) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V20' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V20) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V20, V23))) END AS r, count(*) AS n FROM card_txns WHERE V20 IS NOT NULL AND NOT isnan(V20) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V20' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V20) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V20, V24))) END AS r, count(*) AS n FROM card_txns WHERE V20 IS NOT NULL AND NOT isnan(V20) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V20' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V20) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V20, V25))) END AS r, count(*) AS n FROM card_txns WHERE V20 IS NOT NULL AND NOT isnan(V20) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V20' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V20) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V20, V26))) END AS r, count(*) AS n FROM card_txns WHERE V20 IS NOT NULL AND NOT isnan(V20) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V20' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V20) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V20, V27))) END AS r, count(*) AS n FROM card_txns WHERE V20 IS NOT NULL AND NOT isnan(V20) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V20' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V20) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V20, V28))) END AS r, count(*) AS n FROM card_txns WHERE V20 IS NOT NULL AND NOT isnan(V20) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V20' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V20) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V20, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V20 IS NOT NULL AND NOT isnan(V20) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V21' AS col_a, 'V22' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V21) > 0 AND var_samp(V22) > 0 THEN greatest(-1.0, least(1.0, corr(V21, V22))) END AS r, count(*) AS n FROM card_txns WHERE V21 IS NOT NULL AND NOT isnan(V21) AND V22 IS NOT NULL AND NOT isnan(V22)
UNION ALL
SELECT 'V21' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V21) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V21, V23))) END AS r, count(*) AS n FROM card_txns WHERE V21 IS NOT NULL AND NOT isnan(V21) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V21' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V21) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V21, V24))) END AS r, count(*) AS n FROM card_txns WHERE V21 IS NOT NULL AND NOT isnan(V21) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V21' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V21) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V21, V25))) END AS r, count(*) AS n FROM card_txns WHERE V21 IS NOT NULL AND NOT isnan(V21) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V21' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V21) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V21, V26))) END AS r, count(*) AS n FROM card_txns WHERE V21 IS NOT NULL AND NOT isnan(V21) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V21' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V21) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V21, V27))) END AS r, count(*) AS n FROM card_txns WHERE V21 IS NOT NULL AND NOT isnan(V21) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V21' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V21) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V21, V28))) END AS r, count(*) AS n FROM card_txns WHERE V21 IS NOT NULL AND NOT isnan(V21) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V21' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V21) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V21, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V21 IS NOT NULL AND NOT isnan(V21) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V22' AS col_a, 'V23' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V22) > 0 AND var_samp(V23) > 0 THEN greatest(-1.0, least(1.0, corr(V22, V23))) END AS r, count(*) AS n FROM card_txns WHERE V22 IS NOT NULL AND NOT isnan(V22) AND V23 IS NOT NULL AND NOT isnan(V23)
UNION ALL
SELECT 'V22' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V22) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V22, V24))) END AS r, count(*) AS n FROM card_txns WHERE V22 IS NOT NULL AND NOT isnan(V22) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V22' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V22) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V22, V25))) END AS r, count(*) AS n FROM card_txns WHERE V22 IS NOT NULL AND NOT isnan(V22) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V22' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V22) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V22, V26))) END AS r, count(*) AS n FROM card_txns WHERE V22 IS NOT NULL AND NOT isnan(V22) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V22' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V22) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V22, V27))) END AS r, count(*) AS n FROM card_txns WHERE V22 IS NOT NULL AND NOT isnan(V22) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V22' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V22) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V22, V28))) END AS r, count(*) AS n FROM card_txns WHERE V22 IS NOT NULL AND NOT isnan(V22) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V22' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V22) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V22, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V22 IS NOT NULL AND NOT isnan(V22) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V23' AS col_a, 'V24' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V23) > 0 AND var_samp(V24) > 0 THEN greatest(-1.0, least(1.0, corr(V23, V24))) END AS r, count(*) AS n FROM card_txns WHERE V23 IS NOT NULL AND NOT isnan(V23) AND V24 IS NOT NULL AND NOT isnan(V24)
UNION ALL
SELECT 'V23' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V23) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V23, V25))) END AS r, count(*) AS n FROM card_txns WHERE V23 IS NOT NULL AND NOT isnan(V23) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V23' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V23) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V23, V26))) END AS r, count(*) AS n FROM card_txns WHERE V23 IS NOT NULL AND NOT isnan(V23) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V23' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V23) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V23, V27))) END AS r, count(*) AS n FROM card_txns WHERE V23 IS NOT NULL AND NOT isnan(V23) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V23' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V23) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V23, V28))) END AS r, count(*) AS n FROM card_txns WHERE V23 IS NOT NULL AND NOT isnan(V23) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V23' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V23) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V23, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V23 IS NOT NULL AND NOT isnan(V23) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V24' AS col_a, 'V25' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V24) > 0 AND var_samp(V25) > 0 THEN greatest(-1.0, least(1.0, corr(V24, V25))) END AS r, count(*) AS n FROM card_txns WHERE V24 IS NOT NULL AND NOT isnan(V24) AND V25 IS NOT NULL AND NOT isnan(V25)
UNION ALL
SELECT 'V24' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V24) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V24, V26))) END AS r, count(*) AS n FROM card_txns WHERE V24 IS NOT NULL AND NOT isnan(V24) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V24' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V24) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V24, V27))) END AS r, count(*) AS n FROM card_txns WHERE V24 IS NOT NULL AND NOT isnan(V24) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V24' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V24) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V24, V28))) END AS r, count(*) AS n FROM card_txns WHERE V24 IS NOT NULL AND NOT isnan(V24) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V24' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V24) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V24, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V24 IS NOT NULL AND NOT isnan(V24) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V25' AS col_a, 'V26' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V25) > 0 AND var_samp(V26) > 0 THEN greatest(-1.0, least(1.0, corr(V25, V26))) END AS r, count(*) AS n FROM card_txns WHERE V25 IS NOT NULL AND NOT isnan(V25) AND V26 IS NOT NULL AND NOT isnan(V26)
UNION ALL
SELECT 'V25' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V25) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V25, V27))) END AS r, count(*) AS n FROM card_txns WHERE V25 IS NOT NULL AND NOT isnan(V25) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V25' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V25) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V25, V28))) END AS r, count(*) AS n FROM card_txns WHERE V25 IS NOT NULL AND NOT isnan(V25) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V25' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V25) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V25, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V25 IS NOT NULL AND NOT isnan(V25) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V26' AS col_a, 'V27' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V26) > 0 AND var_samp(V27) > 0 THEN greatest(-1.0, least(1.0, corr(V26, V27))) END AS r, count(*) AS n FROM card_txns WHERE V26 IS NOT NULL AND NOT isnan(V26) AND V27 IS NOT NULL AND NOT isnan(V27)
UNION ALL
SELECT 'V26' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V26) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V26, V28))) END AS r, count(*) AS n FROM card_txns WHERE V26 IS NOT NULL AND NOT isnan(V26) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V26' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V26) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V26, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V26 IS NOT NULL AND NOT isnan(V26) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V27' AS col_a, 'V28' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V27) > 0 AND var_samp(V28) > 0 THEN greatest(-1.0, least(1.0, corr(V27, V28))) END AS r, count(*) AS n FROM card_txns WHERE V27 IS NOT NULL AND NOT isnan(V27) AND V28 IS NOT NULL AND NOT isnan(V28)
UNION ALL
SELECT 'V27' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V27) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V27, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V27 IS NOT NULL AND NOT isnan(V27) AND Amount IS NOT NULL AND NOT isnan(Amount)
UNION ALL
SELECT 'V28' AS col_a, 'Amount' AS col_b, CASE WHEN count(*) >= 2 AND var_samp(V28) > 0 AND var_samp(Amount) > 0 THEN greatest(-1.0, least(1.0, corr(V28, Amount))) END AS r, count(*) AS n FROM card_txns WHERE V28 IS NOT NULL AND NOT isnan(V28) AND Amount IS NOT NULL AND NOT isnan(Amount)
) WHERE abs(r) >= 0.75
