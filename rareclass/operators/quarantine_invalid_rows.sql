-- Rows breaking the label rule or missing a feature, with the broken rule names.
SELECT *, list_filter([CASE WHEN (Class IS NULL OR Class NOT IN (0, 1)) THEN 'label' END,
                       CASE WHEN NOT ((V1 IS NOT NULL AND NOT isnan(V1) AND V2 IS NOT NULL AND NOT isnan(V2) AND V3 IS NOT NULL AND NOT isnan(V3) AND V4 IS NOT NULL AND NOT isnan(V4) AND V5 IS NOT NULL AND NOT isnan(V5) AND V6 IS NOT NULL AND NOT isnan(V6) AND V7 IS NOT NULL AND NOT isnan(V7) AND V8 IS NOT NULL AND NOT isnan(V8) AND V9 IS NOT NULL AND NOT isnan(V9) AND V10 IS NOT NULL AND NOT isnan(V10) AND V11 IS NOT NULL AND NOT isnan(V11) AND V12 IS NOT NULL AND NOT isnan(V12) AND V13 IS NOT NULL AND NOT isnan(V13) AND V14 IS NOT NULL AND NOT isnan(V14) AND V15 IS NOT NULL AND NOT isnan(V15) AND V16 IS NOT NULL AND NOT isnan(V16) AND V17 IS NOT NULL AND NOT isnan(V17) AND V18 IS NOT NULL AND NOT isnan(V18) AND V19 IS NOT NULL AND NOT isnan(V19) AND V20 IS NOT NULL AND NOT isnan(V20) AND V21 IS NOT NULL AND NOT isnan(V21) AND V22 IS NOT NULL AND NOT isnan(V22) AND V23 IS NOT NULL AND NOT isnan(V23) AND V24 IS NOT NULL AND NOT isnan(V24) AND V25 IS NOT NULL AND NOT isnan(V25) AND V26 IS NOT NULL AND NOT isnan(V26) AND V27 IS NOT NULL AND NOT isnan(V27) AND V28 IS NOT NULL AND NOT isnan(V28) AND Amount IS NOT NULL AND NOT isnan(Amount))) THEN 'missing_value' END], lambda x: x IS NOT NULL) AS reasons
FROM card_txns
WHERE (Class IS NULL OR Class NOT IN (0, 1)) OR NOT (V1 IS NOT NULL AND NOT isnan(V1) AND V2 IS NOT NULL AND NOT isnan(V2) AND V3 IS NOT NULL AND NOT isnan(V3) AND V4 IS NOT NULL AND NOT isnan(V4) AND V5 IS NOT NULL AND NOT isnan(V5) AND V6 IS NOT NULL AND NOT isnan(V6) AND V7 IS NOT NULL AND NOT isnan(V7) AND V8 IS NOT NULL AND NOT isnan(V8) AND V9 IS NOT NULL AND NOT isnan(V9) AND V10 IS NOT NULL AND NOT isnan(V10) AND V11 IS NOT NULL AND NOT isnan(V11) AND V12 IS NOT NULL AND NOT isnan(V12) AND V13 IS NOT NULL AND NOT isnan(V13) AND V14 IS NOT NULL AND NOT isnan(V14) AND V15 IS NOT NULL AND NOT isnan(V15) AND V16 IS NOT NULL AND NOT isnan(V16) AND V17 IS NOT NULL AND NOT isnan(V17) AND V18 IS NOT NULL AND NOT isnan(V18) AND V19 IS NOT NULL AND NOT isnan(V19) AND V20 IS NOT NULL AND NOT isnan(V20) AND V21 IS NOT NULL AND NOT isnan(V21) AND V22 IS NOT NULL AND NOT isnan(V22) AND V23 IS NOT NULL AND NOT isnan(V23) AND V24 IS NOT NULL AND NOT isnan(V24) AND V25 IS NOT NULL AND NOT isnan(V25) AND V26 IS NOT NULL AND NOT isnan(V26) AND V27 IS NOT NULL AND NOT isnan(V27) AND V28 IS NOT NULL AND NOT isnan(V28) AND Amount IS NOT NULL AND NOT isnan(Amount))
