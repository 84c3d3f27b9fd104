-- Per-feature log-odds contributions relative to the average scored row.
WITH latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
cand AS (SELECT DISTINCT c.* FROM card_txns c JOIN latest l ON c.id = l.id AND c.ingested_at = l.t),
cur AS (SELECT * FROM cand WHERE id IN (SELECT id FROM cand GROUP BY id HAVING count(*) = 1)),
lab AS (SELECT * FROM cur WHERE Class IN (0, 1)),
wt AS (SELECT DISTINCT model, feature, weight, mean, stddev FROM model_weights),
ok AS (SELECT model FROM wt GROUP BY model
       HAVING count(*) FILTER (WHERE feature IN ('V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount') AND stddev IS NOT NULL AND NOT isnan(stddev) AND stddev <> 0 AND mean IS NOT NULL AND NOT isnan(mean)) = 29
          AND count(*) FILTER (WHERE feature = '__intercept__') = 1),
rows_ AS (SELECT * FROM cur WHERE (V1 IS NOT NULL AND NOT isnan(V1) AND V2 IS NOT NULL AND NOT isnan(V2) AND V3 IS NOT NULL AND NOT isnan(V3) AND V4 IS NOT NULL AND NOT isnan(V4) AND V5 IS NOT NULL AND NOT isnan(V5) AND V6 IS NOT NULL AND NOT isnan(V6) AND V7 IS NOT NULL AND NOT isnan(V7) AND V8 IS NOT NULL AND NOT isnan(V8) AND V9 IS NOT NULL AND NOT isnan(V9) AND V10 IS NOT NULL AND NOT isnan(V10) AND V11 IS NOT NULL AND NOT isnan(V11) AND V12 IS NOT NULL AND NOT isnan(V12) AND V13 IS NOT NULL AND NOT isnan(V13) AND V14 IS NOT NULL AND NOT isnan(V14) AND V15 IS NOT NULL AND NOT isnan(V15) AND V16 IS NOT NULL AND NOT isnan(V16) AND V17 IS NOT NULL AND NOT isnan(V17) AND V18 IS NOT NULL AND NOT isnan(V18) AND V19 IS NOT NULL AND NOT isnan(V19) AND V20 IS NOT NULL AND NOT isnan(V20) AND V21 IS NOT NULL AND NOT isnan(V21) AND V22 IS NOT NULL AND NOT isnan(V22) AND V23 IS NOT NULL AND NOT isnan(V23) AND V24 IS NOT NULL AND NOT isnan(V24) AND V25 IS NOT NULL AND NOT isnan(V25) AND V26 IS NOT NULL AND NOT isnan(V26) AND V27 IS NOT NULL AND NOT isnan(V27) AND V28 IS NOT NULL AND NOT isnan(V28) AND Amount IS NOT NULL AND NOT isnan(Amount))),
x AS (SELECT * FROM (
  SELECT id, 'V1' AS "column", V1 AS value FROM rows_
  UNION ALL
  SELECT id, 'V2' AS "column", V2 AS value FROM rows_
  UNION ALL
  SELECT id, 'V3' AS "column", V3 AS value FROM rows_
  UNION ALL
  SELECT id, 'V4' AS "column", V4 AS value FROM rows_
  UNION ALL
  SELECT id, 'V5' AS "column", V5 AS value FROM rows_
  UNION ALL
  SELECT id, 'V6' AS "column", V6 AS value FROM rows_
  UNION ALL
  SELECT id, 'V7' AS "column", V7 AS value FROM rows_
  UNION ALL
  SELECT id, 'V8' AS "column", V8 AS value FROM rows_
  UNION ALL
  SELECT id, 'V9' AS "column", V9 AS value FROM rows_
  UNION ALL
  SELECT id, 'V10' AS "column", V10 AS value FROM rows_
  UNION ALL
  SELECT id, 'V11' AS "column", V11 AS value FROM rows_
  UNION ALL
  SELECT id, 'V12' AS "column", V12 AS value FROM rows_
  UNION ALL
  SELECT id, 'V13' AS "column", V13 AS value FROM rows_
  UNION ALL
  SELECT id, 'V14' AS "column", V14 AS value FROM rows_
  UNION ALL
  SELECT id, 'V15' AS "column", V15 AS value FROM rows_
  UNION ALL
  SELECT id, 'V16' AS "column", V16 AS value FROM rows_
  UNION ALL
  SELECT id, 'V17' AS "column", V17 AS value FROM rows_
  UNION ALL
  SELECT id, 'V18' AS "column", V18 AS value FROM rows_
  UNION ALL
  SELECT id, 'V19' AS "column", V19 AS value FROM rows_
  UNION ALL
  SELECT id, 'V20' AS "column", V20 AS value FROM rows_
  UNION ALL
  SELECT id, 'V21' AS "column", V21 AS value FROM rows_
  UNION ALL
  SELECT id, 'V22' AS "column", V22 AS value FROM rows_
  UNION ALL
  SELECT id, 'V23' AS "column", V23 AS value FROM rows_
  UNION ALL
  SELECT id, 'V24' AS "column", V24 AS value FROM rows_
  UNION ALL
  SELECT id, 'V25' AS "column", V25 AS value FROM rows_
  UNION ALL
  SELECT id, 'V26' AS "column", V26 AS value FROM rows_
  UNION ALL
  SELECT id, 'V27' AS "column", V27 AS value FROM rows_
  UNION ALL
  SELECT id, 'V28' AS "column", V28 AS value FROM rows_
  UNION ALL
  SELECT id, 'Amount' AS "column", Amount AS value FROM rows_
)),
z AS (SELECT wt.model, x.id, x."column" AS feature, wt.weight, (x.value - wt.mean) / wt.stddev AS z
      FROM x JOIN wt ON x."column" = wt.feature WHERE wt.model IN (SELECT model FROM ok)),
icpt AS (SELECT model, weight AS intercept FROM wt WHERE feature = '__intercept__' AND model IN (SELECT model FROM ok)),
zb AS (SELECT model, feature, avg(z) AS zbar FROM z GROUP BY ALL),
base AS (SELECT zb.model, icpt.intercept + sum(wt.weight * zb.zbar) AS base
         FROM zb JOIN wt ON zb.model = wt.model AND zb.feature = wt.feature JOIN icpt ON icpt.model = zb.model GROUP BY zb.model, icpt.intercept),
contrib AS (SELECT z.model, z.id, z.feature, z.weight * (z.z - zb.zbar) AS contribution, base.base
            FROM z JOIN zb USING (model, feature) JOIN base USING (model))
SELECT * FROM contrib
