-- Observed label values against the contract's allowed values.
WITH allowed AS (SELECT DISTINCT CAST(unnest(allowed_values) AS INTEGER) AS label FROM contract_columns WHERE role = 'label'),
obs AS (SELECT CAST(Class AS INTEGER) AS label, count(*) AS n FROM card_txns GROUP BY Class),
j AS (SELECT coalesce(o.label, a.label) AS label, coalesce(o.n, 0) AS n, a.label IS NOT NULL AS allowed
      FROM obs o FULL OUTER JOIN allowed a ON o.label = a.label)
SELECT label, n, allowed, CASE WHEN (n > 0 AND NOT allowed) OR (allowed AND n = 0) THEN 'fail' ELSE 'pass' END AS status FROM j
