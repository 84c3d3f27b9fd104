-- Positive rate per part of the three-way split against the overall rate.
WITH latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
cand AS (SELECT DISTINCT c.* FROM card_txns c JOIN latest l ON c.id = l.id AND c.ingested_at = l.t),
cur AS (SELECT * FROM cand WHERE id IN (SELECT id FROM cand GROUP BY id HAVING count(*) = 1)),
lab AS (SELECT * FROM cur WHERE Class IN (0, 1)),
r3 AS (SELECT *, row_number() OVER (PARTITION BY Class ORDER BY h, id) AS rk, count(*) OVER (PARTITION BY Class) AS nc
  FROM (SELECT *, CAST(('0x' || substr(md5('split:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) AS h FROM lab)),
sp AS (SELECT *, CASE WHEN rk <= (nc * 70) // 100 THEN 'train' WHEN rk <= (nc * 85) // 100 THEN 'val' ELSE 'test' END AS split FROM r3),
per AS (SELECT split, count(*) AS n, count(*) FILTER (WHERE Class = 1) AS positives FROM sp GROUP BY split),
o AS (SELECT sum(positives) / sum(n) AS overall_rate FROM per)
SELECT split, n, positives, positives / n AS rate, overall_rate, abs(positives / n - overall_rate) AS abs_gap,
       CASE WHEN overall_rate <> 0 THEN abs(positives / n - overall_rate) / overall_rate END AS rel_gap,
       abs(positives / n - overall_rate) <= 0.02 AS within
FROM per, o
