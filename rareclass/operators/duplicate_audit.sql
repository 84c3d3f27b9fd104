-- Ids held by more than one row: repeats, corrections and conflicts.
WITH latest AS (SELECT id, max(ingested_at) AS t FROM card_txns GROUP BY id),
d AS (SELECT DISTINCT * FROM card_txns),
per AS (SELECT id, count(*) AS rows, list_sort(list_distinct(list(source_file))) AS files,
               min(Class) <> max(Class) AS lc
        FROM card_txns GROUP BY id HAVING count(*) > 1),
dist AS (SELECT id, count(*) AS distinct_rows FROM d GROUP BY id),
at_latest AS (SELECT d.id, count(*) AS k FROM d JOIN latest l ON d.id = l.id AND d.ingested_at = l.t GROUP BY d.id)
SELECT per.id, per.rows, dist.distinct_rows, per.files,
       CASE WHEN dist.distinct_rows = 1 THEN 'repeat' WHEN at_latest.k = 1 THEN 'correction' ELSE 'conflict' END AS kind,
       coalesce(per.lc, false) AS label_changed
FROM per JOIN dist USING (id) JOIN at_latest USING (id)
