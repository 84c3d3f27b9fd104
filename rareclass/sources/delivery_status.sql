-- Landing status of every path in the landing area or the landing log.
WITH paths AS (SELECT path FROM deliveries UNION SELECT path FROM landing_log),
e AS (SELECT path, count(*) AS entries, max(landed_at) AS last_landed_at FROM landing_log GROUP BY path),
lc AS (SELECT l.path, max(l.row_count) AS last_row_count FROM landing_log l JOIN e ON l.path = e.path AND l.landed_at = e.last_landed_at GROUP BY l.path),
m AS (SELECT DISTINCT d.path FROM deliveries d JOIN landing_log l ON l.path = d.path AND l.length = d.length AND l.modification_time = d.modification_time)
SELECT p.path,
       CASE WHEN d.path IS NOT NULL AND m.path IS NOT NULL THEN 'landed'
            WHEN d.path IS NOT NULL AND e.entries > 0 THEN 'changed'
            WHEN d.path IS NOT NULL THEN 'new' ELSE 'removed' END AS status,
       e.last_landed_at, lc.last_row_count, coalesce(e.entries, 0) AS entries
FROM paths p LEFT JOIN deliveries d ON d.path = p.path LEFT JOIN e ON e.path = p.path
LEFT JOIN lc ON lc.path = p.path LEFT JOIN m ON m.path = p.path
