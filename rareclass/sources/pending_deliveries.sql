-- Delivery files with no landing-log entry matching path, length and modification time.
SELECT d.path, d.length, d.modification_time,
       CASE WHEN d.path IN (SELECT path FROM landing_log) THEN 'changed' ELSE 'new' END AS reason
FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM landing_log l WHERE l.path = d.path AND l.length = d.length AND l.modification_time = d.modification_time)
