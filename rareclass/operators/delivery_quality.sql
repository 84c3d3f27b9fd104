-- Per delivered file: volume, distinct ids, missing cells, labels and event-time range.
SELECT source_file, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       CAST(sum(CAST(V1 IS NULL OR isnan(V1) AS BIGINT) + CAST(V2 IS NULL OR isnan(V2) AS BIGINT) + CAST(V3 IS NULL OR isnan(V3) AS BIGINT) + CAST(V4 IS NULL OR isnan(V4) AS BIGINT) + CAST(V5 IS NULL OR isnan(V5) AS BIGINT) + CAST(V6 IS NULL OR isnan(V6) AS BIGINT) + CAST(V7 IS NULL OR isnan(V7) AS BIGINT) + CAST(V8 IS NULL OR isnan(V8) AS BIGINT) + CAST(V9 IS NULL OR isnan(V9) AS BIGINT) + CAST(V10 IS NULL OR isnan(V10) AS BIGINT) + CAST(V11 IS NULL OR isnan(V11) AS BIGINT) + CAST(V12 IS NULL OR isnan(V12) AS BIGINT) + CAST(V13 IS NULL OR isnan(V13) AS BIGINT) + CAST(V14 IS NULL OR isnan(V14) AS BIGINT) + CAST(V15 IS NULL OR isnan(V15) AS BIGINT) + CAST(V16 IS NULL OR isnan(V16) AS BIGINT) + CAST(V17 IS NULL OR isnan(V17) AS BIGINT) + CAST(V18 IS NULL OR isnan(V18) AS BIGINT) + CAST(V19 IS NULL OR isnan(V19) AS BIGINT) + CAST(V20 IS NULL OR isnan(V20) AS BIGINT) + CAST(V21 IS NULL OR isnan(V21) AS BIGINT) + CAST(V22 IS NULL OR isnan(V22) AS BIGINT) + CAST(V23 IS NULL OR isnan(V23) AS BIGINT) + CAST(V24 IS NULL OR isnan(V24) AS BIGINT) + CAST(V25 IS NULL OR isnan(V25) AS BIGINT) + CAST(V26 IS NULL OR isnan(V26) AS BIGINT) + CAST(V27 IS NULL OR isnan(V27) AS BIGINT) + CAST(V28 IS NULL OR isnan(V28) AS BIGINT) + CAST(Amount IS NULL OR isnan(Amount) AS BIGINT)) AS BIGINT) AS missing_cells,
       count(*) FILTER (WHERE Class IS NULL OR Class NOT IN (0, 1)) AS invalid_labels,
       count(*) FILTER (WHERE Class = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE Class IN (0, 1)) > 0 THEN
         count(*) FILTER (WHERE Class = 1) / count(*) FILTER (WHERE Class IN (0, 1)) END AS fraud_rate,
       min(txn_time) AS first_txn, max(txn_time) AS last_txn,
       max((epoch_us(ingested_at) - epoch_us(txn_time)) / 3600000000.0) AS max_lateness_hours
FROM card_txns GROUP BY source_file
