WITH versions AS (
    SELECT 'reviews' AS table_name, review_id, copies
    FROM (SELECT * EXCLUDE (ingestion_timestamp), count(*) AS copies FROM reviews GROUP BY ALL)
    UNION ALL
    SELECT 'bronze_reviews', review_id, copies
    FROM (SELECT * EXCLUDE (load_id, landed_at), count(*) AS copies FROM bronze_reviews GROUP BY ALL)
    UNION ALL
    SELECT 'feed_batches', review_id, copies
    FROM (SELECT * EXCLUDE (batch_id), count(*) AS copies FROM feed_batches GROUP BY ALL)
), per_key AS (
    SELECT table_name, sum(copies) AS copies, count(*) AS versions
    FROM versions
    WHERE review_id IS NOT NULL
    GROUP BY table_name, review_id
)
SELECT table_name, count(copies) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
       (coalesce(sum(copies), 0) - count(copies))::BIGINT AS surplus_rows,
       count(*) FILTER (versions > 1) AS conflicting_keys, count(*) FILTER (copies > 1) = 0 AS passed
FROM (SELECT unnest(['reviews', 'bronze_reviews', 'feed_batches']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
