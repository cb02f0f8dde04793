WITH stored AS (
    SELECT 'reviews' AS table_name, column_name, column_type FROM (DESCRIBE reviews)
    UNION ALL
    SELECT 'bronze_reviews', column_name, column_type FROM (DESCRIBE bronze_reviews)
    UNION ALL
    SELECT 'feed_batches', column_name, column_type FROM (DESCRIBE feed_batches)
), actual AS (
    SELECT table_name, column_name,
           CASE column_type
               WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT[]' THEN 'array<bigint>'
               WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type)
           END AS actual_type
    FROM stored
), silver(expected_type, columns) AS (
    VALUES ('int', ['star_rating', 'helpful_votes', 'total_votes']),
           ('date', ['review_date']),
           ('timestamp', ['ingestion_timestamp']),
           ('string', ['marketplace', 'customer_id', 'review_id', 'product_id', 'product_parent', 'product_title',
                       'product_category', 'vine', 'verified_purchase', 'review_headline', 'review_body'])
), expected AS (
    SELECT unnest(['reviews', 'bronze_reviews', 'feed_batches']) AS table_name, column_name, expected_type
    FROM (SELECT unnest(columns) AS column_name, expected_type FROM silver)
)
SELECT table_name, column_name, expected_type, actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
            WHEN actual_type <> expected_type THEN 'mistyped' ELSE 'ok' END AS status
FROM expected FULL JOIN actual USING (table_name, column_name)
