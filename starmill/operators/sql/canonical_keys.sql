SELECT 'reviews' AS source_table, review_id, product_id AS asin, customer_id AS reviewerID,
       product_id, customer_id
FROM reviews
UNION ALL
SELECT 'feed_batches', review_id, asin, reviewerid, NULL, NULL FROM feed_batches
UNION ALL
SELECT 'feed_batches_v2', review_id, asin, reviewerid, product_id, customer_id FROM feed_batches_v2
