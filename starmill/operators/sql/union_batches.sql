SELECT * FROM feed_batches
UNION ALL BY NAME
SELECT * FROM feed_batches_v2
