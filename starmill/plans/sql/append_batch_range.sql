SELECT *
FROM feed_batches
WHERE batch_id >= 1 AND batch_id < (
    SELECT coalesce(min(n), 90) FROM range(1, 90) numbers(n) WHERE n NOT IN (SELECT batch_id FROM feed_batches)
)
