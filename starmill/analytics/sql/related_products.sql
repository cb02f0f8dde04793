WITH readings AS (
    SELECT product_id, customer_id, count(*) OVER (PARTITION BY product_id) AS readers
    FROM (SELECT DISTINCT product_id, customer_id FROM reviews WHERE product_id IS NOT NULL AND customer_id IS NOT NULL)
), pairs AS (
    SELECT own.product_id AS asin, other.product_id AS related_asin, count(*) AS shared_readers,
           count(*) / (own.readers + other.readers - count(*)) AS overlap
    FROM readings AS own JOIN readings AS other USING (customer_id)
    WHERE own.product_id <> other.product_id
    GROUP BY own.product_id, other.product_id, own.readers, other.readers
    HAVING count(*) >= 3
)
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY overlap DESC, related_asin)::INTEGER AS place,
       related_asin, shared_readers, overlap
FROM pairs
QUALIFY place <= 10
