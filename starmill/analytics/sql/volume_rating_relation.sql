SELECT pow(2, floor(log2(n)))::BIGINT AS volume_from, (25 * floor(4 * total / n))::BIGINT AS rating_from,
       count(*) AS products, sum(n)::BIGINT AS ratings, sum(low) / sum(n) AS rejection_share
FROM (
    SELECT count(star_rating) AS n, sum(star_rating) AS total, count(*) FILTER (star_rating <= 2) AS low
    FROM reviews
    GROUP BY product_id
    HAVING n >= 15
)
GROUP BY ALL
