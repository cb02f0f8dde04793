WITH products AS (
    SELECT asin, count(*) AS n, count(*) FILTER (star_rating <= 2) AS low, low / n AS p, 1.96::DOUBLE AS z,
           (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS bound
    FROM {{valid_ratings}}
    WHERE asin IS NOT NULL
    GROUP BY asin
)
SELECT (row_number() OVER (ORDER BY bound DESC, asin))::INTEGER AS place,
       asin, n AS ratings, low AS rejections, p AS rejection_share, bound AS share_at_least
FROM products
WHERE low > 0
QUALIFY place <= 20
