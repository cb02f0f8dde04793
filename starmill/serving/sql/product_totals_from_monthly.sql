SELECT (row_number() OVER (ORDER BY total_reviews DESC, asin NULLS LAST))::INTEGER AS place, asin, total_reviews,
       (sign(hundredths) * ((2 * abs(hundredths) + months) // (2 * months)))::DOUBLE / 100 AS general_avg
FROM (
    SELECT asin, sum(monthly_reviews)::BIGINT AS total_reviews, count(monthly_avg_rating) AS months,
           sum(round(monthly_avg_rating * 100)::BIGINT) AS hundredths
    FROM {{monthly_product_metrics}}
    GROUP BY asin
)
QUALIFY place <= 100
