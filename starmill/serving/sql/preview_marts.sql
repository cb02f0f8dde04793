SELECT mart, (row_number() OVER page)::INTEGER AS place, entity_id, review_year, review_month, ratings, avg_rating
FROM {{build_gold}}
WINDOW page AS (PARTITION BY mart ORDER BY entity_id NULLS LAST, review_year, review_month)
QUALIFY place <= 100
