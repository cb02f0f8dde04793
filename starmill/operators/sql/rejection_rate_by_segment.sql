WITH keyed AS (
    SELECT unnest([
               {dimension: 'marketplace', segment: marketplace},
               {dimension: 'vine', segment: vine},
               {dimension: 'verified_purchase', segment: verified_purchase},
               {dimension: 'review_year', segment: year(review_date)::VARCHAR}
           ]) AS key,
           star_rating, review_date
    FROM reviews
)
SELECT key.dimension AS dimension, key.segment AS segment, total_reviews, avg_rating, rejection_rate_pct
FROM {{rating_figures}}
