-- The reviews rated 1 to 5, with the month as a running number and whether the date is believable.
SELECT product_id AS asin, customer_id AS reviewerID, star_rating,
       year(review_date)::INTEGER AS review_year, month(review_date)::INTEGER AS review_month,
       year(review_date) * 12 + month(review_date) - 1 AS month_no,
       review_date BETWEEN DATE '1990-01-01' AND make_timestamp(epoch_us(ingestion_timestamp))::DATE AS plausible
FROM reviews
WHERE star_rating BETWEEN 1 AND 5
