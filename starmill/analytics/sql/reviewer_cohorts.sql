WITH activity AS (
    SELECT customer_id, year(review_date)::INTEGER AS active_year,
           min(active_year) OVER (PARTITION BY customer_id) AS cohort_year
    FROM reviews
    WHERE customer_id IS NOT NULL
      AND review_date BETWEEN DATE '1990-01-01' AND make_timestamp(epoch_us(ingestion_timestamp))::DATE
), cohorts AS (
    SELECT cohort_year, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY cohort_year
)
SELECT cohort_year, active_year, count(DISTINCT customer_id) AS active_reviewers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, active_year, cohort_size
