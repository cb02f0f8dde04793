WITH means AS (
    SELECT asin, month_no, (200 * total + n) // (2 * n) AS mean FROM {{rated_months}}
), changes AS (
    SELECT asin, mean, abs(mean - lag(mean) OVER (PARTITION BY asin ORDER BY month_no)) AS change FROM means
)
SELECT asin, count(*) AS rated_months,
       sqrt((count(*) * sum(mean * mean) - sum(mean) * sum(mean)) / (count(*) * (count(*) - 1))) / 100
           AS volatility,
       sum(change) / count(change) / 100 AS mean_change, max(change) / 100 AS max_change
FROM changes
GROUP BY asin
HAVING count(*) >= 2
