WITH sorted AS (
    SELECT list(total_reviews_written ORDER BY total_reviews_written) AS counts, 99 * (count(*) - 1) AS position
    FROM {{reviewer_metrics}}
), neighbours AS (
    SELECT counts[position // 100 + 1] AS below, counts[position // 100 + 2] AS above, position % 100 AS part
    FROM sorted
)
SELECT greatest(10, below + coalesce((above - below) * part // 100, 0)) AS cutoff
FROM neighbours
