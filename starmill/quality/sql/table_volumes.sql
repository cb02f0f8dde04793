SELECT 'silver' AS table_name, count(*) AS row_count FROM reviews
UNION ALL
SELECT 'product_metrics', count(*) FROM {{product_metrics}}
UNION ALL
SELECT 'monthly_product_metrics', count(*) FROM {{monthly_product_metrics}}
UNION ALL
SELECT 'reviewer_metrics', count(*) FROM {{reviewer_metrics}}
