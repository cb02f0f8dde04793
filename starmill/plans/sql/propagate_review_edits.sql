WITH silver AS {{upsert_silver}}
SELECT * FROM {{stacked_marts}}
