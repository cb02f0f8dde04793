WITH records AS {{feed_records}}, members AS (
    SELECT field_name,
           CASE json_type(record -> field_name)
               WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long'
               WHEN 'NULL' THEN NULL ELSE lower(json_type(record -> field_name))
           END AS kind
    FROM (SELECT record, unnest(list_distinct(json_keys(record))) AS field_name FROM records)
)
SELECT field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
            ELSE 'string' END AS field_type,
       count(kind) AS filled_records,
       (SELECT count(*) FROM records) - count(kind) AS null_records
FROM members
GROUP BY field_name
