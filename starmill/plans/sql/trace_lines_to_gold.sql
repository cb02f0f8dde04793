WITH bronze AS {{split_lines}}
SELECT load_id, source_file,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN NOT regexp_matches(line_text, '[^ \t]') THEN 'blank'
            WHEN review_id IS NULL THEN 'no_id'
            WHEN star_rating IS NULL THEN 'unrated'
            WHEN review_date IS NULL THEN 'undated'
            ELSE 'counted' END AS fate,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM {{typed_bronze}}
GROUP BY ALL
