-- The feed lines that hold one JSON object.
SELECT line_no, record
FROM (SELECT line_no, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS record FROM feed_lines)
WHERE json_type(record) = 'OBJECT'
