-- The histogram of a relation named measured, which has a value x and the number of bins.
WITH spans AS (
    SELECT x, min(x) OVER () AS lo, ceil((max(x) OVER () - min(x) OVER () + 1) / bins)::BIGINT AS width
    FROM measured
), binned AS (
    SELECT ((x - lo) // width)::INTEGER AS bin, lo, width FROM spans
)
SELECT bin, lo + bin * width AS bin_start, lo + (bin + 1) * width AS bin_end, count(*) AS reviewers
FROM binned
GROUP BY ALL
