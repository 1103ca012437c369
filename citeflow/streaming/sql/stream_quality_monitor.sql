SELECT delivered_at::DATE AS day, count(*) AS total_records,
    count(*) FILTER (NOT is_valid) AS invalid_records,
    100 * (total_records - invalid_records) / total_records AS quality_score,
    10 * invalid_records > total_records AS alert
FROM checked
GROUP BY delivered_at::DATE
