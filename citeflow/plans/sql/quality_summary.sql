SELECT count(*) AS total_records,
    count(*) FILTER (is_valid) AS valid_records,
    total_records - valid_records AS invalid_records,
    round_even(10000 * valid_records / nullif(total_records, 0), 0) / 100 AS quality_score
FROM checked
