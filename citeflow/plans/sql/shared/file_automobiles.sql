SELECT * REPLACE (
    CASE WHEN regexp_full_match(year, '\s*[+-]?\d+\s*') THEN TRY_CAST(year AS BIGINT) END AS year)
FROM raw_automobiles
