WITH counts AS (
    SELECT 'tickets' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM tickets) ON *)
    UNION ALL
    SELECT 'people', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM people) ON *)
    UNION ALL
    SELECT 'automobiles', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM automobiles) ON *)
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
    value[3] + (null_count > 0)::INT AS distinct_count
FROM counts
