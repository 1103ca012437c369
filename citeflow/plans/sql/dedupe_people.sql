SELECT *, id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1 AS id_conflict
FROM (SELECT *, count(*) AS copies FROM people GROUP BY ALL)
