SELECT CASE grouping(year, month, zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
        ELSE 'total' END AS level,
    year, month, zone, count(*) AS ticket_count, sum(fee)::BIGINT AS total_fees
FROM (
    SELECT year(day)::INT AS year, month(day)::INT AS month, fee,
        CASE WHEN school_zone_ind AND work_zone_ind THEN 'both' WHEN school_zone_ind THEN 'school'
             WHEN work_zone_ind THEN 'work' ELSE 'none' END AS zone
    FROM dated
)
GROUP BY ROLLUP (year, month, zone)
HAVING count(*) > 0
