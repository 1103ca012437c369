SELECT speed_limit, school_zone_ind, work_zone_ind, count(*) AS readings,
    avg(recorded_mph_over_limit) AS mean_mph,
    quantile_cont(recorded_mph_over_limit, 0.5) AS p50,
    quantile_cont(recorded_mph_over_limit, 0.85) AS p85,
    quantile_cont(recorded_mph_over_limit, 0.99) AS p99
FROM valid
WHERE is_plausible
GROUP BY ALL
