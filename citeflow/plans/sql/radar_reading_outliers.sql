SELECT *, median(abs(recorded_mph_over_limit - median_mph)) OVER (PARTITION BY speed_limit) AS mad
FROM (
    SELECT id, officer_id, speed_limit, recorded_mph_over_limit,
        median(recorded_mph_over_limit) OVER (PARTITION BY speed_limit) AS median_mph
    FROM tickets WHERE speed_limit IS NOT NULL AND recorded_mph_over_limit IS NOT NULL
)
QUALIFY abs(recorded_mph_over_limit - median_mph) > 5 * greatest(mad, 1)
