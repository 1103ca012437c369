-- Every ticket from any source with its instant, its day as written, its fee and its verdict.
SELECT *,
    CASE WHEN issued_at IS NOT NULL THEN CAST(ticket_time[:10] AS DATE) END AS day,
    issued_at IS NOT NULL AND length(ticket_time) > 10 AS has_clock,
    CASE WHEN school_zone_ind IS NULL OR work_zone_ind IS NULL THEN 0
         WHEN school_zone_ind AND work_zone_ind THEN 120
         WHEN school_zone_ind OR work_zone_ind THEN 60
         ELSE 30 END AS fee,
    coalesce(recorded_mph_over_limit BETWEEN 1 AND 100, false) AS is_plausible,
    id IS NOT NULL AND license_plate IS NOT NULL AND officer_id IS NOT NULL
        AND speed_limit IS NOT NULL AND ticket_time IS NOT NULL
        AND school_zone_ind IS NOT NULL AND work_zone_ind IS NOT NULL
        AND coalesce(year(issued_at) BETWEEN 2020 AND 2024, true) AS is_valid
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(ticket_time, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
                 THEN TRY_CAST(ticket_time AS TIMESTAMP)
             WHEN regexp_full_match(ticket_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                 THEN make_timestamp(epoch_us(TRY_CAST(ticket_time AS TIMESTAMPTZ)))
        END AS issued_at
    FROM input_tickets
)
