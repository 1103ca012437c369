-- input_tickets = deliveries
WITH versions AS (
    SELECT *, CASE WHEN is_valid THEN fee ELSE 0 END AS charge,
        row_number() OVER (PARTITION BY id ORDER BY delivered_at, seniority) AS arrival
    FROM checked
), compared AS (
    SELECT a.charge AS charge_before, b.charge AS charge_after, list_filter([
        CASE WHEN a.license_plate IS DISTINCT FROM b.license_plate THEN 'license_plate' END,
        CASE WHEN a.officer_id IS DISTINCT FROM b.officer_id THEN 'officer_id' END,
        CASE WHEN a.recorded_mph_over_limit IS DISTINCT FROM b.recorded_mph_over_limit THEN 'recorded_mph_over_limit' END,
        CASE WHEN a.school_zone_ind IS DISTINCT FROM b.school_zone_ind THEN 'school_zone_ind' END,
        CASE WHEN a.speed_limit IS DISTINCT FROM b.speed_limit THEN 'speed_limit' END,
        CASE WHEN a.ticket_time IS DISTINCT FROM b.ticket_time THEN 'ticket_time' END,
        CASE WHEN a.work_zone_ind IS DISTINCT FROM b.work_zone_ind THEN 'work_zone_ind' END
    ], lambda name: name IS NOT NULL) AS fields
    FROM versions AS a JOIN versions AS b ON a.id = b.id AND a.arrival = 1 AND b.seniority = 1
)
SELECT field, count(*) AS corrected_tickets,
    sum(charge_before)::BIGINT AS fees_before, sum(charge_after)::BIGINT AS fees_after
FROM (SELECT *, unnest(fields || ['any']) AS field FROM compared WHERE len(fields) > 0)
GROUP BY field
