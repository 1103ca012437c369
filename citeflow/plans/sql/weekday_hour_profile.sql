SELECT (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour, count(fee) AS ticket_count,
    count(*) FILTER (school_zone_ind) AS school_zone_tickets,
    count(*) FILTER (work_zone_ind) AS work_zone_tickets
FROM range(168) slots(slot)
LEFT JOIN dated ON has_clock AND (isodow(issued_at) - 1) * 24 + hour(issued_at) = slot
GROUP BY slot
