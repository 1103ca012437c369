-- The winning version of each ticket from the table, the batches and the files.
SELECT * FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at) FROM tickets
    UNION ALL BY NAME SELECT * FROM batch_tickets
    UNION ALL BY NAME SELECT * FROM file_tickets
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, delivered_at DESC, license_plate DESC,
    officer_id DESC, recorded_mph_over_limit DESC, school_zone_ind DESC, speed_limit DESC, ticket_time DESC,
    work_zone_ind DESC) = 1
