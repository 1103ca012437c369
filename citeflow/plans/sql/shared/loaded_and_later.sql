-- The loaded tickets and those of the later batches.
SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at), true AS is_loaded FROM tickets
UNION ALL BY NAME
SELECT * EXCLUDE (batch_id), false AS is_loaded FROM batch_tickets
