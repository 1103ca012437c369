-- The tickets to check, unless a statement names others.
SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at) FROM tickets
