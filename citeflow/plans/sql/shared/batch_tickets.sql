SELECT batch_id, unnest(ticket), make_timestamp(epoch_us(delivered_at)) AS delivered_at
FROM (SELECT batch_id, delivered_at, unnest(speeding_tickets) AS ticket FROM ticket_batches)
