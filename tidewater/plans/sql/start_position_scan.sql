-- The loan queue from its latest position at 2026-03-20 00:00 UTC.
WITH first_stored AS (
    SELECT queue_id, min(queue_offset) AS first_offset
    FROM loan_messages
    WHERE store_timestamp >= TIMESTAMPTZ '2026-03-20 00:00:00+00'
    GROUP BY queue_id
)
SELECT q.msg_id, q.queue_id, q.queue_offset, q.store_timestamp, q.body
FROM loan_messages q JOIN first_stored f ON f.queue_id = q.queue_id
WHERE q.queue_offset >= f.first_offset
