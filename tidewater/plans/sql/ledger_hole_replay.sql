-- Log rows inside ledger holes: between a partition's previous until_offset and the next from_offset.
WITH ranges AS (
    SELECT DISTINCT batch_id, topic, "partition", from_offset, until_offset FROM offset_ledger
), chained AS (
    SELECT *, lag(until_offset) OVER (PARTITION BY topic, "partition"
                                      ORDER BY batch_id, from_offset, until_offset) AS prev_until
    FROM ranges
), holes AS (
    SELECT batch_id, topic, "partition", prev_until AS hole_from, from_offset AS hole_until
    FROM chained WHERE prev_until IS NOT NULL AND from_offset > prev_until
)
SELECT h.batch_id, m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM holes h
JOIN message_log m
  ON m.topic = h.topic AND m."partition" = h."partition"
 AND m."offset" >= h.hole_from AND m."offset" < h.hole_until
WHERE m.topic IN ('acct_kv', 'acct_typed')
