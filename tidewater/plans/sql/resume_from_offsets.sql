-- Tracked topics from each partition's ledger position onward; unsaved partitions whole.
WITH latest AS (
    SELECT topic, "partition", max(batch_id) AS batch_id FROM offset_ledger GROUP BY ALL
), ledger_pos AS (
    SELECT l.topic, l."partition", l.batch_id, max(o.until_offset) AS position
    FROM latest l JOIN offset_ledger o
      ON o.topic = l.topic AND o."partition" = l."partition" AND o.batch_id = l.batch_id
    GROUP BY ALL
)
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM message_log m LEFT JOIN ledger_pos p ON p.topic = m.topic AND p."partition" = m."partition"
WHERE m.topic IN ('acct_kv', 'acct_typed') AND (p.position IS NULL OR m."offset" >= p.position)
