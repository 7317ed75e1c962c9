-- The ledger after recording one batch read from the saved positions to the end.
WITH latest AS (
    SELECT topic, "partition", max(batch_id) AS batch_id FROM offset_ledger GROUP BY ALL
), ledger_pos AS (
    SELECT l.topic, l."partition", l.batch_id, max(o.until_offset) AS position
    FROM latest l JOIN offset_ledger o
      ON o.topic = l.topic AND o."partition" = l."partition" AND o.batch_id = l.batch_id
    GROUP BY ALL
), consumed AS (
    SELECT m.topic, m."partition", min(m."offset") AS first_offset, max(m."offset") + 1 AS until_offset
    FROM message_log m LEFT JOIN ledger_pos p ON p.topic = m.topic AND p."partition" = m."partition"
    WHERE m.topic IN ('acct_kv', 'acct_typed') AND (p.position IS NULL OR m."offset" >= p.position)
    GROUP BY ALL
)
SELECT batch_id, topic, "partition", from_offset, until_offset FROM offset_ledger
UNION ALL
SELECT (SELECT max(batch_id) + 1 FROM offset_ledger), c.topic, c."partition",
    coalesce(p.position, c.first_offset), c.until_offset
FROM consumed c LEFT JOIN ledger_pos p ON p.topic = c.topic AND p."partition" = c."partition"
