-- Current position per partition from the newest ledger batch.
WITH latest AS (
    SELECT topic, "partition", max(batch_id) AS batch_id FROM offset_ledger GROUP BY ALL
), ledger_pos AS (
    SELECT l.topic, l."partition", l.batch_id, max(o.until_offset) AS position
    FROM latest l JOIN offset_ledger o
      ON o.topic = l.topic AND o."partition" = l."partition" AND o.batch_id = l.batch_id
    GROUP BY ALL
)
SELECT topic, "partition", batch_id, position FROM ledger_pos
