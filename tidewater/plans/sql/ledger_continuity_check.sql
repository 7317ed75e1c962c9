-- Ledger rows that do not start where the previous row of their partition ended.
WITH ranges AS (
    SELECT DISTINCT batch_id, topic, "partition", from_offset, until_offset FROM offset_ledger
), chained AS (
    SELECT *, lag(until_offset) OVER (PARTITION BY topic, "partition"
                                      ORDER BY batch_id, from_offset, until_offset) AS prev_until
    FROM ranges
)
SELECT topic, "partition", batch_id, prev_until, from_offset,
    CASE WHEN from_offset > prev_until THEN 'hole' ELSE 'overlap' END AS kind
FROM chained
WHERE prev_until IS NOT NULL AND from_offset <> prev_until
