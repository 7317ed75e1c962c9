-- Offset range of the whole log per topic and partition.
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
    count(DISTINCT "offset") AS records
FROM message_log
GROUP BY topic, "partition"
