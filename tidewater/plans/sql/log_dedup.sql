-- One row per log position; copies collapse.
SELECT key, value, topic, "partition", "offset", "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy FROM message_log)
WHERE copy = 1
