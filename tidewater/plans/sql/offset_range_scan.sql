-- Log rows inside each ledger range, tagged with the range's batch.
SELECT l.batch_id, m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM offset_ledger l
JOIN message_log m
  ON m.topic = l.topic AND m."partition" = l."partition"
 AND m."offset" >= l.from_offset AND m."offset" < l.until_offset
