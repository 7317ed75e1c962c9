-- Every row of the tracked topics, repeats included.
SELECT key, value, topic, "partition", "offset", "timestamp" FROM message_log
WHERE topic IN ('acct_kv', 'acct_typed')
