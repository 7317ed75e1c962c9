-- Every row of topic acct_kv.
SELECT key, value, topic, "partition", "offset", "timestamp" FROM message_log WHERE topic = 'acct_kv'
