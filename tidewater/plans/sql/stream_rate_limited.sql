-- Every row of the log, repeats included.
SELECT key, value, topic, "partition", "offset", "timestamp" FROM message_log
