-- Every queued message, repeats included.
SELECT msg_id, queue_id, queue_offset, store_timestamp, body FROM loan_messages
