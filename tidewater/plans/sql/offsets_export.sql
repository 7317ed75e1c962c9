-- End positions per topic as partition:position text in partition order.
SELECT topic, string_agg(CAST("partition" AS VARCHAR) || ':' || CAST(position AS VARCHAR), ',' ORDER BY "partition") AS offsets
FROM (SELECT topic, "partition", max("offset") + 1 AS position FROM message_log GROUP BY ALL)
GROUP BY topic
