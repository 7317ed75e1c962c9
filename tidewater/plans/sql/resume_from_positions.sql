-- Tracked topics from one consumer's saved text onward; unsaved partitions whole.
WITH saved AS (
    SELECT DISTINCT consumer, topic, offsets FROM consumer_positions
    WHERE offsets IS NOT NULL AND trim(offsets) <> ''
), pieces AS (
    SELECT consumer, topic, generate_subscripts(parts, 1) AS idx, unnest(parts) AS raw
    FROM (SELECT consumer, topic, string_split(offsets, ',') AS parts FROM saved)
), entries AS (
    SELECT consumer, topic, idx, trim(raw) AS entry,
        regexp_full_match(trim(raw), '[0-9]+:[0-9]+')
            AND try_cast(split_part(trim(raw), ':', 1) AS INTEGER) IS NOT NULL
            AND try_cast(split_part(trim(raw), ':', 2) AS BIGINT) IS NOT NULL AS valid
    FROM pieces
), bad AS (
    SELECT consumer, topic FROM entries GROUP BY consumer, topic HAVING NOT bool_and(valid)
), positions AS (
    SELECT e.consumer, e.topic, CAST(split_part(e.entry, ':', 1) AS INTEGER) AS "partition",
        arg_max(CAST(split_part(e.entry, ':', 2) AS BIGINT), e.idx) AS "offset"
    FROM entries e ANTI JOIN bad b ON e.consumer = b.consumer AND e.topic = b.topic
    GROUP BY ALL
), mine AS (SELECT * FROM positions WHERE consumer = 'acct-mirror-00-001')
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM message_log m LEFT JOIN mine p ON p.topic = m.topic AND p."partition" = m."partition"
WHERE m.topic IN ('acct_kv', 'acct_typed') AND (p."offset" IS NULL OR m."offset" >= p."offset")
