-- Saved positions against the log's end: lag and distinct offsets still unread.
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
), ends AS (
    SELECT topic, "partition", max("offset") + 1 AS end_offset FROM message_log GROUP BY ALL
)
SELECT p.consumer, p.topic, p."partition", p."offset" AS position, e.end_offset,
    e.end_offset - p."offset" AS lag,
    (SELECT count(DISTINCT m."offset") FROM message_log m
     WHERE m.topic = p.topic AND m."partition" = p."partition" AND m."offset" >= p."offset") AS unread
FROM positions p LEFT JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition"
