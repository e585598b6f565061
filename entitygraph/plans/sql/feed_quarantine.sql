-- Distinct feed messages whose value is not valid JSON.
WITH
messages AS (
    SELECT partition_no, msg_offset, count(*) AS copies,
           any_value(msg_time) AS msg_time, any_value(msg_key) AS msg_key, any_value(msg_value) AS msg_value
    FROM entity_feed
    GROUP BY partition_no, msg_offset
),
message_status AS (
    SELECT *,
           CASE
               WHEN msg_value IS NULL AND msg_key IS NOT NULL THEN 'delete'
               WHEN msg_value IS NULL THEN 'empty'
               WHEN NOT json_valid(msg_value) THEN 'broken'
               WHEN json_type(CAST(msg_value AS JSON)) <> 'OBJECT' THEN 'not_object'
               ELSE 'revision'
           END AS status
    FROM messages
),
revisions AS (
    SELECT partition_no, msg_offset, msg_time, CAST(msg_value AS JSON) AS doc
    FROM message_status WHERE status = 'revision'
)
SELECT partition_no, msg_offset, msg_key, msg_value FROM message_status WHERE status = 'broken'
