-- Relationships of every item revision in the feed, per message.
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
),
item_revisions AS (
    SELECT partition_no, msg_offset, doc FROM revisions
    WHERE json_type(doc, '$.type') = 'VARCHAR' AND json_extract_string(doc, '$.type') = 'item'
),
claim_values AS (
    SELECT partition_no, msg_offset, doc, unnest(json_extract(doc, '$.claims.*')) AS claim
    FROM item_revisions
    WHERE json_type(doc, '$.claims') = 'OBJECT'
),
statements AS (
    SELECT partition_no, msg_offset, doc, unnest(from_json(claim, '["JSON"]')) AS s
    FROM claim_values
    WHERE json_type(claim) = 'ARRAY'
),
relationships AS (
    SELECT partition_no, msg_offset, CASE WHEN json_type(doc, '$.id') IS NULL OR json_type(doc, '$.id') = 'NULL'
                THEN '00' ELSE json_extract_string(doc, '$.id') END AS src,
           'Q' || CASE WHEN json_type(s, '$.mainsnak.datavalue.value."numeric-id"') IS NULL
                            OR json_type(s, '$.mainsnak.datavalue.value."numeric-id"') = 'NULL'
                       THEN '0'
                       ELSE json_extract_string(s, '$.mainsnak.datavalue.value."numeric-id"') END AS dest,
           CASE WHEN json_type(s, '$.mainsnak.property') IS NULL OR json_type(s, '$.mainsnak.property') = 'NULL'
                THEN '' ELSE json_extract_string(s, '$.mainsnak.property') END AS property
    FROM statements
    WHERE json_type(s) = 'OBJECT'
      AND json_type(s, '$.mainsnak') = 'OBJECT'
      AND json_type(s, '$.mainsnak.datavalue') = 'OBJECT'
      AND json_type(s, '$.mainsnak.datavalue.value') = 'OBJECT'
      AND json_type(s, '$.mainsnak.datavalue.value."entity-type"') = 'VARCHAR'
      AND json_extract_string(s, '$.mainsnak.datavalue.value."entity-type"') = 'item'
)
SELECT partition_no, msg_offset, src, dest, property FROM relationships
