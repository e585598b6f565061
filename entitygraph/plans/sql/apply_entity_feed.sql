-- The current revision of every entity after the feed is applied.
WITH
entity_text AS (
    SELECT line_id, dump_file, line,
           line IN ('[', ']') AS frame,
           regexp_replace(line, ',$', '') AS txt
    FROM entity_lines
),
entity_valid AS (
    SELECT *, txt = '' AS blank, json_valid(txt) AS valid FROM entity_text
),
entity_doc AS (
    SELECT *, CASE WHEN NOT frame AND NOT blank AND valid THEN CAST(txt AS JSON) END AS doc
    FROM entity_valid
),
entity_status AS (
    SELECT *,
           CASE
               WHEN frame THEN 'frame'
               WHEN blank THEN 'blank'
               WHEN NOT valid THEN 'broken'
               WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
               WHEN json_type(doc, '$.type') IS DISTINCT FROM 'VARCHAR' THEN 'no_type'
               WHEN json_extract_string(doc, '$.type') = 'item' THEN 'item'
               WHEN json_extract_string(doc, '$.type') = 'property' THEN 'property'
               ELSE 'other'
           END AS status,
           CASE WHEN json_type(doc, '$.sitelinks.enwiki.title') = 'VARCHAR'
                THEN json_extract_string(doc, '$.sitelinks.enwiki.title') END AS enwiki_title
    FROM entity_doc
),
entities AS (
    SELECT line_id, doc, status, enwiki_title,
           CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN json_extract_string(doc, '$.id') END AS id,
           CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN json_extract_string(doc, '$.type') END AS type,
           CASE WHEN json_type(doc, '$.claims') = 'OBJECT' THEN len(json_keys(doc, '$.claims')) ELSE 0 END AS n_claims,
           CASE WHEN json_type(doc, '$.lastrevid') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(doc, '$.lastrevid') AS BIGINT) END AS lastrevid
    FROM entity_status
    WHERE status NOT IN ('frame', 'blank', 'broken')
),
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
dump_heads AS (
    SELECT id,
           arg_max(struct_pack(type := type, lastrevid := lastrevid, line_id := line_id, doc := doc),
                   struct_pack(r := coalesce(lastrevid, -9223372036854775808), l := line_id)) AS h
    FROM entities WHERE id IS NOT NULL GROUP BY id
),
events AS (
    SELECT partition_no, msg_offset, msg_time, msg_key AS id, true AS is_delete,
           CAST(NULL AS VARCHAR) AS type, CAST(NULL AS BIGINT) AS lastrevid, CAST(NULL AS JSON) AS doc
    FROM message_status WHERE status = 'delete'
    UNION ALL
    SELECT partition_no, msg_offset, msg_time, json_extract_string(doc, '$.id'), false,
           CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN json_extract_string(doc, '$.type') END,
           CASE WHEN json_type(doc, '$.lastrevid') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(doc, '$.lastrevid') AS BIGINT) END,
           doc
    FROM revisions WHERE json_type(doc, '$.id') = 'VARCHAR'
),
feed_heads AS (
    SELECT id,
           arg_max(struct_pack(is_delete := is_delete, type := type, lastrevid := lastrevid, doc := doc),
                   struct_pack(t := msg_time,
                               r := CASE WHEN is_delete THEN -9223372036854775808
                                         ELSE coalesce(lastrevid, -9223372036854775807) END,
                               p := partition_no, o := msg_offset)) AS h
    FROM events GROUP BY id
),
current AS (
    SELECT coalesce(f.id, d.id) AS id,
           CASE WHEN f.id IS NOT NULL THEN f.h.type ELSE d.h.type END AS type,
           CASE WHEN f.id IS NOT NULL THEN f.h.lastrevid ELSE d.h.lastrevid END AS lastrevid,
           CASE WHEN f.id IS NOT NULL THEN 'feed' ELSE 'dump' END AS origin,
           CASE WHEN f.id IS NOT NULL THEN CAST(NULL AS BIGINT) ELSE d.h.line_id END AS line_id,
           CASE WHEN f.id IS NOT NULL THEN f.h.doc ELSE d.h.doc END AS doc
    FROM dump_heads d FULL OUTER JOIN feed_heads f ON f.id = d.id
    WHERE NOT coalesce(f.h.is_delete, false)
)
SELECT id, type, lastrevid, origin, line_id FROM current
