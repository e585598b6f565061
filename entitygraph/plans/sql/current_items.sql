-- Current items joined to weighted pages by English-wiki title.
WITH RECURSIVE
page_text AS (
    SELECT line_id, dump_file, line,
           regexp_full_match(line, '[ \t\r\n]*') AS blank,
           json_valid(line) AS valid
    FROM page_lines
),
page_doc AS (
    SELECT *, CASE WHEN valid AND NOT blank THEN CAST(line AS JSON) END AS doc
    FROM page_text
),
page_fields AS (
    SELECT *,
           coalesce(json_type(doc) = 'OBJECT', false) AS obj,
           json_type(doc, '$.wid') AS wid_type,
           json_extract_string(doc, '$.wid') AS wid_text,
           json_type(doc, '$.title') AS title_type,
           json_extract_string(doc, '$.title') AS title_text,
           json_type(doc, '$.links') AS links_type
    FROM page_doc
),
page_status AS (
    SELECT *,
           CASE
               WHEN blank THEN 'blank'
               WHEN NOT valid THEN 'broken'
               WHEN obj AND wid_type IS NOT NULL AND wid_type <> 'NULL'
                    AND NOT ((wid_type IN ('BIGINT', 'UBIGINT')
                              OR (wid_type = 'VARCHAR' AND regexp_full_match(wid_text, '[+-]?[0-9]+')))
                             AND TRY_CAST(wid_text AS BIGINT) IS NOT NULL)
                   THEN 'bad_wid'
               WHEN NOT obj THEN 'not_object'
               WHEN wid_type IS NULL OR wid_type = 'NULL' THEN 'no_wid'
               WHEN title_type IS NULL OR title_type = 'NULL' THEN 'no_title'
               ELSE 'ok'
           END AS status
    FROM page_fields
),
pages AS (
    SELECT line_id, dump_file,
           CASE WHEN obj AND wid_type IS NOT NULL AND wid_type <> 'NULL'
                THEN TRY_CAST(wid_text AS BIGINT) ELSE 0 END AS wid,
           CASE WHEN obj AND title_type IS NOT NULL AND title_type <> 'NULL'
                THEN title_text ELSE 'xxx' END AS title,
           CASE WHEN obj AND links_type = 'ARRAY'
                THEN from_json(json_extract(doc, '$.links'), '["JSON"]')
                ELSE CAST([] AS JSON[]) END AS links
    FROM page_status
    WHERE status NOT IN ('broken', 'bad_wid')
),
link_elements AS (
    SELECT line_id, wid, unnest(links) AS element, unnest(range(len(links))) AS pos
    FROM pages
),
links AS (
    SELECT line_id, CAST(pos AS INTEGER) AS pos, wid,
           CASE WHEN json_type(element) = 'OBJECT'
                     AND json_type(element, '$.id') IS NOT NULL
                     AND json_type(element, '$.id') <> 'NULL'
                THEN json_extract_string(element, '$.id') ELSE 'x' END AS target
    FROM link_elements
),
title_index AS (
    SELECT title, arg_max(wid, line_id) AS wid FROM pages GROUP BY title
),
edges AS (
    SELECT l.line_id, l.pos, l.wid AS src, coalesce(i.wid, 0) AS dst
    FROM links l LEFT JOIN title_index i ON i.title = l.target
),
multiplicity AS (
    SELECT src, dst, count(*) AS links FROM edges GROUP BY src, dst
),
out_degree AS (
    SELECT src, sum(links) AS n FROM multiplicity GROUP BY src
),
vertices AS (
    SELECT src AS wid FROM multiplicity UNION SELECT dst FROM multiplicity
),
deltas(round_no, wid, delta) AS (
    SELECT 0, wid, CAST(0.15 AS DOUBLE) FROM vertices
    UNION ALL
    SELECT d.round_no + 1, m.dst, sum(CAST(0.85 AS DOUBLE) * d.delta * m.links / o.n)
    FROM deltas d
    JOIN multiplicity m ON m.src = d.wid
    JOIN out_degree o ON o.src = d.wid
    WHERE d.delta > CAST(0.01 AS DOUBLE)
    GROUP BY d.round_no + 1, m.dst
),
raw AS (
    SELECT wid, sum(delta) AS raw FROM deltas GROUP BY wid
),
weights AS (
    SELECT wid, raw * (SELECT count(*) FROM vertices) / (SELECT sum(raw) FROM raw) AS weight FROM raw
),
ranked AS (
    SELECT p.line_id, p.wid, p.title, coalesce(w.weight, CAST(0.15 AS DOUBLE)) AS weight
    FROM pages p LEFT JOIN weights w ON w.wid = p.wid
),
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
),
keys AS (
    SELECT id, lastrevid, json_extract_string(doc, '$.sitelinks.enwiki.title') AS title
    FROM current
    WHERE type = 'item' AND json_type(doc, '$.sitelinks.enwiki.title') = 'VARCHAR'
)
SELECT k.id, k.lastrevid, r.wid, r.title, r.weight FROM ranked r JOIN keys k ON k.title = r.title
