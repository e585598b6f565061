-- Link targets receiving at least one percent of all links (exact counts).
WITH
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
)
SELECT target, CAST(count(*) AS DOUBLE) AS links_estimate
FROM links GROUP BY target
HAVING count(*) >= 0.01 * (SELECT count(*) FROM links)
