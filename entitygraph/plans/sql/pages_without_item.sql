-- Page titles that no item names as its English-wiki title.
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
)
SELECT title, arg_max(wid, line_id) AS wid, count(*) AS lines
FROM pages
WHERE title <> 'xxx'
  AND title NOT IN (SELECT enwiki_title FROM entities WHERE type = 'item' AND enwiki_title IS NOT NULL)
GROUP BY title
