-- Entity lines that are not valid JSON, with their text.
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
)
SELECT line_id, dump_file, line AS text FROM entity_status WHERE status = 'broken'
