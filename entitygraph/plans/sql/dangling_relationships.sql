-- Relationships whose target is no entity id of the dump.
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
items AS (SELECT line_id, doc FROM entities WHERE type = 'item'),
claim_values AS (
    SELECT doc, unnest(json_extract(doc, '$.claims.*')) AS claim
    FROM items
    WHERE json_type(doc, '$.claims') = 'OBJECT'
),
statements AS (
    SELECT doc, unnest(from_json(claim, '["JSON"]')) AS s
    FROM claim_values
    WHERE json_type(claim) = 'ARRAY'
),
relationships AS (
    SELECT CASE WHEN json_type(doc, '$.id') IS NULL OR json_type(doc, '$.id') = 'NULL'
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
SELECT src, dest, property FROM relationships
WHERE dest NOT IN (SELECT id FROM entities WHERE id IS NOT NULL)
