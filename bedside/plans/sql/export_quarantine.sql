-- Export lines that are not patient documents, with the reason.
SELECT line_id, source_file, exported_at,
       CASE WHEN doc IS NULL OR regexp_full_match(doc, '\s*') THEN 'empty'
            WHEN NOT json_valid(doc) THEN 'unparseable'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            ELSE 'no_id' END AS reason
FROM patient_exports
WHERE doc IS NULL OR regexp_full_match(doc, '\s*') OR NOT json_valid(doc) OR json_type(doc) <> 'OBJECT'
   OR NOT (coalesce(json_type(doc, '$._id') = 'VARCHAR', false)
           OR coalesce(json_type(doc, '$._id') = 'OBJECT' AND json_type(doc, '$._id."$oid"') = 'VARCHAR', false))
