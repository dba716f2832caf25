-- Latest ABG with pCO2 outside [35, 45] or pO2 below 80.
WITH report_rows AS (
    SELECT _id, i, documents[i] AS doc
    FROM (SELECT _id, documents, generate_subscripts(documents, 1) AS i FROM patients)
),
abg AS (
    SELECT _id, doc FROM (
        SELECT _id, doc, row_number() OVER (PARTITION BY _id ORDER BY doc.reportedAt DESC NULLS LAST, i) AS rn
        FROM report_rows WHERE doc.label = 'ABG'
    ) WHERE rn = 1
)
SELECT p._id,
       coalesce(CASE WHEN regexp_full_match(trim(a.doc.attributes['pCO2'].value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(a.doc.attributes['pCO2'].value) AS DOUBLE) END < 35 OR CASE WHEN regexp_full_match(trim(a.doc.attributes['pCO2'].value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(a.doc.attributes['pCO2'].value) AS DOUBLE) END > 45
                OR CASE WHEN regexp_full_match(trim(a.doc.attributes['pO2'].value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(a.doc.attributes['pO2'].value) AS DOUBLE) END < 80, false) AS flag
FROM patients p LEFT JOIN abg a ON a._id = p._id
