-- Latest ABG below pH 7.35 or HCO3 20.
WITH report_rows AS (
    SELECT _id, i, documents[i] AS doc
    FROM (SELECT _id, documents, generate_subscripts(documents, 1) AS i FROM patients)
),
abg AS (
    SELECT _id, doc FROM (
        SELECT _id, doc, row_number() OVER (PARTITION BY _id ORDER BY doc.reportedAt DESC NULLS LAST, i) AS rn
        FROM report_rows WHERE doc.label = 'ABG'
    ) WHERE rn = 1
),
rbs AS (
    SELECT _id, doc FROM (
        SELECT _id, doc, row_number() OVER (PARTITION BY _id ORDER BY doc.reportedAt DESC NULLS LAST, i) AS rn
        FROM report_rows WHERE doc.label = 'RBS'
    ) WHERE rn = 1
),
urine AS (
    SELECT _id, doc FROM (
        SELECT _id, doc, row_number() OVER (PARTITION BY _id ORDER BY doc.reportedAt DESC NULLS LAST, i) AS rn
        FROM report_rows WHERE lower(doc.label) = 'urine routine'
    ) WHERE rn = 1
),
lab_flags AS (
    SELECT p._id,
           coalesce(CASE WHEN regexp_full_match(trim(a.doc.attributes['pH'].value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(a.doc.attributes['pH'].value) AS DOUBLE) END < 7.35 OR CASE WHEN regexp_full_match(trim(a.doc.attributes['HCO3'].value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(a.doc.attributes['HCO3'].value) AS DOUBLE) END < 20, false) AS isAbgAbnormal,
           coalesce(CASE WHEN regexp_full_match(trim(r.doc.attributes['rbs'].value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(r.doc.attributes['rbs'].value) AS DOUBLE) END > 300, false) AS isRbsAbnormal,
           coalesce(u.doc.attributes['urine ketones'].value IS NOT NULL, false) AS ketones
    FROM patients p
    LEFT JOIN abg a ON a._id = p._id
    LEFT JOIN rbs r ON r._id = p._id
    LEFT JOIN urine u ON u._id = p._id
)
SELECT _id, isAbgAbnormal FROM lab_flags
