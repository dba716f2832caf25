-- Attributes of the latest ABG and RBS reports that breached a bound.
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
checks AS (
    SELECT _id, 'isAbgAbnormal' AS rule, 'pH' AS attribute, CASE WHEN regexp_full_match(trim(doc.attributes['pH'].value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(doc.attributes['pH'].value) AS DOUBLE) END AS value,
           'min' AS bound, 7.35 AS threshold, doc.reportedAt AS reportedAt FROM abg
    UNION ALL
    SELECT _id, 'isAbgAbnormal', 'HCO3', CASE WHEN regexp_full_match(trim(doc.attributes['HCO3'].value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(doc.attributes['HCO3'].value) AS DOUBLE) END, 'min', 20.0, doc.reportedAt FROM abg
    UNION ALL
    SELECT _id, 'isRbsAbnormal', 'rbs', CASE WHEN regexp_full_match(trim(doc.attributes['rbs'].value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(doc.attributes['rbs'].value) AS DOUBLE) END, 'max', 300.0, doc.reportedAt FROM rbs
)
SELECT * FROM checks
WHERE (bound = 'min' AND value < threshold) OR (bound = 'max' AND value > threshold)
