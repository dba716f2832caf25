-- Latest report per patient and label.
WITH report_rows AS (
    SELECT _id, i, documents[i] AS doc
    FROM (SELECT _id, documents, generate_subscripts(documents, 1) AS i FROM patients)
)
SELECT _id, label, position, reportedAt, reports FROM (
    SELECT _id, doc.label AS label, CAST(i - 1 AS INTEGER) AS position, doc.reportedAt AS reportedAt,
           count(*) OVER (PARTITION BY _id, doc.label) AS reports,
           row_number() OVER (PARTITION BY _id, doc.label ORDER BY doc.reportedAt DESC NULLS LAST, i) AS rn
    FROM report_rows WHERE doc.label IS NOT NULL
) WHERE rn = 1
