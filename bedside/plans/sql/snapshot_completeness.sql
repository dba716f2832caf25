-- Capture sizes, manifest status and applicability.
WITH ids AS (SELECT snapshot_id FROM census_snapshots UNION SELECT snapshot_id FROM snapshot_manifest),
captured AS (
    SELECT snapshot_id, count(*) AS documents, count(*) FILTER (WHERE isCurrentlyAdmitted) AS admitted_documents
    FROM census_snapshots GROUP BY snapshot_id
),
listed AS (
    SELECT snapshot_id, count(*) AS manifest_rows,
           CASE WHEN count(DISTINCT status) = 1 THEN min(status) END AS status
    FROM snapshot_manifest GROUP BY snapshot_id
)
SELECT ids.snapshot_id,
       coalesce(c.documents, 0) AS documents,
       coalesce(c.admitted_documents, 0) AS admitted_documents,
       coalesce(l.manifest_rows, 0) AS manifest_rows,
       l.status,
       coalesce(l.status = 'complete', false) AS applicable
FROM ids LEFT JOIN captured c USING (snapshot_id) LEFT JOIN listed l USING (snapshot_id)
