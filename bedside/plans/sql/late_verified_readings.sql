-- Readings verified only in a later capture than the one that first held them.
WITH r AS (
    SELECT snapshot_id, CPMRN AS cpmrn, encounters AS encounter, v.timestamp AS vitalTimestamp,
           v.daysHR AS HR, v.daysRR AS RR, v.isVerified AS verified
    FROM (SELECT snapshot_id, CPMRN, encounters, unnest(vitals) AS v FROM census_snapshots)
    WHERE CPMRN IS NOT NULL AND encounters IS NOT NULL AND v.timestamp IS NOT NULL
)
SELECT cpmrn, encounter, vitalTimestamp, HR, RR,
       min(snapshot_id) AS first_seen,
       min(snapshot_id) FILTER (WHERE verified) AS first_verified
FROM r
GROUP BY cpmrn, encounter, vitalTimestamp, HR, RR
HAVING min(snapshot_id) FILTER (WHERE verified) > min(snapshot_id)
