-- Per encounter: readings, time span, all rows discharged.
SELECT cpmrn, encounter, count(*) AS readings,
       min(vitalTimestamp) AS first_at, max(vitalTimestamp) AS last_at,
       bool_and(isDischarged) AS discharged
FROM vitals_history
WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
GROUP BY cpmrn, encounter
