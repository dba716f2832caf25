-- History encounters absent from the admitted snapshot.
WITH snap AS (
    SELECT CPMRN AS cpmrn, encounters AS encounter, hospitalName, unitName, bedNo,
           v.daysHR AS HR, v.daysRR AS RR, v.timestamp AS vitalTimestamp, ICUAdmitDate AS admissionTime,
           false AS isChosenForExperiment, false AS isDischarged
    FROM (SELECT *, unnest(vitals) AS v FROM patients WHERE isCurrentlyAdmitted)
    WHERE v.isVerified AND (v.daysHR IS NOT NULL OR v.daysRR IS NOT NULL)
)
SELECT DISTINCT cpmrn, encounter
FROM vitals_history h
WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM snap s WHERE s.cpmrn = h.cpmrn AND s.encounter = h.encounter)
