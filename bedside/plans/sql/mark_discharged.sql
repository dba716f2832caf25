-- History with absent encounters marked discharged.
WITH snap AS (
    SELECT CPMRN AS cpmrn, encounters AS encounter, hospitalName, unitName, bedNo,
           v.daysHR AS HR, v.daysRR AS RR, v.timestamp AS vitalTimestamp, ICUAdmitDate AS admissionTime,
           false AS isChosenForExperiment, false AS isDischarged
    FROM (SELECT *, unnest(vitals) AS v FROM patients WHERE isCurrentlyAdmitted)
    WHERE v.isVerified AND (v.daysHR IS NOT NULL OR v.daysRR IS NOT NULL)
),
marked AS (
    SELECT h.cpmrn, h.encounter, h.hospitalName, h.unitName, h.bedNo, h.HR, h.RR, h.vitalTimestamp,
           h.admissionTime, h.isChosenForExperiment,
           CASE WHEN (SELECT count(*) FROM snap) = 0 THEN true
                WHEN h.cpmrn IS NOT NULL AND h.encounter IS NOT NULL AND NOT EXISTS (
                    SELECT 1 FROM snap s WHERE s.cpmrn = h.cpmrn AND s.encounter = h.encounter) THEN true
                ELSE h.isDischarged END AS isDischarged,
           h.experimentNote
    FROM vitals_history h
)
SELECT * FROM marked
