-- History and snapshot rows together, by column name.
WITH snap AS (
    SELECT CPMRN AS cpmrn, encounters AS encounter, hospitalName, unitName, bedNo,
           v.daysHR AS HR, v.daysRR AS RR, v.timestamp AS vitalTimestamp, ICUAdmitDate AS admissionTime,
           false AS isChosenForExperiment, false AS isDischarged
    FROM (SELECT *, unnest(vitals) AS v FROM patients WHERE isCurrentlyAdmitted)
    WHERE v.isVerified AND (v.daysHR IS NOT NULL OR v.daysRR IS NOT NULL)
)
SELECT * FROM vitals_history UNION ALL BY NAME SELECT * FROM snap
