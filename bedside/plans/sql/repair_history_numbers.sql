WITH matches AS (
  SELECT ltrim(CPMRN, '0') AS short, encounters, ICUAdmitDate, min(CPMRN) AS full_number
  FROM patients
  WHERE regexp_full_match(CPMRN, '0+[1-9][0-9]*')
  GROUP BY ALL HAVING count(DISTINCT CPMRN) = 1
)
SELECT CASE WHEN regexp_full_match(h.cpmrn, '[1-9][0-9]*') AND h.cpmrn NOT IN (SELECT CPMRN FROM patients WHERE CPMRN IS NOT NULL)
            THEN coalesce(m.full_number, h.cpmrn) ELSE h.cpmrn END AS cpmrn,
       h.encounter, h.hospitalName, h.unitName, h.bedNo, h.HR, h.RR, h.vitalTimestamp, h.admissionTime,
       h.isChosenForExperiment, h.isDischarged, h.experimentNote
FROM vitals_history AS h
LEFT JOIN matches AS m ON m.short = h.cpmrn AND m.encounters = h.encounter AND m.ICUAdmitDate = h.admissionTime
