-- Kaplan-Meier estimate of each hospital's lengths of stay; stays without a discharge date are open.
WITH stays AS (
  SELECT hospitalName, ICUDischargeDate IS NOT NULL AS ended,
    (epoch_us(coalesce(ICUDischargeDate, updatedAt)) - epoch_us(ICUAdmitDate)) // 60000000 AS stay_minutes
  FROM patients WHERE coalesce(ICUDischargeDate, updatedAt) >= ICUAdmitDate
),
ends AS (SELECT hospitalName, stay_minutes, count(*) AS ended FROM stays WHERE ended GROUP BY ALL),
risks AS (
  SELECT e.*, (SELECT count(*) FROM stays s WHERE s.hospitalName IS NOT DISTINCT FROM e.hospitalName AND s.stay_minutes >= e.stay_minutes) AS at_risk
  FROM ends e
)
SELECT hospitalName, stay_minutes, at_risk, ended,
  product(1 - ended / at_risk) OVER (PARTITION BY hospitalName ORDER BY stay_minutes) AS still_in
FROM risks
