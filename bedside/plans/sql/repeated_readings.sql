-- Readings stored more than once.
SELECT cpmrn, encounter, vitalTimestamp, HR, RR, count(*) AS copies
FROM vitals_history
GROUP BY cpmrn, encounter, vitalTimestamp, HR, RR
HAVING count(*) >= 2
