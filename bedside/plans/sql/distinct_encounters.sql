-- Distinct encounters of the stored history.
SELECT DISTINCT cpmrn, encounter FROM vitals_history WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
