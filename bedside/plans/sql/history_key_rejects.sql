-- Stored rows with an incomplete encounter key.
SELECT * FROM vitals_history WHERE cpmrn IS NULL OR encounter IS NULL
