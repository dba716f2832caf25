-- Roster rows whose bed has no document.
SELECT r.*
FROM bed_roster r
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE r.hospital_name = p.hospitalName AND r.unit_name = p.unitName AND r.bed_no = p.bedNo)
