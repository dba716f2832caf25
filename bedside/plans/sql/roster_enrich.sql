-- Documents left-joined to roster rows of their bed.
SELECT p._id, p.name, p.hospitalName, p.unitName, p.bedNo,
       r.cohort, r.name AS name_csv, r.study_arm, r.added_on, r.coordinator_note
FROM patients p LEFT JOIN bed_roster r ON r.hospital_name = p.hospitalName AND r.unit_name = p.unitName AND r.bed_no = p.bedNo
