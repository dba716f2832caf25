-- Each roster row whose bed has a document, with that bed's smallest _id.
WITH picks AS (
    SELECT hospitalName, unitName, bedNo, min(_id) AS _id
    FROM patients
    WHERE hospitalName IS NOT NULL AND unitName IS NOT NULL AND bedNo IS NOT NULL
    GROUP BY hospitalName, unitName, bedNo
)
SELECT r.*, p._id
FROM bed_roster r JOIN picks p ON r.hospital_name = p.hospitalName AND r.unit_name = p.unitName AND r.bed_no = p.bedNo
