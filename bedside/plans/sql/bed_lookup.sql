-- Per bed: smallest _id, documents and admitted documents.
SELECT hospitalName, unitName, bedNo,
       min(_id) AS _id,
       count(*) AS occupants,
       count(*) FILTER (WHERE isCurrentlyAdmitted) AS admitted_occupants
FROM patients
WHERE hospitalName IS NOT NULL AND unitName IS NOT NULL AND bedNo IS NOT NULL
GROUP BY hospitalName, unitName, bedNo
