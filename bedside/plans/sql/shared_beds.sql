-- Beds claimed by two or more admitted documents.
SELECT hospitalName, unitName, bedNo, count(*) AS admitted, list_sort(list(_id)) AS ids
FROM patients
WHERE isCurrentlyAdmitted AND hospitalName IS NOT NULL AND unitName IS NOT NULL AND bedNo IS NOT NULL
GROUP BY hospitalName, unitName, bedNo
HAVING count(*) >= 2
