-- Occupancy per hospital unit among admitted documents.
SELECT hospitalName, unitName,
       count(*) AS admitted,
       count(DISTINCT bedNo) AS beds,
       count(DISTINCT CASE WHEN CPMRN IS NOT NULL AND encounters IS NOT NULL
                           THEN struct_pack(c := CPMRN, e := encounters) END) AS encounters
FROM patients
WHERE isCurrentlyAdmitted
GROUP BY hospitalName, unitName
