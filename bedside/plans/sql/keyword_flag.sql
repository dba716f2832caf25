-- chiefComplaint contains 'chest pain', ignoring case.
SELECT _id, coalesce(contains(lower(chiefComplaint), 'chest pain'), false) AS flag FROM patients
