-- 'pneumonia' or 'ARDS' in diagnoses or otherComplications, ignoring case.
SELECT _id,
       len(list_filter(coalesce(diagnoses, []) || coalesce(otherComplications, []),
                       lambda t: contains(lower(t), 'pneumonia') OR contains(lower(t), 'ards'))) > 0 AS flag
FROM patients
