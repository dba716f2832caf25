-- Which keyword of which rule matched each patient.
WITH note_rows AS (
    SELECT _id, i, notes.finalNotes[i] AS note
    FROM (SELECT _id, notes, generate_subscripts(notes.finalNotes, 1) AS i FROM patients)
),
component_rows AS (
    SELECT _id, i, j, note.content[1].components[j] AS comp
    FROM (SELECT _id, i, note, generate_subscripts(note.content[1].components, 1) AS j FROM note_rows)
),
note_texts AS (
    SELECT _id, i, j, comp.displayName AS display_name, comp.value AS t
    FROM component_rows
    WHERE comp.value IS NOT NULL
),
order_rows AS (
    SELECT _id, 0 AS s, 0 AS k, j, orders.active.medications[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.medications, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 0 AS s, 1 AS k, j, orders.active.labs[j].investigation AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.labs, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 0 AS s, 2 AS k, j, orders.active.diets[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.diets, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 0 AS s, 3 AS k, j, orders.active.procedures[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.procedures, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 0 AS s, 4 AS k, j, orders.active.bloods[j].title AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.bloods, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 0 AS s, 5 AS k, j, orders.active.vents[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.active.vents, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 0 AS k, j, orders.pending.medications[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.medications, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 1 AS k, j, orders.pending.labs[j].investigation AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.labs, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 2 AS k, j, orders.pending.diets[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.diets, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 3 AS k, j, orders.pending.procedures[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.procedures, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 4 AS k, j, orders.pending.bloods[j].title AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.bloods, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 1 AS s, 5 AS k, j, orders.pending.vents[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.pending.vents, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 0 AS k, j, orders.completed.medications[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.medications, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 1 AS k, j, orders.completed.labs[j].investigation AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.labs, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 2 AS k, j, orders.completed.diets[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.diets, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 3 AS k, j, orders.completed.procedures[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.procedures, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 4 AS k, j, orders.completed.bloods[j].title AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.bloods, 1) AS j FROM patients)
    UNION ALL
    SELECT _id, 2 AS s, 5 AS k, j, orders.completed.vents[j].name AS t
    FROM (SELECT _id, orders, generate_subscripts(orders.completed.vents, 1) AS j FROM patients)
),
order_texts AS (SELECT _id, s, k, j, t FROM order_rows WHERE t IS NOT NULL),
searched AS (
    SELECT _id, 'isRelevantDiagnose' AS rule, unnest(signsAtAdmission) AS t FROM patients
    UNION ALL
    SELECT _id, 'isRelevantDiagnose' AS rule, unnest(diagnoses) AS t FROM patients
    UNION ALL
    SELECT _id, 'isRelevantDiagnose' AS rule, t FROM note_texts WHERE display_name = 'Diagnosis'
    UNION ALL
    SELECT _id, 'isRelevantSymptoms' AS rule, unnest(initialSymtoms) AS t FROM patients
    UNION ALL
    SELECT _id, 'isRelevantSymptoms' AS rule, chiefComplaint AS t FROM patients WHERE chiefComplaint IS NOT NULL
    UNION ALL
    SELECT _id, 'isRelevantSymptoms' AS rule, unnest(otherComplications) AS t FROM patients
    UNION ALL
    SELECT _id, 'isRelevantSymptoms' AS rule, unnest(symptomsAtAdmission) AS t FROM patients
    UNION ALL
    SELECT _id, 'isRelevantHistory' AS rule, unnest(chronic) AS t FROM patients
    UNION ALL
    SELECT _id, 'isRelevantHistory' AS rule, unnest(immune) AS t FROM patients
    UNION ALL
    SELECT _id, 'isRelevantHistory' AS rule, t FROM note_texts WHERE display_name = 'Summary'
    UNION ALL
    SELECT _id, 'isRelevantOrder' AS rule, t FROM order_texts
),
keywords AS (
    SELECT 'isRelevantDiagnose' AS rule, unnest(['post surgery', 'Ashtma', 'bronchiectasis', 'pneumonia', 'lung abscess', 'interstitial lung disease', 'pulmonary edema', 'Diabetic ketosis', 'tachypneoa', 'orthopnea']) AS keyword
    UNION ALL
    SELECT 'isRelevantSymptoms' AS rule, unnest(['Breathlessness', 'shortness of breath', 'tiredness', 'chest pain', 'sudden onset sweating', 'abdominal pain', 'decreased urination', 'increased urination']) AS keyword
    UNION ALL
    SELECT 'isRelevantHistory' AS rule, unnest(['uncontrolled diabetes', 'heart disease', 'abdomen pain', 'sweating', 'trauma to chest', 'post surgery', 'major surgery', 'chest pain', 'breathlessness']) AS keyword
    UNION ALL
    SELECT 'isRelevantOrder' AS rule, unnest(['nebulizer', 'NIV', 'o2 face mask', 'nasal cannula', 'salbutamol', 'formetarol', 'inhalational hydrocortisone', 'aspirin', 'sodium bicarb infusion', 'soda bicarb', 'bicarb infusion', 'lasix', 'furosemide', 'intercostal drainage tube', 'insulin infusion']) AS keyword
),
matches AS (
    SELECT DISTINCT s._id, s.rule, k.keyword
    FROM searched s JOIN keywords k ON s.rule = k.rule
    WHERE s.t IS NOT NULL AND contains(lower(s.t), lower(k.keyword))
)
SELECT _id, rule, keyword FROM matches
