-- The flattened documents plus note Diagnosis and Summary values.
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
)
SELECT p._id,
       p.name,
       p.lastName,
       p.MRN,
       p.CPMRN,
       p.encounters,
       p.hospitalName,
       p.unitName,
       p.bedNo,
       p.isCurrentlyAdmitted,
       p.ICUAdmitDate,
       p.ICUDischargeDate,
       p.age.year AS age_year,
       p.age.month AS age_month,
       p.age.day AS age_day,
       p.age.hour AS age_hour,
       p.age.minute AS age_minute,
       p.sex,
       p.signsAtAdmission,
       p.diagnoses,
       p.initialSymtoms,
       p.chiefComplaint,
       p.otherComplications,
       p.symptomsAtAdmission,
       p.chronic,
       p.immune,
       p.allergies,
       p.onSet,
       p.orders.active.medications AS orders_active_medications,
       p.orders.active.labs AS orders_active_labs,
       p.orders.active.diets AS orders_active_diets,
       p.orders.active.procedures AS orders_active_procedures,
       p.orders.active.bloods AS orders_active_bloods,
       p.orders.active.vents AS orders_active_vents,
       p.orders.active.communications AS orders_active_communications,
       p.orders.pending.medications AS orders_pending_medications,
       p.orders.pending.labs AS orders_pending_labs,
       p.orders.pending.diets AS orders_pending_diets,
       p.orders.pending.procedures AS orders_pending_procedures,
       p.orders.pending.bloods AS orders_pending_bloods,
       p.orders.pending.vents AS orders_pending_vents,
       p.orders.pending.communications AS orders_pending_communications,
       p.orders.completed.medications AS orders_completed_medications,
       p.orders.completed.labs AS orders_completed_labs,
       p.orders.completed.diets AS orders_completed_diets,
       p.orders.completed.procedures AS orders_completed_procedures,
       p.orders.completed.bloods AS orders_completed_bloods,
       p.orders.completed.vents AS orders_completed_vents,
       p.orders.completed.communications AS orders_completed_communications,
       p.notes.finalNotes AS notes_finalNotes,
       list_transform(p.documents, lambda d: struct_pack(
        label := d.label, reportedAt := d.reportedAt,
        attributes := CASE WHEN d.attributes IS NULL THEN NULL ELSE list_transform(
            list_sort(map_entries(d.attributes)),
            lambda e: struct_pack(name := e.key, value := e.value.value, unit := e.value.unit)) END)) AS documents,
       p.vitals,
       p.severity,
       p.weightKg,
       p.heightCm,
       p.createdAt,
       p.updatedAt,
       coalesce((SELECT list(t ORDER BY i, j) FROM note_texts n WHERE n._id = p._id AND display_name = 'Diagnosis'), []) AS notesDiagnoses,
       coalesce((SELECT list(t ORDER BY i, j) FROM note_texts n WHERE n._id = p._id AND display_name = 'Summary'), []) AS notesSummary
FROM patients p
