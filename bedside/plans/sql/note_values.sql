-- Diagnosis and Summary values of the first content element of each final note.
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
       coalesce((SELECT list(t ORDER BY i, j) FROM note_texts n WHERE n._id = p._id AND display_name = 'Diagnosis'), []) AS notesDiagnoses,
       coalesce((SELECT list(t ORDER BY i, j) FROM note_texts n WHERE n._id = p._id AND display_name = 'Summary'), []) AS notesSummary
FROM patients p
