-- The roster as stored, every column as text.
SELECT * FROM bed_roster
