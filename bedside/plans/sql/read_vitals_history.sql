-- The stored history as stored.
SELECT * FROM vitals_history
