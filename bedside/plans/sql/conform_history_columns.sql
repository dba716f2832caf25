-- The stored history already has the eleven columns in order.
SELECT * FROM vitals_history
