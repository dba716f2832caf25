-- Flag of each encounter's most recent reading.
WITH latest AS (
    SELECT cpmrn, encounter, isChosenForExperiment, vitalTimestamp AS latest_reading_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cpmrn, encounter
            ORDER BY vitalTimestamp DESC NULLS LAST, CASE WHEN isChosenForExperiment THEN 2 WHEN NOT isChosenForExperiment THEN 1 ELSE 0 END DESC) AS rn
        FROM vitals_history
        WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
    )
    WHERE rn = 1
)
SELECT * FROM latest
